"""Splitting lines into tokens and delimited fields.

Spark's ``split`` takes a Java regular expression, so literal separators are
escaped first. A limit of -1 keeps trailing empty fields: ``'a  b '`` split on a
space gives ``['a', '', 'b', '']``, and a blank line gives one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in sep)


def split_fields(col: Column, sep: str = "|") -> Column:
    """All ``sep``-separated fields of a line, empty ones included."""
    return F.split(col, literal_pattern(sep), -1)


def tokens(col: Column, sep: str = " ") -> Column:
    """Tokens of a line split at every single ``sep``; empty tokens are kept."""
    return split_fields(col, sep)


def field_at(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; NULL when the line is shorter."""
    return F.get(fields, index)


def legacy_field(line: Column, k: int, sep: str = "|") -> Column:
    """The old nested-substring rule for the k-th field (1-based).

    Field k is the text after the last separator within the first k fields, so a
    short line repeats its last field. ``k=None`` takes the text after the last
    separator of the whole line, so a long line yields its final field.
    """
    if k is None:
        return F.substring_index(line, sep, -1)
    if k == 1:
        return F.substring_index(line, sep, 1)
    return F.substring_index(F.substring_index(line, sep, k), sep, -1)
