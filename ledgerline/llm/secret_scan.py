"""Secrets in texts: known patterns, and passwords told from words by how hard they are to guess.

A text that follows a word like "password" may be a password or just go on. The number of
guesses that an attacker needs tells them apart: the value is cut into words of the
corpus, dates, repeats, keyboard walks and characters to be tried one by one, in the way that makes it
cheapest to guess, by dynamic programming over its positions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
_LETTERS = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _LETTERS)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
# What a password may follow; the value is the longest text without blanks and quotes.
_CONTEXT = re.compile(
    r"""(?:passw|passphrase|passcode|pwd|secret|token|credential|login|api[ _-]?key|access[ _-]?key|auth)\w{0,20}["']?"""
    r"""(?:\x20{1,3}is|\x20{0,3}[:=])\x20{0,3}["']?([^\s"'<>]{6,})""",
    _LETTERS,
)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "login", "key", "auth")

_DATES = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_REPEATS = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_NEIGHBOURS = {pair for row in _ROWS for way in (row, row[::-1]) for pair in pairwise(way)}
_CLASSES = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[^a-zA-Z0-9]"), 33))
LONGEST_WORD = 20

SPANS = "array<struct<kind: string, start: int, stop: int, bits: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("bits", pa.float64())]))


def _patterns(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """Start, end and bits of the dates, repeats and keyboard walks in a value."""
    for found in _DATES.finditer(value):
        years = math.log2(200)
        yield found.start(), found.end(), years if len(found[0]) == 4 else years + math.log2(365)
    for found in _REPEATS.finditer(value):
        unit = found[1]
        bits = guess_bits(unit, ranks) if len(unit) < len(value) else math.inf
        yield found.start(), found.end(), bits + math.log2(len(found[0]) / len(unit))
    start, lower = 0, value.lower()
    for end in range(1, len(value) + 1):
        if end == len(value) or (lower[end - 1], lower[end]) not in _NEIGHBOURS:
            if end - start >= 3:
                yield start, end, math.log2(2 * 47) + math.log2(end - start)
            start = end


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Binary logarithm of the guesses that ``value`` needs; ``ranks`` numbers known words by frequency."""
    alphabet = math.log2(sum(size for kind, size in _CLASSES if kind.search(value)) or 1)
    ends: dict[int, list[tuple[int, float]]] = {}
    for start, end, bits in _patterns(value, ranks):
        ends.setdefault(end, []).append((start, bits))
    lower, least = value.lower(), [0.0]
    for end in range(1, len(value) + 1):
        ways = [least[end - 1] + alphabet]
        ways += [least[start] + bits + 1 for start, bits in ends.get(end, ())]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank = ranks.get(lower[start:end])
            if rank is not None:
                capitals = sum(map(str.isupper, value[start:end]))
                ways.append(least[start] + math.log2(rank + 2) + min(capitals, 1 + (capitals not in (1, end - start))) + 1)
        least.append(min(ways))
    return least[-1]


def secret_spans(text: str, ranks: dict[str, int], least_bits: float) -> list[tuple[str, int, int, float | None]]:
    """Kind, start, end (in characters) and, for guessed ones, bits of all secrets of a text, in order."""
    found = [("access", m.start(), m.end(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        found += [("assign", m.start(), m.end(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        known = list(found)
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) < 6 or any(a <= start and end <= b for _, a, b, _ in known):
                continue
            bits = guess_bits(value, ranks)
            if bits >= least_bits:
                found.append(("guess", start, end, bits))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def frequent_words(docs: DataFrame, size: int) -> list[str]:
    """The ``size`` most frequent words of three or more letters a to z in all texts, most frequent first."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    counts = words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def find_secrets(docs: DataFrame, least_bits: float = 40.0, dictionary_size: int = 30_000) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets of every whole text, with kind, start, end and bits.

    Kinds: ``assign`` (a name like password or token with its value), ``access`` (cloud access keys),
    ``hex`` (24 or more hexadecimal digits) and ``guess``: values after words like password that the
    others miss and that take at least ``2 ** least_bits`` guesses. The attacker's dictionary
    holds the ``dictionary_size`` most frequent words of all texts. Offsets count characters,
    ends are exclusive. NULL and empty texts have no spans, repeated rows repeat, other columns are ignored.
    """
    ranks = {word: rank for rank, word in enumerate(frequent_words(docs, dictionary_size))}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "stop", "bits"), span)) for span in secret_spans(text.as_py() or "", shared.value, least_bits)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def secret_report(secrets: DataFrame) -> DataFrame:
    """Per document of :func:`find_secrets`: spans per pattern, a digest of these, and all spans as text."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in KINDS]
    digest = F.expr(f"sha2({listed.format("filter(spans, s -> s.kind <> 'guess')")}, 256)")
    return secrets.select("doc_id", *counts[:3], digest.alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"), counts[3])
