"""Word counts and log-level counts over lines of the user activity log.

A line splits at every single space (U+0020) and nothing else: tabs stay inside
tokens, and doubled, leading or trailing spaces yield empty tokens, so a line
with s spaces has s + 1 tokens and a blank line one empty token. Tokens are
compared exactly, with no case or Unicode folding.

Counting is a ``groupBy`` with a map-side partial count, so frequent tokens
(the empty token, ``INFO``) leave each task as one row, not as every occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import tokens
from ledgerline.operators.aggregates import ranked_top


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(F.explode(tokens(F.col(value_col))).alias("word"))


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``(word, count)`` per distinct token; ``drop_empty`` leaves out the empty token."""
    w = words(lines)
    if drop_empty:
        w = w.where(F.col("word") != F.lit(""))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _split_duckdb(col: str) -> str:
    return f"string_split({col}, ' ')"


WORD_COUNT_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest({_split_duckdb('value')}) AS word FROM log_lines)
GROUP BY word
"""

WORD_COUNT_NONEMPTY_SQL = f"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest({_split_duckdb('value')}) AS word FROM log_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by token in code point order."""
    counts = word_count(lines, drop_empty=True)
    return ranked_top(counts, [F.col("count").desc(), F.col("word").asc()], k)


TOP_WORDS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (
  SELECT word, CAST(COUNT(*) AS BIGINT) AS count
  FROM (SELECT unnest({_split_duckdb('value')}) AS word FROM log_lines)
  WHERE word <> ''
  GROUP BY word
)
ORDER BY rank LIMIT 20
"""


def distinct_words_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct tokens (the empty token included), one row.

    A DataSketches HLL sketch per task is merged into one: about 0.8% relative
    standard error at ``lg_config_k=14``, and exact for small counts, where the
    sketch still holds a list of the hashed values.
    """
    # The sketch skips empty strings, so every token gets the same one-character
    # prefix: distinct tokens stay distinct and the empty token is counted too.
    keyed = F.concat(F.lit("w"), F.col("word"))
    return words(lines).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k)).cast("long").alias("distinct_words")
    )


def log_level_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines per level, the third space-separated token; NULL for shorter lines."""
    level = F.get(tokens(F.col(value_col)), 2).alias("level")
    return lines.groupBy(level).agg(F.count(F.lit(1)).alias("lines"))


LOG_LEVEL_COUNTS_SQL = f"""
SELECT CASE WHEN len({_split_duckdb('value')}) >= 3 THEN {_split_duckdb('value')}[3] END AS level,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM log_lines GROUP BY 1
"""
