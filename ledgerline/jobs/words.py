"""Word-count and log-level jobs over the user log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import words as plans
from ledgerline.session import fresh_dir
from ledgerline.sinks.files import count_lines, write_text_lines, written
from ledgerline.tables import read_table


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token of the log and write ``word, count`` text lines.

    The counts are written once to the shared folder as Parquet; the text lines
    are written from that copy, which is also what the job returns.
    """
    counts = written(plans.word_count(read_table(spark, data_dir, "log_lines")), "counts")
    write_text_lines(counts, count_lines(), out_dir or fresh_dir(spark, "word_count"))
    return counts


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count without the empty token."""
    return plans.word_count(read_table(spark, data_dir, "log_lines"), drop_empty=True)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent non-empty tokens."""
    return plans.top_words(read_table(spark, data_dir, "log_lines"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return plans.distinct_words_approx(read_table(spark, data_dir, "log_lines"))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per log level (third token)."""
    return plans.log_level_counts(read_table(spark, data_dir, "log_lines"))
