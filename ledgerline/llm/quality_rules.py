"""Rule-based quality filter: a table of thresholds compiled into one SQL projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import SHINGLE_WORDS, let_sql, words_sql


class Rule(NamedTuple):
    """Keep a document while ``low <= measure <= high``; ``measure`` is SQL over the counts below."""

    name: str
    measure: str
    low: float
    high: float


# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be on by this are from at or an a "
    "der die das und in den von zu mit ist des im dem nicht ein eine als auch es an "
    "le la les de des et un une du en que qui dans pour par sur au plus est "
    "el los las del y que en un una por con para su se es al lo como"
).split()

RULES = (
    Rule("length", "n_words", 10, float("inf")),
    Rule("repetition", "n_repeat_words / n_words", 0, 0.2),
    Rule("word_length", "word_chars / n_words", 2, 25),
    Rule("symbols", "n_symbols / n_words", 0, 0.2),
    Rule("punctuation", "n_punctuation / word_chars", 0, 0.15),
    Rule("stop_words", "n_stop_words / n_words", 0.01, 0.9),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0, 0.3),
)


def _repeated_words_sql(words: str) -> str:
    """SQL: how many words lie in a 5-word run that occurs twice or more in the text."""
    size = SHINGLE_WORDS
    run = ", ".join(f"get({words}, i + {k})" for k in range(size))
    runs = f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({run}))"
    # Sorted by hash, equal runs are neighbours; their start positions, sorted, give the words covered.
    by_hash = "array_sort(transform(h, (x, i) -> struct(x AS x, i AS i)))"
    starts = (
        "array_sort(transform(filter(transform(s, (v, j) -> struct(v.i AS i, "
        "(j > 0 AND get(s, j - 1).x = v.x) OR coalesce(get(s, j + 1).x = v.x, false) AS again)), "
        "v -> v.again), v -> v.i))"
    )
    covered = f"aggregate(transform(p, (v, j) -> least(coalesce(get(p, j + 1) - v, {size}), {size})), 0, (a, v) -> a + v)"
    counted = let_sql(by_hash, "s", let_sql(starts, "p", covered))
    any_repeat = f"if(size(array_distinct(h)) = size(h), 0, {counted})"
    return f"if(size({words}) <= {size}, 0, {let_sql(runs, 'h', any_repeat)})"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts that rules may use, over every whole text."""
    stop = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    counts = (
        "named_struct("
        "'n_words', size(w), 'word_chars', length(array_join(w, '')), "
        f"'n_stop_words', size(filter(w, x -> lower(x) IN ({stop}))), "
        f"'n_repeat_words', {_repeated_words_sql('w')})"
    )
    lines = r"filter(split(t, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"
    line_counts = "named_struct('n_lines', size(l), 'n_dup_lines', size(l) - size(array_distinct(l)))"
    return (
        docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("t"))
        .select(
            "doc_id",
            F.expr(let_sql(words_sql("t"), "w", counts)).alias("c"),
            F.expr(let_sql(lines, "l", line_counts)).alias("l"),
            F.expr("length(regexp_replace(t, '[^#*$%&|<>]+', ''))").alias("n_symbols"),
            F.expr(r"length(regexp_replace(t, '[^\\p{Punct}]+', ''))").alias("n_punctuation"),
        )
        .select("doc_id", "c.*", "l.*", "n_symbols", "n_punctuation")
    )


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every document by ``rules``.

    Returns ``doc_id``, all counts, ``base_failed`` (under ten words, or over a
    fifth of the words in repeated 5-word runs), ``failed_rules`` (names) and
    ``kept``. One row per input row: NULL and empty texts have zero counts and
    fail, repeated rows repeat, other columns are ignored.
    """
    counts = text_counts(docs)
    longs = [F.col(c).cast("long").alias(c) for c in counts.columns if c != "doc_id"]
    failed = []
    for rule in rules:
        value = f"coalesce(try_divide({', '.join(rule.measure.split(' / '))}), 0)" if " / " in rule.measure else rule.measure
        bounds = [f"{value} < {rule.low}"] if rule.low > 0 else []
        bounds += [f"{value} > {rule.high}"] if rule.high != float("inf") else []
        failed.append(f"if({' OR '.join(bounds) or 'false'}, '{rule.name}', NULL)")
    base = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (
        counts.select("doc_id", *longs)
        .withColumn("base_failed", base)
        .withColumn("failed_rules", F.expr(f"array_compact(array({', '.join(failed)}))"))
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )
