"""Operators against plain Python versions on random made-up input."""

import collections
import random

from pyspark.sql import functions as F

from ledgerline.functions.text import legacy_field
from ledgerline.operators.aggregates import concat_sorted_by_key
from ledgerline.plans import words

ALPHABET = ["a", "b", "A", " ", " ", "\t", "|", "é", "ｘ", ",", "1"]


def random_line(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12)))


def test_word_count_matches_python(spark):
    rng = random.Random(3)
    lines = [random_line(rng) for _ in range(2000)]
    expected = collections.Counter(tok for line in lines for tok in line.split(" "))
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == dict(expected)
    top = [(r.rank, r.word, r["count"]) for r in words.top_words(df, 5).collect()]
    ranked = sorted(((w, c) for w, c in expected.items() if w), key=lambda x: (-x[1], x[0].encode("utf-8")))[:5]
    assert top == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def python_legacy(line, k):
    parts = line.split("|")
    if k is None:
        return parts[-1]
    return parts[:k][-1]


def test_legacy_rule_matches_python(spark):
    rng = random.Random(5)
    lines = [random_line(rng) for _ in range(1000)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    ks = [1, 2, 3, 4, 5, None]
    out = df.select("i", *[legacy_field(F.col("value"), k).alias(f"f{j}") for j, k in enumerate(ks)]).collect()
    for r in out:
        assert [r[f"f{j}"] for j in range(len(ks))] == [python_legacy(lines[r.i], k) for k in ks]


def test_sorted_concat_matches_python(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.randint(-50, 5000)) for _ in range(3000)]
    rows = list({v: (k, v) for k, v in rows}.values())  # distinct values, as order ids are
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: (r["values"], r["count"]) for r in concat_sorted_by_key(df, "k", "v", bucket_width=64).collect()}
    groups = collections.defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    assert got == {k: (",".join(str(v) for v in sorted(vs)), len(vs)) for k, vs in groups.items()}
