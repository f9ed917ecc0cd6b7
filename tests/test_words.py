import os

from ledgerline.jobs import words as jobs
from ledgerline.plans import words as plans
from tests.conftest import assert_matches_sql, sql_rows


def test_word_count_examples(spark):
    lines = spark.createDataFrame([("a b a",), ("a  b ",), ("",), ("A\tb",)], "value string")
    got = {r.word: r["count"] for r in plans.word_count(lines).collect()}
    assert got == {"a": 3, "b": 2, "": 3, "A\tb": 1}
    total = sum(got.values())
    assert total == sum(s.count(" ") + 1 for s in ["a b a", "a  b ", "", "A\tb"])


def test_word_count_writes_lines(spark, data_dir, tmp_path):
    out = str(tmp_path / "wc")
    df = jobs.word_count(spark, data_dir, out)
    assert_matches_sql(df, data_dir, plans.WORD_COUNT_SQL)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.startswith("part"))
    lines = text.split("\n")[:-1]
    assert len(lines) == df.count()
    parsed = {line.rsplit(", ", 1)[0]: int(line.rsplit(", ", 1)[1]) for line in lines}
    assert parsed == {r.word: r["count"] for r in df.collect()}


def test_word_count_nonempty(spark, data_dir):
    assert_matches_sql(jobs.word_count_nonempty(spark, data_dir), data_dir, plans.WORD_COUNT_NONEMPTY_SQL)


def test_top_words(spark, data_dir):
    assert_matches_sql(jobs.top_words(spark, data_dir), data_dir, plans.TOP_WORDS_SQL, ordered=True)


def test_distinct_words_approx(spark, data_dir):
    got = jobs.distinct_words_approx(spark, data_dir).collect()[0].distinct_words
    _, exact = sql_rows(data_dir, f"SELECT COUNT(*) FROM ({plans.WORD_COUNT_SQL})")
    n = exact[0][0]
    assert abs(got - n) <= 0.05 * n


def test_distinct_words_exact_when_small(spark):
    # made-up lines with few distinct tokens
    for k in (1, 7, 42, 99):
        lines = spark.createDataFrame([(" ".join(f"w{i}" for i in range(k)),), ("",)], "value string")
        assert plans.distinct_words_approx(lines).collect()[0].distinct_words == k + 1


def test_log_level_counts(spark, data_dir):
    assert_matches_sql(jobs.log_level_counts(spark, data_dir), data_dir, plans.LOG_LEVEL_COUNTS_SQL)
