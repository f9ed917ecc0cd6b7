from pyspark.sql import functions as F

from ledgerline.functions.text import field_at, legacy_field, literal_pattern, split_fields, tokens


def test_literal_pattern_escapes_regex_characters(spark):
    # made-up lines with separators that are special in regular expressions
    df = spark.createDataFrame([("a.b|c.d",), ("x*y*z",)], "v string")
    got = df.select(
        split_fields(F.col("v"), ".").alias("dot"), split_fields(F.col("v"), "*").alias("star")
    ).collect()
    assert got[0].dot == ["a", "b|c", "d"]
    assert got[1].star == ["x", "y", "z"]
    assert literal_pattern("|") == "\\|"


def test_tokens_keep_empty_and_tabs(spark):
    df = spark.createDataFrame([(" a\tb  c ",), ("",)], "v string")
    got = [r.t for r in df.select(tokens(F.col("v")).alias("t")).collect()]
    assert got == [["", "a\tb", "", "c", ""], [""]]


def test_field_at_out_of_range_is_null(spark):
    df = spark.createDataFrame([("1|2",)], "v string")
    r = df.select(field_at(split_fields(F.col("v")), 1).alias("b"), field_at(split_fields(F.col("v")), 5).alias("z")).first()
    assert (r.b, r.z) == ("2", None)


def test_legacy_field_rules(spark):
    df = spark.createDataFrame([("a|b",), ("a|b|c|d",), ("solo",)], "v string")
    got = df.select(
        legacy_field(F.col("v"), 1).alias("f1"),
        legacy_field(F.col("v"), 3).alias("f3"),
        legacy_field(F.col("v"), None).alias("last"),
    ).collect()
    assert [tuple(r) for r in got] == [("a", "b", "b"), ("a", "c", "d"), ("solo", "solo", "solo")]
