"""The date and number rules against a plain Python statement of the same rules, on random text."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import order_day
from ledgerline.functions.numbers import parse_number

WS = " \t"


def python_day(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.\d+)?)?", t)
    if not m:
        return None
    if m.group(4) is not None and not (int(m.group(4)) < 24 and int(m.group(5)) < 60 and int(m.group(6)) < 60):
        return None
    try:
        # datetime.date rejects year 0 and impossible days, as the rule does
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_long(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?\d+)[ \t\n\r\f\v]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def python_money(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?\d+(?:\.\d{0,2})?)[ \t\n\r\f\v]*", text)
    if not m:
        return None
    v = Decimal(m.group(1)).quantize(Decimal("0.01"))
    return v if abs(v) < Decimal(10) ** 16 else None


def random_date_text(rng):
    y = rng.choice(["2021", "2022", "2023", "0000", "1999", "21", "20222"])
    mo = rng.choice(["1", "01", "2", "02", "12", "13", "00", "4", "004"])
    d = rng.choice(["1", "01", "28", "29", "30", "31", "32", "00", "9"])
    sep = rng.choice(["-", "-", "-", "/"])
    text = f"{y}{sep}{mo}{sep}{d}"
    if rng.random() < 0.6:
        h = rng.choice(["0", "00", "5", "23", "24", "9"])
        mi = rng.choice(["0", "00", "59", "60", "7"])
        s = rng.choice(["0", "00", "59", "60", "3"])
        text += rng.choice([" ", " ", "T", "  "]) + f"{h}:{mi}:{s}" + rng.choice(["", "", ".0", ".123", "."])
    if rng.random() < 0.2:
        text = rng.choice(WS) + text
    if rng.random() < 0.2:
        text = text + rng.choice(WS)
    return rng.choice([text, text, text, text, None, "", "n/a", "junk"])


def random_number_text(rng):
    digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 21)))
    text = rng.choice(["", "+", "-"]) + digits
    if rng.random() < 0.4:
        text += rng.choice([".", ".5", ".25", ".125", ",50"])
    if rng.random() < 0.2:
        text = rng.choice(["o", "x", '"']) + text
    if rng.random() < 0.3:
        text = rng.choice(WS) + text + rng.choice(WS)
    return rng.choice([text, text, text, None, "", " "])


def test_order_day_rule(spark):
    rng = random.Random(7)
    texts = [random_date_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.day for r in df.select("i", order_day("t").alias("day")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_day(t), t


def test_number_rules(spark):
    rng = random.Random(11)
    texts = [random_number_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select(
        "i",
        parse_number(F.col("t"), T.LongType()).alias("l"),
        parse_number(F.col("t"), T.DecimalType(18, 2)).alias("m"),
    ).collect()
    for r in out:
        t = texts[r.i]
        assert r.l == python_long(t), t
        assert r.m == python_money(t), t


def test_number_rule_as_sql_text(spark):
    from ledgerline.functions.numbers import number_sql

    rng = random.Random(13)
    texts = [random_number_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select(
        "i",
        F.expr(number_sql("t", T.LongType())).alias("l"),
        F.expr(number_sql("t", T.DecimalType(18, 2))).alias("m"),
        F.expr(number_sql("t", T.IntegerType())).alias("n"),
    ).collect()
    for r in out:
        t = texts[r.i]
        assert r.l == python_long(t), t
        assert r.m == python_money(t), t
        v = python_long(t)
        assert r.n == (v if v is not None and -(2**31) <= v < 2**31 else None), t
