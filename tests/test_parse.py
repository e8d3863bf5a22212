"""Value parsing rules on hand-built odd inputs."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest
from pyspark.sql import functions as F

from vitalstat.functions import parse as p


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text, want", [
    (" 12 ", 12), ("n/a", None), ("12.0", None), ("12.7", None), ("1e3", None), ("-7", -7), ("+7", 7),
    (None, None), ("", None), ("99999999999999999999", None),
])
def test_whole_numbers(spark, text, want):
    assert one(spark, p.parse_bigint, text) == want


@pytest.mark.parametrize("text, want", [
    ("1.5", 1.5), ("-1.5", -1.5), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("1,5", None), ("", None),
    ("1d", None), ("0x1p3", None), ("n/a", None), ("Infinity", math.inf), ("-infinity", -math.inf),
    ("INFINITY", math.inf), ("inf", math.inf), ("-Inf", -math.inf), ("+INF ", math.inf), ("infinit", None), ("1e400", math.inf), (" 2.25 ", 2.25), (None, None),
])
def test_decimals(spark, text, want):
    assert one(spark, p.parse_double, text) == want


@pytest.mark.parametrize("text", ["NaN", "nan", "NAN", "-NaN", "+nan", " -nan "])
def test_nan_is_a_value(spark, text):
    assert math.isnan(one(spark, p.parse_double, text))


@pytest.mark.parametrize("text, want", [
    ("2021-03-04", dt.date(2021, 3, 4)), ("2021-3-4", dt.date(2021, 3, 4)),
    ("2021-03-04T10:00:00", dt.date(2021, 3, 4)), ("2021-03-04 anything", dt.date(2021, 3, 4)),
    ("2021", dt.date(2021, 1, 1)), ("2021-03", dt.date(2021, 3, 1)), (" 2021-03-04 ", dt.date(2021, 3, 4)),
    ("2021-02-30", None), ("2021/03/04", None), ("04/03/2021", None), ("21-03-04", None), (None, None),
    ("2021-03-04\n", dt.date(2021, 3, 4)), ("+2021-03-04", None),
])
def test_dates(spark, text, want):
    assert one(spark, p.parse_date, text) == want


@pytest.mark.parametrize("text, want", [
    ("ABC", True), ("AB", False), ("ABCD", False), ("abc", False), ("ZZ_WLD", False), ("AB1", False),
    ("ABC\n", False), ("ÄBC", False), (None, False),
])
def test_three_capitals(spark, text, want):
    assert one(spark, p.is_three_capitals, text) is want


@pytest.mark.parametrize("text, want", [
    ("-1", True), ("-1.5", True), ("0", False), ("-0.0", False), ("NaN", False), (None, False), ("junk", False),
    ("-Infinity", True),
])
def test_correction_flag(spark, text, want):
    assert one(spark, lambda c: p.is_below_zero(p.parse_double(c)), text) is want


def test_code_and_name_trimming(spark):
    # Made-up codes and names for the test: padding, tabs and a no-break space.
    row = spark.createDataFrame([("  abc  ", "\tName ", "Name ")], "a string, b string, c string").select(
        p.normalize_code("a").alias("a"), p.trim_spaces("b").alias("b"), p.trim_spaces("c").alias("c")
    ).first()
    assert (row["a"], row["b"], row["c"]) == ("ABC", "\tName", "Name ")


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2021, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    assert df.select(p.utc_date("ts").alias("d")).first()["d"] == dt.date(2021, 3, 4)


def test_long_digits_before_a_letter_are_refused_at_once(spark):
    texts = spark.createDataFrame([("7" * 400_000 + "x",)], "t string")
    start = time.monotonic()
    assert texts.select(p.parse_double(F.col("t")).alias("v")).first()["v"] is None
    assert time.monotonic() - start < 20
