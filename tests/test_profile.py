"""Completeness profile, acceptable columns, grain duplicates and counts."""

from __future__ import annotations

from vitalstat.operators import profile as prof


def test_profile_rates_order_and_rounding(spark):
    # 32 rows: column a has 1 null (1/32 = 0.03125 rounds half up), b has 16.
    rows = [(None if i == 0 else "x", None if i < 16 else "y", "" if i % 2 else "NaN") for i in range(32)]
    df = spark.createDataFrame(rows, "a string, b string, `c d` string")
    got = [tuple(r) for r in prof.null_rate_profile(df).collect()]
    assert got == [("b", 16, 32, 0.5), ("a", 1, 32, 0.0313), ("c d", 0, 32, 0.0)]


def test_acceptable_columns_keep_exactly_forty_percent(spark):
    rows = [(None if i < 4 else "x", None if i < 5 else "x", "r") for i in range(10)]
    df = spark.createDataFrame(rows, "forty string, fifty string, _rescued_data string")
    names = sorted(r["column_name"] for r in prof.acceptable_columns(prof.null_rate_profile(df)).collect())
    assert names == ["forty"]


def test_empty_table_has_null_rates_and_no_acceptable_columns(spark):
    df = spark.createDataFrame([], "a string, b string")
    profile = prof.null_rate_profile(df)
    assert [r["null_rate"] for r in profile.collect()] == [None, None]
    assert prof.acceptable_columns(profile).count() == 0


def test_duplicate_grain_groups_null_keys(spark):
    rows = [("A", 1), ("A", 1), ("A", 2), (None, None), (None, None), (None, 3)]
    df = spark.createDataFrame(rows, "k string, d int")
    got = sorted((r["k"] or "", r["d"] or 0, r["record_count"]) for r in prof.duplicate_grain(df, ["k", "d"]).collect())
    assert got == [("", 0, 2), ("A", 1, 2)]


def test_layer_counts_match(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert tuple(prof.layer_counts(df, df.select("x")).first()) == (3, 3)


def test_preview_is_a_sub_multiset(spark):
    df = spark.range(120).selectExpr("id % 7 AS v")
    sample = prof.preview(df, 50)
    assert sample.count() == 50
    assert sample.exceptAll(df).count() == 0
