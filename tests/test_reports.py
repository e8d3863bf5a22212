"""Reports across sources and published tables, on rows built for the tests."""

from __future__ import annotations

import datetime as dt

from vitalstat.operators import analysis as an
from vitalstat.operators.indicators import GDP_CURRENT
from vitalstat.plans import catalog
from vitalstat.streaming.lakehouse import Lakehouse

UTC = dt.timezone.utc
DAY = dt.date(2021, 3, 1)


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "country_code string, country_name string, continent string, observation_date date, file_modified_at timestamp")


def economy(spark, rows):
    return spark.createDataFrame(rows, "country_code string, country_name string, indicator_code string, year int")


def health(spark, rows):
    return spark.createDataFrame(rows, "indicator_code string, country_code string, country_name string, parent_location_code string, year int, value double")


def test_coverage_counts_countries_once(spark):
    T = dt.datetime(2021, 4, 1, tzinfo=UTC)
    daily = daily_rows(spark, [("ABC", "A", None, DAY, T), ("ABC", "A", None, DAY, T), ("DEF", "D", None, dt.date(2020, 1, 1), T)])
    gdp = economy(spark, [("ABC", "A", GDP_CURRENT, 2020), ("GHI", "G", GDP_CURRENT, 2020), ("ZZ_W", "W", GDP_CURRENT, 2020), ("ABC", "A", "other", 1999)])
    capacity = health(spark, [("HF_X", "GHI", "G", None, 2015, 1.0), ("HF_X", "GHI", "G", None, 2015, 2.0),
                              ("HF_X", "ABC", "A", None, None, 1.0), ("HF_X", "ABC", "A", None, 2016, None)])
    got = sorted(tuple(r) for r in an.coverage_report(daily, gdp, capacity).collect())
    assert got == [("HF_X", 2015, 1, 1), ("daily", 2020, 1, 0), ("daily", 2021, 1, 0), ("gdp", 2020, 2, 1)]


def test_freshness_ignores_days_after_their_file(spark):
    early, late = dt.datetime(2021, 3, 1, 12, tzinfo=UTC), dt.datetime(2021, 5, 1, tzinfo=UTC)
    files = "source_file string, file_modified_at timestamp"
    daily = daily_rows(spark, [("ABC", "A", None, DAY, early), ("ABC", "A", None, dt.date(2021, 3, 2), early)])
    got = {r["source"]: tuple(r)[1:2] + tuple(r)[3:] for r in an.data_freshness(
        spark.createDataFrame([("a", early), ("a", early), ("b", late)], files), daily,
        spark.createDataFrame([("g", late)], files), economy(spark, [("ABC", "A", GDP_CURRENT, 2019)]),
        spark.createDataFrame([("HF_X", "h", early), ("HF_Y", "h", late)], "indicator_code string, " + files),
        health(spark, [("HF_X", "ABC", "A", None, 2014, 1.0), ("HF_X", "ABC", "A", None, 2018, None), ("HF_Y", "ABC", "A", None, 2018, None)]),
    ).collect()}
    assert got == {"daily": (2, DAY, 2021), "gdp": (1, None, 2019), "HF_X": (1, None, 2014), "HF_Y": (1, None, None)}


def test_continents_and_world_per_day(spark):
    counts = spark.createDataFrame(
        [("ABC", DAY, 1.0, None), ("DEF", DAY, float("nan"), 2.0), ("GHI", DAY, 4.0, 1.0), ("JKL", DAY, -1.0, None)],
        "country_code string, observation_date date, new_cases double, new_deaths double")
    dimension = spark.createDataFrame([("ABC", "Asia"), ("DEF", "Asia"), ("GHI", "Europe"), ("JKL", None)], "country_code string, continent string")
    got = sorted((r["level"], r["continent"] or "", r["countries"], r["new_cases"], r["new_deaths"])
                 for r in an.continent_daily_rollup(counts, dimension).collect())
    assert got == [("continent", "Asia", 2, 1.0, 2.0), ("continent", "Europe", 1, 4.0, 1.0), ("world", "", 4, 4.0, 3.0)]


def test_dimension_takes_common_names_by_source(spark):
    T = dt.datetime(2021, 4, 1, tzinfo=UTC)
    daily = daily_rows(spark, [("ABC", n, c, DAY, T) for n, c in [("B", "Asia"), ("A", None), ("A", "Europe"), ("B", "Asia"), (None, "Asia")]]
                       + [("DEF", None, None, DAY, T)])
    capacity = health(spark, [("HF_X", "ABC", "H", "EUR", 2015, 1.0), ("HF_X", "DEF", "Health", None, 2015, None), ("HF_X", "WORLD", "W", "X", 2015, 1.0)])
    gdp = economy(spark, [("GHI", "Other", "other", 2020), ("JKL", "Economy", GDP_CURRENT, 2020), ("ZZ_W", "W", GDP_CURRENT, 2020)])
    metadata = spark.createDataFrame([(" ghi", "Meta", "R", "High"), ("long", "L", None, None)],
                                     "country_code string, table_name string, region string, income_group string")
    got = sorted((tuple(r) for r in an.country_dimension(daily, capacity, gdp, metadata).collect()), key=lambda r: r[0])
    assert got == [
        ("ABC", "A", "Asia", "EUR", None, None, True, False, True),     # two names equally often: the smaller
        ("DEF", "Health", None, None, None, None, True, False, True),
        ("GHI", "Meta", None, None, "R", "High", False, True, False),
        ("JKL", "Economy", None, None, None, None, False, True, False),
    ]


def test_published_table_has_its_rows_and_description(spark, scratch_dir):
    lake = Lakehouse(root=scratch_dir, namespace="reports_")
    for rows in ([("a", 1)], [("b", 2), ("c", None)]):  # the second replaces the first
        catalog.publish(spark, lake, spark.createDataFrame(rows, "`a name` string, n int"), "gold", "example", "Made for a test")
        assert sorted(map(tuple, spark.table(lake.table("gold", "example")).collect())) == rows
    described = {r["col_name"]: r["data_type"] for r in lake.describe(spark, "gold", "example").collect()}
    assert (described["a name"], described["n"], described["Comment"]) == ("string", "int", "Made for a test")
