"""Indicator jobs on built rows and against numpy recomputations."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from vitalstat.operators import indicators as ind
from vitalstat.plans import analysis

T1 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def gdp_rows(spark, rows):
    cols = ind.GDP_FEED_COLUMNS + ["source_file", "file_modified_at"]
    out = []
    for code, indicator, cells, src, t in rows:
        values = {c: None for c in cols}
        values.update(country_name=" Name ", country_code=code, indicator_name="Output", indicator_code=indicator,
                      source_file=src, file_modified_at=t, **cells)
        out.append(tuple(values[c] for c in cols))
    schema = ", ".join(f"{c} string" for c in ind.GDP_FEED_COLUMNS) + ", source_file string, file_modified_at timestamp"
    return spark.createDataFrame(out, schema)


def test_silver_gdp_takes_newest_file_and_parses_cells(spark):
    feed = gdp_rows(spark, [
        ("abc", ind.GDP_CURRENT, {"y2019": "1.0"}, "/g/a.csv", T1),
        ("abc", ind.GDP_CURRENT, {"y2019": " 12,345.60", "y2020": "..", "y2021": "x"}, "/g/b.csv", T2),
        ("ZZ_WLD", ind.GDP_CURRENT, {"y2019": "5"}, "/g/b.csv", T2),
    ])
    got = sorted((r["country_code"], r["year"], r["value"], r["is_aggregate"], r["country_name"]) for r in ind.silver_gdp(feed).collect())
    assert got == [("ABC", 2019, 12345.6, False, "Name"), ("ZZ_WLD", 2019, 5.0, True, "Name")]


def test_growth_needs_previous_year(spark):
    feed = gdp_rows(spark, [("ABC", ind.GDP_CONSTANT, {"y2018": "100", "y2019": "110", "y2021": "121", "y2022": "0", "y2023": "5"}, "/g/a.csv", T1)])
    got = sorted((r["year"], round(r["growth_pct"], 9)) for r in ind.gdp_growth(ind.silver_gdp(feed)).collect())
    assert got == [(2019, 10.0), (2022, -100.0)]


def test_revision_history_includes_first_publication(spark):
    feed = gdp_rows(spark, [
        ("ABC", ind.GDP_CURRENT, {"y2019": "100"}, "/g/a.csv", T1),
        ("ABC", ind.GDP_CURRENT, {"y2019": "110", "y2020": "5"}, "/g/b.csv", T2),
    ])
    got = sorted((r["year"], r["old_value"], r["new_value"], r["revision_pct"]) for r in ind.gdp_revision_history(feed).collect())
    assert got == [(2019, 100.0, 110.0, pytest.approx(10.0)), (2020, None, 5.0, None)]


def typed_health(spark, rows):
    schema = ("indicator_code string, country_code string, year int, dim1 string, value double, "
              "date_modified timestamp, file_modified_at timestamp, source_file string, is_latest_year boolean")
    return spark.createDataFrame(rows, schema)


def test_upsert_gap_fill_and_flags(spark):
    rows = typed_health(spark, [
        ("HF_X", "ABC", 2010, None, 1.0, T1, T1, "a", False),
        ("HF_X", "ABC", 2010, None, 2.0, T2, T1, "a", False),     # newer modification wins
        ("HF_X", "ABC", 2013, None, 4.0, T1, T1, "a", True),
        ("HF_X", "ABC", None, None, 9.0, T2, T2, "b", True),      # no year: not merged
        ("HF_X", "ABC", 2012, "Public", 0.0, T1, T1, "a", True),
    ])
    merged = ind.newest_indicator_values(rows)
    got = sorted((r["year"], r["dim1"] or "", r["value"]) for r in merged.collect())
    assert got == [(2010, "", 2.0), (2012, "Public", 0.0), (2013, "", 4.0)]
    filled = sorted((r["year"], r["value"], r["imputed"]) for r in ind.indicator_gap_fill(merged).filter("dim1 IS NULL").collect())
    assert filled == [(2010, 2.0, False), (2011, pytest.approx(2 + 2 / 3), True), (2012, pytest.approx(2 + 4 / 3), True), (2013, 4.0, False)]
    assert ind.latest_flag_check(merged).count() == 0
    latest = sorted((r["dim1"] or "", r["year"], r["value"]) for r in ind.latest_indicator_value(merged).collect())
    assert latest == [("", 2013, 4.0), ("Public", 2012, 0.0)]


def test_outliers_use_interpolated_quartiles(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    latest = analysis.latest_indicator_value(spark, tables).toPandas()
    got = {(r["indicator_code"], r["country_code"], r["dim1"]) for r in analysis.indicator_outliers(spark, tables).collect()}
    want = set()
    for code, g in latest.groupby("indicator_code"):
        q1, q3 = np.percentile(g.value, [25, 75])
        iqr = q3 - q1
        for r in g.itertuples():
            if r.value > q3 + 3 * iqr or r.value < q1 - 3 * iqr:
                want.add((code, r.country_code, r.dim1))
    assert got == want


def test_quality_rule_sets_are_complete(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert {r["rule"] for r in analysis.gdp_quality_rules(spark, tables).collect()} == {
        "code_format", "unknown_code", "duplicate_key", "missing_marker", "value_unparsed", "value_not_positive"}
    health = analysis.health_quality_rules(spark, tables).collect()
    assert len(health) == 7 and len({r["total_rows"] for r in health}) == 1


def test_economy_rules_count_rows_and_cells(spark):
    feed = gdp_rows(spark, [
        ("abc ", "I", {"y1990": "1,000.5", "y1991": " .. ", "y1992": "x"}, "/g/a.csv", T1),
        ("ABC", "I", {"y1990": "0", "y1991": "-1", "y1992": "NaN"}, "/g/a.csv", T1),   # same code and indicator again
        ("ABC", "I", {}, "/g/b.csv", T2),                                              # another file: no repetition
        ("DEF", "I", {"y1990": "Infinity"}, "/g/a.csv", T1),                           # not in the metadata
        ("ZZ_WLD", "I", {"y1990": "5"}, "/g/a.csv", T1),
        ("A1", "I", {}, "/g/a.csv", T1),
    ])
    metadata = spark.createDataFrame([(" abc",), ("XYZ",)], "country_code string")
    got = {r["rule"]: (r["unit"], r["failures"], r["checked"]) for r in ind.gdp_quality_rules(feed, metadata).collect()}
    cells = 6 * len(ind.YEAR_COLUMNS)
    assert got == {
        "code_format": ("row", 1, 6), "unknown_code": ("row", 1, 6), "duplicate_key": ("row", 2, 6),
        "missing_marker": ("cell", 1, cells), "value_unparsed": ("cell", 1, cells), "value_not_positive": ("cell", 4, cells),
    }


def test_health_rules_count_rows(spark):
    rows = typed_health(spark, [
        ("HF_X", "ABC", 2010, None, 0.0, T1, T1, "a", True),
        ("HF_X", "ABC", 2010, None, 1.0, T1, T1, "a", None),       # same key in the same file
        ("HF_X", "ABC", 2010, None, 1.0, T1, T1, "b", False),      # the same key in another file
        ("HF_X", "ABC", None, "Public", None, T1, T1, "a", True),
        ("HF_X", "EUR1", 2010, None, -2.0, T1, T1, "a", True),
        (ind.MEDICINE_AVAILABILITY, "ABC", 2010, None, 100.5, T1, T1, "a", True),
        (ind.MEDICINE_AVAILABILITY, "ABC", 2011, None, 100.0, T1, T1, "a", True),
        ("HF_X", "DEF", 2010, None, 100.5, T1, T1, "a", True),
    ])
    got = {r["rule"]: (r["failed_rows"], r["total_rows"]) for r in ind.health_quality_rules(rows).collect()}
    assert got == {rule: (n, 8) for rule, n in {
        "required_value": 1, "year_unparsed": 1, "flag_unparsed": 1, "code_format": 1,
        "negative_value": 1, "percent_above_100": 1, "duplicate_key": 2}.items()}
