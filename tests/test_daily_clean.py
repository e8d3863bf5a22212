"""The cleaned daily table, its filters and profiles against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitalstat.operators.daily import FEED_COLUMNS, MEASURE_COLUMNS, clean_daily, clean_whole_rows
from vitalstat.plans import daily


@pytest.mark.parametrize("name", ["silver_daily", "filter_country_code", "filter_valid_date",
                                  "duplicate_grain", "layer_counts", "exact_duplicate_rows",
                                  "snapshot_versions", "resolve_duplicates", "revision_history"])
def test_matches_reference_sql(spark, sf_medium, same_rows, name):
    job = getattr(daily, name)
    sql = getattr(daily, f"{name.upper()}_SQL")
    same_rows(job(spark, sf_medium), sf_medium, sql)


def test_rows_checked_as_a_whole_are_cleaned_alike(spark):
    """Only rows with an unusual character check every text; values made up for the test."""
    texts = ["1.5", "-2", "+.5", "5.", "1e3", "1E-2", "1-2", "1,5", "-", "", None, "1d", "0x1p3", " 7 ", "-NaN", "inf", "n/a", "1e400"]
    base = {"code": " abc ", "country": "Abc", "continent": "Asia", "date": "2021-3-4", "population": "12"}
    rows = []
    for k, text in enumerate(texts):
        for other in ("3.25", "n/a"):  # a usual and an unusual neighbour
            rows.append([base.get(c, text if c == MEASURE_COLUMNS[k] or c == "new_cases" else other) for c in FEED_COLUMNS])
    feed = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in FEED_COLUMNS))
    want, got = (sorted(map(str, clean(feed).collect())) for clean in (clean_daily, clean_whole_rows))
    assert got == want
    plan = clean_whole_rows(feed.where(F.lit(True)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat_ws") == 1  # one match for all measures of a row
