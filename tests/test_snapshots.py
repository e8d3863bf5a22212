"""Newest row per key, revisions, late rows and duplicate lines, on built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from vitalstat.operators import daily as d
from vitalstat.operators import snapshots as snap
from vitalstat.plans import daily

T1 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


def feed_rows(spark, rows):
    """Raw daily rows from (code, date, population, new_cases, new_deaths,
    total_cases, source_file, file_modified_at); other measures empty."""
    out = []
    for code, date, pop, nc, nd, tc, src, t in rows:
        values = {c: None for c in d.FEED_COLUMNS}
        values.update(code=code, country="Name", date=date, population=pop, new_cases=nc, new_deaths=nd, total_cases=tc)
        out.append(tuple(values[c] for c in d.FEED_COLUMNS) + (src, t))
    schema = ", ".join(f"{c} string" for c in d.FEED_COLUMNS) + ", source_file string, file_modified_at timestamp"
    return spark.createDataFrame(out, schema)


def test_newest_file_wins_with_total_tie_break(spark):
    feed = feed_rows(spark, [
        ("ABC", "2021-01-01", "10", "1.0", "0.0", "5.0", "/f/a.csv", T1),
        ("ABC", "2021-01-01", "10", "2.0", "0.0", "6.0", "/f/b.csv", T2),
        ("ABC", "2021-01-01", "10", "3.0", "0.0", "7.0", "/f/c.csv", T2),   # same time, greater name
        ("ABC", "2021-01-01", "10", "NaN", "0.0", "7.0", "/f/c.csv", T2),   # NaN is highest
        ("ABC", "2021-01-01", None, "9.0", "0.0", "7.0", "/f/c.csv", T2),   # null population is lowest
        ("xyz", "2021-01-01", "10", "1.0", "0.0", "1.0", "/f/a.csv", T1),   # lower-case code is normalised
        ("ZZ_", "2021-01-01", "10", "1.0", "0.0", "1.0", "/f/a.csv", T1),   # not a valid code
        ("DEF", "2021-02-30", "10", "1.0", "0.0", "1.0", "/f/a.csv", T1),   # impossible day
    ])
    got = {r["country_code"]: r for r in snap.resolve_duplicates(d.valid_daily_rows(feed)).collect()}
    assert set(got) == {"ABC", "XYZ"}
    best = got["ABC"]
    assert best["source_file"] == "/f/c.csv" and math.isnan(best["new_cases"]) and best["row_count"] == 5


def test_revision_history_compares_successive_files(spark):
    feed = feed_rows(spark, [
        ("ABC", "2021-01-01", "10", "1.0", "0.0", "5.0", "/f/a.csv", T1),
        ("ABC", "2021-01-01", "10", "1.0", "0.0", "5.0", "/f/b.csv", T2),
        ("ABC", "2021-01-02", "10", "1.0", None, "5.0", "/f/a.csv", T1),
        ("ABC", "2021-01-02", "10", "4.0", None, "8.0", "/f/b.csv", T2),
        ("ABC", "2021-01-03", "10", "NaN", "0.0", "5.0", "/f/a.csv", T1),
        ("ABC", "2021-01-03", "10", "NaN", "0.0", "5.0", "/f/b.csv", T2),
    ])
    got = [(str(r["observation_date"]), r["previous_source_file"], r["old_new_cases"], r["new_new_cases"])
           for r in snap.revision_history(d.valid_daily_rows(feed)).collect()]
    assert got == [("2021-01-02", "/f/a.csv", 1.0, 4.0)]


def test_late_rows_against_earlier_files(spark):
    t3 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    feed = feed_rows(spark, [
        ("ABC", "2021-01-20", "1", "1", "1", "1", "/f/a.csv", T1),
        ("ABC", "2021-01-01", "1", "1", "1", "1", "/f/b.csv", T2),   # 19 days behind, key new
        ("ABC", "2021-01-20", "1", "1", "1", "1", "/f/b.csv", T2),   # not late
        ("ABC", "2021-01-15", "1", "1", "1", "1", "/f/c.csv", t3),   # 5 days behind: not late
        ("ABC", "2021-01-01", "1", "1", "1", "1", "/f/c.csv", t3),   # late, key seen before
        ("DEF", "2020-01-01", "1", "1", "1", "1", "/f/c.csv", t3),   # first file with DEF: no watermark
    ])
    files = snap.numbered_files(feed)
    got = sorted(tuple(r) for r in snap.late_row_report(d.valid_daily_rows(feed), files).collect())
    assert got == [("/f/a.csv", 1, 1, 0, 0), ("/f/b.csv", 2, 2, 1, 1), ("/f/c.csv", 3, 3, 1, 0)]


def test_exact_duplicates_respect_case_and_nulls(spark):
    feed = feed_rows(spark, [
        ("ABC", "2021-01-01", None, "1", "1", "1", "/f/a.csv", T1),
        ("ABC", "2021-01-01", None, "1", "1", "1", "/f/a.csv", T1),
        ("abc", "2021-01-01", None, "1", "1", "1", "/f/a.csv", T1),
        ("ABC", "2021-01-01", None, "1", "1", "1", "/f/b.csv", T2),
    ])
    got = sorted(tuple(r) for r in snap.exact_duplicate_rows(feed).collect())
    assert got == [("/f/a.csv", 3, 2, 1), ("/f/b.csv", 1, 1, 0)]


def test_versions_number_files_and_mark_latest(spark):
    feed = feed_rows(spark, [
        ("ABC", "2021-01-01", "1", "1", "1", "1", "/f/b.csv", T1),
        (" abc", "2021-01-01", "1", "1", "1", "1", "/f/b.csv", T1),
        (None, None, "1", "1", "1", "1", "/f/b.csv", T1),
        ("ABC", "2021-01-01", "1", "1", "1", "1", "/f/a.csv", T1),
        ("ABC", "2021-01-02", "1", "1", "1", "1", "/f/c.csv", T2),
    ])
    got = [(r["version"], r["source_file"], r["row_count"], r["key_count"], r["is_latest"])
           for r in snap.file_versions(feed).orderBy("version").collect()]
    assert got == [(1, "/f/a.csv", 1, 1, False), (2, "/f/b.csv", 3, 2, False), (3, "/f/c.csv", 1, 1, True)]
    latest = snap.latest_snapshot_rows(feed, snap.file_versions(feed))
    assert [r["source_file"] for r in latest.collect()] == ["/f/c.csv"]


def test_rescued_values_as_json(spark):
    feed = feed_rows(spark, [
        ("ABC", "2021/01/01", "123.0", "1,5", "NaN", "7", "/f/a.csv", T1),
        ("ABC", "2021-01-01", "12", "1", "1", "1", "/f/a.csv", T1),
    ])
    got = [tuple(r) for r in d.rescued_data(feed).collect()]
    assert got == [("/f/a.csv", "ABC", "2021/01/01", '{"date":"2021/01/01","population":"123.0","new_cases":"1,5"}')]


def test_quarantine_reasons_in_rule_order(spark):
    feed = feed_rows(spark, [
        (None, "2021/01/01", "0", "1", "1", "-1", "/f/a.csv", T1),
        ("ABC", "2021-01-01", "12", "1", "1", "1", "/f/a.csv", T1),
        ("ABC", "2021-03-01", "12", "Infinity", "1", "1", "/f/a.csv", T1),
    ])
    accepted, quarantined = d.split_quarantine(feed)
    assert accepted.count() == 1
    reasons = sorted(tuple(r["reasons"]) for r in quarantined.collect())
    assert reasons == [
        ("range_measure", "future_date"),
        ("required_country_code", "required_observation_date", "type_mismatch", "range_population", "range_measure"),
    ]
    assert quarantined.filter(F.size("reasons") == 0).count() == 0


def test_daily_rules_count_every_failure(spark, scratch_dir):
    feed_rows(spark, [
        ("ABC", "2021-01-01", "10", "1.0", "0.0", "5.0", "/f/a.csv", T1),
        ("abc", "2021-01-01", "10", "1.0", "0.0", "5.0", "/f/b.csv", T2),    # the same country and day again
        (None, "2021-01-01", "0", "1.0", "0.0", "5.0", "/f/a.csv", T1),      # no code, no people
        ("ZZ_W", None, "10", "1.0", "0.0", "5.0", "/f/a.csv", T1),
        ("ABC", "2021-02-30", "10", "1.0", "0.0", "-5.0", "/f/a.csv", T1),   # impossible day, negative total
        ("DEF", "2021-01-02", "10", "NaN", "many", "5.0", "/f/a.csv", T1),   # after its file; two unusable values
        ("DEF", "2020-12-31", None, "-1.0", None, None, "/f/a.csv", T1),     # nothing wrong
    ]).write.parquet(f"{scratch_dir}/daily_country_feed.parquet")
    got = {r["rule"]: (r["failed_rows"], r["total_rows"]) for r in daily.quality_rules(spark, scratch_dir).collect()}
    assert got == {rule: (n, 7) for rule, n in {
        "required_country_code": 1, "required_observation_date": 2, "code_format": 1, "type_mismatch": 2,
        "range_population": 1, "range_measure": 2, "future_date": 1, "duplicate_key": 2}.items()}


def test_exact_duplicates_shuffle_no_texts(spark):
    feed = feed_rows(spark, [("ABC", "2021-01-01", "1", "1", "1", "1", "/f/a.csv", T1)])
    plan = snap.exact_duplicate_rows(feed)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert dealt and not any("new_cases" in line for line in dealt)
