"""Snapshot intake by changes, against a plain loop over files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalstat.operators.daily import FEED_COLUMNS, valid_daily_rows
from vitalstat.operators.snapshots import resolve_duplicates
from vitalstat.sources.tables import daily_feed
from vitalstat.streaming import snapshot_changes
from vitalstat.streaming.lakehouse import Lakehouse
from vitalstat.streaming.snapshot_changes import STORED_COLUMNS, stored_lines, take_in_snapshots

DDL = ", ".join([*(f"{c} string" for c in FEED_COLUMNS), "source_file string", "file_modified_at timestamp"])


def line(file, day, code, date, cases, country=None, continent=None):
    values = dict.fromkeys(FEED_COLUMNS) | {"code": code, "date": date, "new_cases": cases, "country": country, "continent": continent}
    return (*values.values(), file, dt.datetime(2021, 1, day))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stores_new_and_changed_versions_once(spark, scratch_dir):
    a, b = "2021-01-01", "2021-01-02"
    feed = [  # made up for the test
        line("f1", 1, "AAA", a, "1"), line("f1", 1, "AAA", a, "1"), line("f1", 1, None, None, "x"),
        line("f1", 1, "BBB", a, "1", country="n"),
        line("f2", 2, "AAA", a, "2"), line("f2", 2, None, None, "x"), line("f2", 2, "BBB", a, "1", continent="n"),
        line("f3", 3, "AAA", b, "5"), line("f3", 3, " aaa", b, "5"),
        line("f4", 4, "AAA", a, "1"), line("f4", 4, " aaa", b, "5"), line("f4", 4, "AAA", b, "5"),
    ]
    stored = [feed[0], feed[2], feed[3], feed[4], feed[6], feed[7], feed[8], feed[9]]
    for parts in ([4], [1, 2, 3, 4]):
        lake = Lakehouse(f"{scratch_dir}/{len(parts)}", f"changes{len(parts)}_")
        for last in parts:
            landed = spark.createDataFrame([r for r in feed if r[-1].day <= last], DDL)
            assert take_in_snapshots(spark, lake, landed)
            assert take_in_snapshots(spark, lake, landed) == []
        assert rows(stored_lines(spark, lake)) == sorted(stored, key=repr)
    spark.sql(f"DROP TABLE {lake.table('bronze', 'daily_changes')}")  # as after a restart without a catalog
    assert take_in_snapshots(spark, lake, spark.createDataFrame(feed, DDL)) == []
    assert rows(stored_lines(spark, lake)) == sorted(stored, key=repr)
    with pytest.raises(ValueError, match="f0"):
        take_in_snapshots(spark, lake, spark.createDataFrame([line("f0", 1, "AAA", a, "9")], DDL))


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_equals_a_loop_over_files(spark, scratch_dir, tables, request):
    feed = daily_feed(spark, request.getfixturevalue(tables)).select(*STORED_COLUMNS)
    lake = Lakehouse(scratch_dir, f"changes_{tables}_")
    take_in_snapshots(spark, lake, feed)
    keyed = feed.select(*STORED_COLUMNS, F.upper(F.trim("code")), F.expr("try_cast(date as date)")).collect()
    files, latest, want = {}, {}, []
    for row in keyed:
        files.setdefault((row["file_modified_at"], row["source_file"]), {}).setdefault(tuple(row)[26:], set()).add(tuple(row)[:26])
    for file in sorted(files):
        for key, lines in files[file].items():
            version = {x[:24] for x in lines}
            if latest.get(key) != version:
                want.extend(lines)
            latest[key] = version
    assert rows(stored_lines(spark, lake)) == sorted(want, key=repr)
    chosen = [F.col(c).cast("string") for c in ("country_code", "observation_date", "population", "new_cases", "total_deaths")]
    assert rows(resolve_duplicates(valid_daily_rows(stored_lines(spark, lake))).select(*chosen)) == rows(
        resolve_duplicates(valid_daily_rows(feed)).select(*chosen))


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_whole_lines_are_dealt_once_and_only_changed_ones_stay(spark, monkeypatch, words):
    monkeypatch.setattr(snapshot_changes, "MARK_WORDS", words)  # with one word, most lines share a bit
    feed = [line("f1", 1, f"C{n}", "2021-01-01", str(n)) for n in range(200)] + [line("f1", 1, None, None, "x")] * 2
    changed = [("f1", "C7", dt.date(2021, 1, 1), "v7"), ("f1", None, None, "v"), ("f2", "C8", dt.date(2021, 1, 1), "v8")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = snapshot_changes.changed_lines(spark.createDataFrame(feed, DDL), spark.createDataFrame(changed, snapshot_changes.CHANGED_DDL))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert rows(found) == sorted([(*feed[7], "v7"), (*feed[200], "v")], key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(") == 3  # the marks, the changed keys and the lines
