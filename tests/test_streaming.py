"""File streams into layered tables, on CSV files written by the test."""

from __future__ import annotations

import datetime
import io
import os
import time
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from vitalstat.operators.daily import FEED_COLUMNS
from vitalstat.streaming import ingest
from vitalstat.streaming.lakehouse import Lakehouse, attach


def write(folder, name, lines, mtime=None, newline="\n", bom=False):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    if mtime:
        os.utime(path, (mtime, mtime))
    return path


def daily_line(code, date, cases="1.0"):
    values = {c: "" for c in FEED_COLUMNS}
    values.update(code=code, country='"Name, with comma"', date=date, new_cases=cases)
    return ",".join(values[c] for c in FEED_COLUMNS)


HEADER = ",".join(FEED_COLUMNS)


@pytest.fixture()
def lake(spark, scratch_dir):
    lh = Lakehouse(root=f"{scratch_dir}/lake", namespace=f"t{uuid.uuid4().hex[:8]}_")
    attach(spark, lh)
    return lh


def counts(spark, lake):
    return lake.read(spark, "bronze", "daily_raw").count(), lake.read(spark, "silver", "daily").count()


def test_refresh_is_incremental_and_keeps_text(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/daily"
    sources = {ingest.DAILY_RAW: folder}
    first = write(folder, "a.csv", [HEADER, daily_line(" abc ", "2021-01-01"), daily_line(" abc ", "2021-01-01")],
                  mtime=time.time() - 100)
    ingest.refresh(spark, lake, sources)
    assert counts(spark, lake) == (2, 2)
    ingest.refresh(spark, lake, sources)
    assert counts(spark, lake) == (2, 2)
    row = lake.read(spark, "bronze", "daily_raw").first()
    assert (row["code"], row["country"], row["population"]) == (" abc ", "Name, with comma", None)
    write(folder, "a.csv", [HEADER] + [daily_line("ABC", "2021-01-02")] * 3)     # overwritten in place
    ingest.refresh(spark, lake, sources)
    assert counts(spark, lake) == (2, 2)
    write(folder, "b.csv", [HEADER] + [daily_line("ABC", "2021-01-02")] * 3, mtime=time.time() - 10_000)
    ingest.refresh(spark, lake, sources)                                         # a late file is still taken
    assert counts(spark, lake) == (5, 5)
    silver = lake.read(spark, "silver", "daily").filter("country_code = 'ABC'").count()
    assert silver == 5 and os.path.exists(first)


def test_restart_resumes_from_recorded_progress(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/daily"
    sources = {ingest.DAILY_RAW: folder}
    write(folder, "a.csv", [HEADER, daily_line("ABC", "2021-01-01")])
    ingest.refresh(spark, lake, sources)
    for layer, name in (("bronze", "daily_raw"), ("silver", "daily")):
        spark.sql(f"DROP TABLE {lake.table(layer, name)}")       # as if the process restarted
    attach(spark, lake)
    write(folder, "b.csv", [HEADER, daily_line("ABC", "2021-01-02")])
    ingest.refresh(spark, lake, sources)
    assert counts(spark, lake) == (2, 2)


def test_reordered_header_is_refused(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/daily"
    sources = {ingest.DAILY_RAW: folder}
    write(folder, "a.csv", [HEADER, daily_line("ABC", "2021-01-01")])
    ingest.refresh(spark, lake, sources)
    swapped = FEED_COLUMNS.copy()
    swapped[0], swapped[1] = swapped[1], swapped[0]
    write(folder, "b.csv", [",".join(swapped), daily_line("ABC", "2021-01-02")])
    with pytest.raises(ingest.HeaderMismatchError):
        ingest.refresh(spark, lake, sources)
    assert lake.read(spark, "bronze", "daily_raw").count() == 1


def test_full_refresh_stores_each_line_once(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/daily"
    sources = {ingest.DAILY_RAW: folder}
    write(folder, "a.csv", [HEADER, daily_line("ABC", "2021-01-01")])
    ingest.refresh(spark, lake, sources)
    write(folder, "b.csv", [HEADER, daily_line("ABC", "2021-01-02")])
    ingest.full_refresh(spark, lake, sources)
    assert counts(spark, lake) == (2, 2)


def test_wide_feed_with_lines_above_header(spark, lake, scratch_dir):
    # Made-up release file in the landed layout: BOM, CRLF, four lines above
    # a quoted header, trailing delimiters.
    folder = f"{scratch_dir}/gdp"
    lines = ['"Data Source","Invented",', "", '"Last Updated Date","2024-06-30",', "",
             '"Country Name","Country Code","Indicator Name","Indicator Code","2019","2020",',
             '"Aland","ALA","Output","ECO.X","1,234.5","",',
             '"Bland","BLA","Output","ECO.X","..","7",']
    write(folder, "g1.csv", lines, newline="\r\n", bom=True)
    ingest.refresh(spark, lake, {ingest.GDP_RAW: folder})
    table = lake.read(spark, "bronze", "gdp_raw")
    assert table.columns == ["Country Name", "Country Code", "Indicator Name", "Indicator Code", "2019", "2020"]
    assert sorted(tuple(r) for r in table.collect()) == [
        ("Aland", "ALA", "Output", "ECO.X", "1,234.5", None), ("Bland", "BLA", "Output", "ECO.X", "..", "7")]
    write(folder, "g2.csv", lines[:5] + ['"Cland","","","","5","",', '"Dland","DLA","","","","",'], newline="\r\n", bom=True)
    ingest.refresh(spark, lake, {ingest.GDP_RAW: folder})
    assert lake.read(spark, "bronze", "gdp_raw").count() == 4    # empty identifiers and values are kept


@pytest.mark.parametrize("header, line", [
    ('"Country Code","Country Name","2019","2020",', '"BLA","Bland","1","2",'),
    ('"Country Name","Country Code","2019","2020","2021",', '"Bland","BLA","1","2","3",'),
    ('"Country Name","Country Code","2019",', '"Bland","BLA","1",'),
    ('"Country Name","Country Code","2019","Year 2020",', '"Bland","BLA","1","2",'),
    ('"Land","Kennung","Jahr 2019","Jahr 2020",', '"Bland","BLA","1","2",'),
], ids=["reordered", "added", "removed", "renamed", "without any known name"])
def test_changed_header_below_other_lines_is_refused(spark, lake, scratch_dir, header, line):
    folder = f"{scratch_dir}/gdp"
    above = ['"Data Source","Invented",', "", '"Last Updated Date","2024-06-30",', ""]   # made up for the test
    write(folder, "g1.csv", [*above, '"Country Name","Country Code","2019","2020",', '"Aland","ALA","1","2",'], newline="\r\n", bom=True)
    ingest.refresh(spark, lake, {ingest.GDP_RAW: folder})
    write(folder, "g2.csv", [*above, header, line], newline="\r\n", bom=True)
    with pytest.raises(ingest.HeaderMismatchError):
        ingest.refresh(spark, lake, {ingest.GDP_RAW: folder})
    assert [r["Country Code"] for r in lake.read(spark, "bronze", "gdp_raw").collect()] == ["ALA"]


ABOVE = ['"Data Source","Invented",', "", '"Last Updated Date","2024-06-30",', ""]   # made up for the tests


def release(folder, name, years, *rows):
    """A made-up economy release with one column per year."""
    return write(folder, name, [*ABOVE, ",".join(f'"{c}"' for c in ["Name", "Code", *years]) + ",",
                                *(",".join(f'"{v}"' for v in row) + "," for row in rows)], newline="\r\n", bom=True)


def test_refused_file_holds_up_no_other_table(spark, lake, scratch_dir):
    gdp, daily = f"{scratch_dir}/gdp", f"{scratch_dir}/daily"
    sources = {ingest.GDP_RAW: gdp, ingest.DAILY_RAW: daily}
    release(gdp, "g1.csv", ["2019"], ["Aland", "ALA", "1"])
    write(daily, "a.csv", [HEADER, daily_line("ABC", "2021-01-01")])
    ingest.refresh(spark, lake, sources)
    path = release(gdp, "g2.csv", ["2019", "2020"], ["Aland", "ALA", "1", "2"])
    release(gdp, "g3.csv", ["2019"], ["Bland", "BLA", "3"])
    write(daily, "b.csv", [HEADER, daily_line("ABC", "2021-01-02")])
    with pytest.raises(ingest.HeaderMismatchError, match="g2.csv") as error:
        ingest.refresh(spark, lake, sources)
    assert {table: [p.rsplit("/", 1)[-1] for p in paths] for table, paths in error.value.refused.items()} == {"gdp_raw": ["g2.csv"]}
    assert counts(spark, lake) == (2, 2) and os.path.exists(path)
    write(daily, "c.csv", [HEADER, daily_line("ABC", "2021-01-03")])
    ingest.refresh(spark, lake, sources)                      # refused once, not again
    assert counts(spark, lake) == (3, 3)
    assert sorted(tuple(r) for r in lake.read(spark, "bronze", "gdp_raw").collect()) == [("Aland", "ALA", "1"), ("Bland", "BLA", "3")]


def test_rebuild_binds_each_file_by_its_own_header(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/gdp"
    sources = {ingest.GDP_RAW: folder}
    release(folder, "g1.csv", ["2018", "2019"], ["Aland", "ALA", "1", "2"])
    ingest.refresh(spark, lake, sources)
    now = time.time()
    os.utime(release(folder, "g2.csv", ["2019", "2020", "2021"], ["Bland", "BLA", "3", "4", ""]), (now + 5, now + 5))
    os.utime(release(folder, "other.csv", ["x"], ["Cland", "CLA", "3"]), (now, now))
    write(folder, "unlike.csv", [*ABOVE, '"a","b","c",', '"1","2","3",'], mtime=now)
    with pytest.raises(ingest.HeaderMismatchError, match="g2.csv"):
        ingest.refresh(spark, lake, sources)
    with pytest.raises(ingest.HeaderMismatchError, match="unlike.csv"):
        ingest.full_refresh(spark, lake, sources)
    table = lake.read(spark, "bronze", "gdp_raw").select("Name", "Code", "2018", "2019", "2020", "2021", "x")
    expected = [("Aland", "ALA", "1", "2", None, None, None), ("Bland", "BLA", None, "3", "4", None, None),
                ("Cland", "CLA", None, None, None, None, "3")]
    assert sorted(map(tuple, table.collect())) == expected
    release(folder, "g4.csv", ["2018", "2019"], ["Dland", "DLA", "5", "6"])      # a layout that the rebuild met
    ingest.refresh(spark, lake, sources)
    assert table.sparkSession.table(lake.table("bronze", "gdp_raw")).where("Code = 'DLA'").select("2018", "2019").first()[:] == ("5", "6")


def test_format_is_found_from_the_landed_files(spark, lake, scratch_dir):
    write(f"{scratch_dir}/tabs", "a.tsv", ["Code\tYear", "A,B\t2019"])
    ingest.refresh(spark, lake, {ingest.HOSPITAL_BEDS_RAW: f"{scratch_dir}/tabs"})
    assert lake.read(spark, "bronze", "hospital_beds_raw").first()[:] == ("A,B", "2019")
    write(f"{scratch_dir}/other", "a.xlsx", ["Code"])
    with pytest.raises(ValueError, match="xlsx"):
        ingest.refresh(spark, lake, {ingest.HOSPITAL_DENSITY_RAW: f"{scratch_dir}/other"})


def test_raw_header_names_with_spaces(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/beds/data"
    write(folder, "beds.csv", ["IndicatorCode,Location type,Period", "HF_BEDS_10K,Country,2019"])
    ingest.refresh(spark, lake, {ingest.HOSPITAL_BEDS_RAW: folder})
    table = lake.read(spark, "bronze", "hospital_beds_raw")
    assert table.columns == ["IndicatorCode", "Location type", "Period"]
    assert table.first()["Location type"] == "Country"


def test_streamed_tables_are_compressed_well(spark, lake, scratch_dir):
    folder = f"{scratch_dir}/in"
    write(folder, "a.csv", [HEADER, daily_line("AAA", "2021-01-01")])
    ingest.refresh(spark, lake, {ingest.DAILY_RAW: folder})
    for layer, table in (("bronze", "daily_raw"), ("silver", "daily")):
        assert all(path.endswith(".zstd.parquet") for path in lake.read(spark, layer, table).inputFiles())
