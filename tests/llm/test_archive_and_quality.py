"""Archive records as other readers expect them, and column names that clash."""

from __future__ import annotations

import glob
import gzip

from vitalstat.llm import archive, quality


def test_records_are_dated_and_urls_keep_their_characters(spark, scratch_dir):
    big = "é" * 600
    pages = [(1, "http://a/x\ty z", big, "r"), (2, "http://a/\n", big, "r"), (3, None, None, "r"), (4, "http://a/%20", "\r\n\r\nWARC/1.1", "r")]
    path = f"{scratch_dir}/warc"
    # The extra column has the name of a header part.
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    got = {r["page_id"]: r for r in archive.read_archive(spark, path).collect()}
    assert {k: r["url"] for k, r in got.items()} == {1: "http://a/x%09y%20z", 2: "http://a/%0A", 3: None, 4: "http://a/%20"}
    assert {k: r["payload"].decode() for k, r in got.items()} == {k: html or "" for k, _, html, _ in pages}
    assert (got[1]["record_type"], got[1]["refers_to"], got[2]["record_type"]) == ("revisit", 2, "response")
    assert all("\r\nWARC-Date: 20" in r["header"] for r in got.values())


def test_reads_archives_with_a_compressed_part_per_record(spark, scratch_dir):
    path = f"{scratch_dir}/warc"
    html = [("a" * n, n) for n in (0, 5, 2000)]
    archive.write_archive(spark.createDataFrame(html, "html string, page_id long").selectExpr("*", "'http://a/' url"), path)
    want = sorted(r["header"] for r in archive.read_records(spark, path).collect())
    whole = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    parts = [b"WARC/1.1" + part for part in whole.split(b"WARC/1.1")[1:]]
    scratch = f"{scratch_dir}/other.gz"
    with open(scratch, "wb") as file:
        file.write(b"".join(gzip.compress(part) for part in parts))
    assert sorted(r["header"] for r in archive.read_records(spark, scratch).collect()) == want


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archive.write_archive(none, f"{scratch_dir}/warc")
    assert archive.read_archive(spark, f"{scratch_dir}/warc").isEmpty()
    assert quality.judge(quality.measure(spark.createDataFrame([], "doc_id long, source string, text string"))).isEmpty()


def test_quality_keeps_columns_named_like_its_own(spark):
    prose = " ".join(f"w{n}" for n in range(60))
    docs = spark.createDataFrame(
        [(1, "a", prose, 7, "x", "y"), (2, None, None, 8, "x", "y"), (3, "a", prose + " #" * 40, 9, None, None)],
        "doc_id long, source string, text string, n_docs int, symbols_offender string, host string")
    got = {r["doc_id"]: r for r in quality.judge(quality.measure(docs)).collect()}
    assert [got[i]["n_docs"] for i in (1, 2, 3)] == [7, 8, 9] and got[1]["symbols_offender"] == "x" and got[1]["host"] == "y"
    assert (got[1]["kept"], got[2]["base_failed"], got[2]["kept"]) == (True, True, False)
