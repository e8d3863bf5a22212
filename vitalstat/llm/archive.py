"""A content-addressed web archive in WARC files.

Payload bytes are stored once: of equal payloads one record is the response that
holds them, the others are revisits that name it. Reading gives two tables, the exact
record headers and the payloads by their verified SHA-256, and a join of the two
restores every record.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.storage import shared_folder

LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 2000
ID_PREFIX = "urn:page:"
BATCH_BYTES = 1 << 24


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per row of ``pages`` to new gzipped WARC files in ``path``.

    Payloads of at least ``LEAST_SHARED_BYTES`` bytes are shared; the record with the
    largest id holds them. Rows that repeat that id with that payload hold it as well.
    A null payload is empty; a null id or URL leaves its header out. Control
    characters and spaces of a URL are percent-encoded, each as its own code. All
    records carry the time of writing as their date.
    """
    records = pages.select(
        F.col(f"`{page_id}`").cast("string").alias("id"), F.col(f"`{page_id}`").alias("number"), F.col(f"`{url}`").alias("url"),
        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload"))
    holders = records.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("shared")).agg(
        F.max("number").alias("holder"), F.count("*").alias("uses")).where("uses > 1 and holder is not null")
    revisit = F.col("holder").isNotNull() & ~F.col("number").eqNullSafe(F.col("holder"))
    unsafe = r"[\x00-\x20\x7F]"
    encoded = F.transform(F.split("url", ""), lambda c: F.when(c.rlike(unsafe), F.concat(F.lit("%"), F.hex(c))).otherwise(c))
    target = F.when(F.col("url").rlike(unsafe), F.array_join(encoded, "")).otherwise(F.col("url"))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), "id", F.lit(">"))),
        header("WARC-Date", written),
        header("WARC-Target-URI", target),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("holder").cast("string"), F.lit(">")))).otherwise(""),
        F.when(revisit, header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload")), F.lit("\r\n\r"),  # the writer ends the record with \n
    )
    records.join(holders, F.col("digest") == F.col("shared"), "left").select(record).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(header, digest, payload) of every record; revisits have no payload.

    Records are found by their stated lengths, so payloads may hold anything. Files are
    unpacked piece by piece, also those with a compressed part for every record. A record
    that is cut short or whose payload does not have its stated digest raises an error.
    """
    schema = pa.schema([("header", pa.string()), ("digest", pa.string()), ("payload", pa.binary())])

    def records_of(archive: gzip.GzipFile) -> Iterator[tuple[str, str, bytes | None]]:
        while line := archive.readline():
            lines = []
            while line not in (b"\r\n", b""):
                lines.append(line)
                line = archive.readline()
            header = b"".join(lines).decode().removesuffix("\r\n")
            fields = dict(text.split(": ", 1) for text in header.split("\r\n")[1:])
            length, digest = int(fields["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
            content = archive.read(length)
            payload = content if fields["WARC-Type"] == "response" else None
            if len(content) < length or archive.read(4) != b"\r\n\r\n" or (
                    payload is not None and hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged archive record: {header}")
            yield header, digest, payload

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as archive:
                    for row in records_of(archive):
                        rows.append(row)
                        size += len(row[0]) + len(row[2] or b"")
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, "header string, digest string, payload binary")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it was archived: page_id, url, record_type, refers_to, header,
    payload, payload_bytes and payload_digest (SHA-1), revisits with the payload they name."""
    records = read_records(spark, path)
    payloads = records.where("payload is not null").select(
        F.col("digest").alias("stored"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")).dropDuplicates(["stored"])

    def field(name: str, pattern: str = "(.*)") -> Column:
        return F.nullif(F.regexp_extract("header", f"\\r\\n{name}: {pattern}(?:\\r\\n|$)", 1), F.lit(""))

    return records.select("header", "digest").join(payloads, F.col("digest") == F.col("stored")).select(
        field("WARC-Record-ID", f"<{ID_PREFIX}(.*)>").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), field("WARC-Refers-To", f"<{ID_PREFIX}(.*)>").cast("long").alias("refers_to"),
        "header", "payload", "payload_bytes", "payload_digest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a new archive and read back from it."""
    path = shared_folder(spark)
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
