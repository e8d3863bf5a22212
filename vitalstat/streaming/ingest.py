"""Raw CSV files to bronze tables, and bronze to silver, with Structured
Streaming.

Each bronze table is fed by one file stream with a fixed all-text schema.
A triggered refresh (``availableNow``) processes every file that arrived
since the last run and stops; the checkpoint records which files were taken,
and the Parquet file sink commits each batch atomically, so a stopped job
resumes without losing or repeating lines. No stage shuffles: ingestion is a
scan, a projection and a write.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from vitalstat.operators.daily import FEED_COLUMNS, clean_whole_rows, raw
from vitalstat.streaming import headers
from vitalstat.streaming.lakehouse import Lakehouse, record_generation

HEADER_MISMATCH = "CSV header does not conform to the schema"
NEVER_TOO_OLD = "36500d"


@dataclass(frozen=True)
class CsvFeed:
    """How one landed CSV feed is read.

    ``columns`` fixes the header; when None the earliest landed file's header is
    the table's until it is rebuilt. ``lines_above_header`` lines precede the
    header; a line that is shorter than the header and fills at most its first
    ``fields_above_header`` fields counts as one of those above it.
    """

    table: str
    columns: tuple[str, ...] | None = None
    lines_above_header: int = 0
    trailing_delimiter: bool = False
    fields_above_header: int = 0


DAILY_RAW = CsvFeed("daily_raw", tuple(FEED_COLUMNS))
GDP_RAW = CsvFeed(
    "gdp_raw", None, lines_above_header=4, trailing_delimiter=True, fields_above_header=2,
)
HEALTH_CENTERS_RAW = CsvFeed("health_centers_density_raw")
HOSPITAL_BEDS_RAW = CsvFeed("hospital_beds_raw")
HOSPITAL_DENSITY_RAW = CsvFeed("hospital_density_raw")
HOSPITAL_MEDICINE_RAW = CsvFeed("hospital_medicine_raw")

HEALTH_FEEDS = {
    "health_centers_density": HEALTH_CENTERS_RAW,
    "hospital_beds": HOSPITAL_BEDS_RAW,
    "hospital_density": HOSPITAL_DENSITY_RAW,
    "hospital_medicine": HOSPITAL_MEDICINE_RAW,
}

SILVER_DAILY = "daily"
SILVER_DAILY_COMMENT = "Cleaned daily country-level time series; one row per raw row, corrections flagged"


LINEAGE_FIELDS = ("source_file_name", "ingested_at")
OTHER_WIDTH = "__other_width"


def header_log(lake: Lakehouse, feed: CsvFeed, generation: str) -> str:
    return lake.checkpoint_path("bronze", feed.table, generation, "headers")


def judge_landed(spark: SparkSession, lake: Lakehouse, feed: CsvFeed, source_dir: str, generation: str, rebuild: bool = False) -> list[str]:
    """Compare new files' headers with the table's; returns the paths of refused files.

    A table takes the layouts that it was built from: its feed's fixed columns, the
    earliest file's header at its first refresh, or all headers that a rebuild met.
    """
    log = header_log(lake, feed, generation)
    known = [list(feed.columns)] if feed.columns else headers.layouts(spark, log)[1]
    if not known and lake.exists(spark, "bronze", feed.table):
        known = [[c for c in lake.read(spark, "bronze", feed.table).columns if c not in LINEAGE_FIELDS]]
    return headers.judge_files(
        spark, source_dir, log, known, feed.fields_above_header, feed.trailing_delimiter, rebuild)


def _is_header(names: list[str], fields: list[str]) -> Column:
    """Whether a row's fields are the names of its file's header, in order."""
    same = raw(fields[0]).isin(names[0], "\ufeff" + names[0])
    for name, field in zip(names[1:], fields[1:]):
        same = same & raw(field).eqNullSafe(F.lit(name))
    return F.coalesce(same, F.lit(False))


def bronze_stream(
    spark: SparkSession, feed: CsvFeed, source_dir: str, names: list[str], lineage: bool = False,
    source_root: str | None = None, judged: DataFrame | None = None, layouts: list[list[str]] | None = None,
    kind: str = "csv",
) -> DataFrame:
    """Streaming rows of every new file in ``source_dir``, all fields as text exactly
    as written (empty field read as null), named by ``names``.

    With ``judged``, only its accepted files give rows, and each file's fields are bound
    by the names in its own header, one of ``layouts``; a column that a file lacks is null.
    Without it, every file must have the header ``names``.

    With ``lineage`` each row also carries ``source_file_name`` (base name of
    its file) and ``ingested_at`` (the time of its micro-batch). With
    ``source_root`` it carries ``source_file`` (the file's path below that
    root, with a leading ``/``) and ``file_modified_at`` instead.
    """
    layouts = layouts or [names]
    fields = [f"__{k}" for k in range(max(map(len, layouts)) + feed.trailing_delimiter)]
    checked = judged is None and not feed.lines_above_header  # then Spark compares the header, and fails on another
    if checked:
        fields[:len(names)] = names
    columns = [StructField(n, StringType()) for n in fields]
    reader = (
        spark.readStream.option("header", checked).option("enforceSchema", False).option("sep", headers.DELIMITERS[kind])
        .option("multiLine", True)
        .option("escape", '"')
        .option("pathGlobFilter", f"*.{kind}")
        # Files may land out of order; never skip one for being older than
        # the newest file already seen (the source's default is seven days).
        .option("maxFileAge", NEVER_TOO_OLD)
    )
    if feed.lines_above_header:
        columns.append(StructField(OTHER_WIDTH, StringType()))
        reader = reader.option("columnNameOfCorruptRecord", OTHER_WIDTH)
    rows = reader.schema(StructType(columns)).csv(source_dir)
    if feed.lines_above_header:
        rows = rows.where(raw(OTHER_WIDTH).isNull() | F.coalesce(*map(raw, fields[feed.fields_above_header:])).isNotNull())
    kept = [F.col("_metadata.file_path").alias("__path"), F.col("_metadata.file_name").alias("__name"),
            F.col("_metadata.file_modification_time").alias("__modified")]
    rows = rows.select(*map(raw, fields), *kept)
    if judged is not None:
        layout = F.array_position(F.array(*[F.array(*map(F.lit, own)) for own in layouts]), F.col("names"))
        rows = rows.join(judged.where("accepted").select(F.col("file_path").alias("__path"), layout.alias("__layout")), "__path")
    else:
        rows = rows.withColumn("__layout", F.lit(1))
    header, bound = F.lit(False), {name: F.lit(None).cast("string") for name in names}
    for number, own in enumerate(layouts, 1):
        here = F.col("__layout") == number
        header = header | (here & _is_header(own, fields))
        for name, field in zip(own, fields):
            bound[name] = raw(field) if len(layouts) == 1 else F.when(here, raw(field)).otherwise(bound[name])
    out = [bound[n].alias(n) for n in names]
    if lineage:
        out += [F.col("__name").alias("source_file_name"), F.current_timestamp().alias("ingested_at")]
    if source_root is not None:
        out += [relative_path(F.col("__path"), source_root).alias("source_file"), F.col("__modified").alias("file_modified_at")]
    return rows.where(~header).select(*out)


def relative_path(path: Column, root: str) -> Column:
    """A file path below ``root`` (URI scheme and authority ignored), with a
    leading ``/``."""
    bare_root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    bare = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.when(bare.startswith(bare_root + "/"), F.substring(bare, len(bare_root) + 1, 1 << 30)).otherwise(bare)


def _sink(df: DataFrame, spark: SparkSession, lake: Lakehouse, layer: str, table: str, generation: str | None):
    """Append a stream to a layered table, creating it on the first run. The
    table keeps its storage and checkpoint generation across runs."""
    exists = lake.exists(spark, layer, table)
    gen = lake.current_generation(spark, layer, table) if exists and generation is None else (generation or "g0")
    writer = (
        df.writeStream.format("parquet").option("compression", "zstd")
        .option("checkpointLocation", lake.checkpoint_path(layer, table, gen))
        .trigger(availableNow=True)
    )
    if not exists:
        writer = writer.option("path", lake.data_path(layer, table, gen))
    query = writer.toTable(lake.table(layer, table).replace("`", ""))
    if not exists:
        record_generation(spark, lake, layer, table, gen)
    return query


def start_bronze(
    spark: SparkSession, lake: Lakehouse, feed: CsvFeed, source_dir: str,
    lineage: bool = False, generation: str | None = None,
) -> StreamingQuery | None:
    """Start a triggered refresh of one bronze table from the accepted files in its
    landing folder; nothing starts where no file was ever accepted."""
    lake.create_layers(spark)
    log = header_log(lake, feed, generation or lake.current_generation(spark, "bronze", feed.table))
    kind, layouts = headers.layouts(spark, log)
    if not layouts:
        return None
    if lake.exists(spark, "bronze", feed.table):
        names = [c for c in lake.read(spark, "bronze", feed.table).columns if c not in LINEAGE_FIELDS]
    else:
        names = list(dict.fromkeys(name for own in layouts for name in own))
    rows = bronze_stream(spark, feed, source_dir, names, lineage, judged=headers.read_judged(spark, log), layouts=layouts, kind=kind)
    return _sink(rows, spark, lake, "bronze", feed.table, generation)


def start_silver_daily(spark: SparkSession, lake: Lakehouse, generation: str | None = None) -> StreamingQuery:
    """Start a triggered refresh of the silver daily table from the rows newly
    appended to bronze ``daily_raw``; the same mapping as the batch job."""
    lake.create_layers(spark)
    bronze = spark.readStream.table(lake.table("bronze", DAILY_RAW.table).replace("`", ""))
    query = _sink(clean_whole_rows(bronze), spark, lake, "silver", SILVER_DAILY, generation)
    return query


class HeaderMismatchError(RuntimeError):
    """Landed files whose headers differ from their tables' columns.

    ``refused`` has the paths of these files by table name.
    """

    def __init__(self, refused: dict[str, list[str]]):
        self.refused = refused
        found = "; ".join(f"{table}: {', '.join(paths)}" for table, paths in refused.items())
        super().__init__(f"{HEADER_MISMATCH} of the table, files refused for {found}")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; then raise the first failure, if any."""
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:
            failures.append(err)
    if failures:
        raise failures[0]


def refresh(
    spark: SparkSession, lake: Lakehouse, sources: dict[CsvFeed, str],
    lineage: bool = False, silver: bool = True, generation: str | None = None, rebuild: bool = False,
) -> None:
    """One triggered refresh: every bronze table takes its new files (the
    streams run concurrently), then, once all bronze streams ended, silver
    takes the rows newly appended to bronze daily. Each stream stops when
    caught up.

    Files with a changed header are passed over. A table that fails holds up no other
    one; only after everything else is up to date, the first failure is raised, or
    :class:`HeaderMismatchError` with the files refused in this refresh."""
    lake.create_layers(spark)
    refused, started, failures = {}, [], []
    for feed, source_dir in sources.items():
        try:
            own = generation or lake.current_generation(spark, "bronze", feed.table)
            if paths := judge_landed(spark, lake, feed, source_dir, own, rebuild):
                refused[feed.table] = paths
            started.append(start_bronze(spark, lake, feed, source_dir, lineage, generation))
        except Exception as err:
            failures.append(err)
    for query in filter(None, started):
        try:
            query.awaitTermination()
        except Exception as err:
            failures.append(err)
    if silver and DAILY_RAW in sources and lake.exists(spark, "bronze", DAILY_RAW.table):
        first_run = not lake.exists(spark, "silver", SILVER_DAILY)
        await_all([start_silver_daily(spark, lake, generation)])
        if first_run:
            lake.publish_comment(spark, "silver", SILVER_DAILY, SILVER_DAILY_COMMENT)
    if failures:
        raise failures[0]
    if refused:
        raise HeaderMismatchError(refused)


def full_refresh(spark: SparkSession, lake: Lakehouse, sources: dict[CsvFeed, str], lineage: bool = False) -> None:
    """Rebuild the bronze tables of ``sources`` and silver daily from every
    landed file, ignoring earlier progress. Files may have different headers;
    each value goes to the column that its own file names. Both tables and their
    checkpoints move to a new generation folder together; earlier folders are left
    as they were."""
    generation = lake.new_generation()
    tables = [("bronze", f.table) for f in sources] + ([("silver", SILVER_DAILY)] if DAILY_RAW in sources else [])
    for layer, table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {lake.table(layer, table)}")
    refresh(spark, lake, sources, lineage=lineage, generation=generation, rebuild=True)
