"""A bronze table of complete daily snapshots that grows only by what is new or changed.

Every snapshot repeats all history. Per country and day, a file's version of the data is
the set of its different lines; it is stored only when it differs from the version in the
newest earlier file with that country and day. The newest row per country and day is
therefore the same as over all snapshots, from a small part of the lines.

Each intake adds one partition and touches no other. Its list of files is written last
and makes it count, so an interrupted intake leaves nothing that readers see, and the
next one takes the same files in again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import normalize_code, parse_date
from vitalstat.operators.daily import FEED_COLUMNS, LINEAGE_COLUMNS, line_digest, raw
from vitalstat.streaming.lakehouse import Lakehouse

CHANGES = "daily_changes"
STORED_COLUMNS = [*FEED_COLUMNS, *LINEAGE_COLUMNS]
STORED_DDL = ", ".join([*(f"`{c}` string" for c in FEED_COLUMNS), "source_file string, file_modified_at timestamp, key_version string"])
FILES_DDL = "source_file string, file_modified_at timestamp, intake string"
CHANGED_DDL = "source_file string, country_code string, observation_date date, key_version string"
FILE_ORDER = ["file_modified_at", "source_file"]
MARK_WORDS = 1 << 20  # of 64 bits each


def _key() -> list[Column]:
    return [normalize_code(raw("code")).alias("country_code"), parse_date(raw("date")).alias("observation_date")]


def key_versions(feed: DataFrame) -> DataFrame:
    """Per file, country and day, ``version``: equal for equal sets of different lines.

    Digests are combined in any order, so no set is gathered. Lines are dealt once, by
    file, country and day; that serves both the dropping of repeats and the sums."""
    digest = line_digest()
    halves = [F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint").alias(name) for start, name in ((1, "high"), (16, "low"))]
    group = ["source_file", "country_code", "observation_date"]
    lines = feed.select(*LINEAGE_COLUMNS, *_key(), *halves).repartition(*group).distinct()
    return lines.groupBy(*LINEAGE_COLUMNS, *group[1:]).agg(
        F.struct(F.count(F.lit(1)).alias("lines"), F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low")).alias("version"))


def changed_versions(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The files, countries and days to store of new snapshot files, with ``key_version``.

    ``stored`` holds what earlier files left. The window sees one row per file and key."""
    parts = F.split("last.key_version", ":")
    version = F.struct(*[parts[k].cast("bigint").alias(name) for k, name in enumerate(("lines", "high", "low"))])
    last = stored.groupBy(*_key()).agg(F.max(F.struct(*FILE_ORDER, "key_version")).alias("last")).select(
        "country_code", "observation_date", *[F.col(f"last.{c}") for c in FILE_ORDER], version.alias("version"), F.lit(False).alias("is_new"))
    order = Window.partitionBy("country_code", "observation_date").orderBy("is_new", *FILE_ORDER)
    return key_versions(feed).withColumn("is_new", F.lit(True)).unionByName(last).select(
        "*", F.lag("version").over(order).alias("before")
    ).where(F.col("is_new") & ~F.col("version").eqNullSafe(F.col("before"))).select(
        "source_file", "country_code", "observation_date", F.concat_ws(":", "version.lines", "version.high", "version.low").alias("key_version"))


def _place() -> Column:
    """One value that stands for a file, country and day, nulls included."""
    texts = [F.col(c).cast("string") for c in ("source_file", "country_code", "observation_date")]
    return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])))


def changed_lines(feed: DataFrame, changed: DataFrame) -> DataFrame:
    """The lines of ``feed`` that belong to ``changed``, each once per file, with ``key_version``.

    ``changed`` is read twice. Its first reading marks a bit per file, country and day, so
    that most other lines stay where they are; those that share a bit by chance are told
    apart by the join. The bits' number is fixed: when many are set, more lines travel.
    Lines are dealt by one value that is never null, which also serves to drop repeats."""
    hashed = F.xxhash64("source_file", "country_code", "observation_date")
    marked = changed.select(hashed.alias("hashed")).select(
        F.expr(f"(hashed >>> 6) % {MARK_WORDS}").alias("word"), F.expr("shiftleft(1L, cast(hashed & 63 as int))").alias("bit"))
    marks = marked.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    lines = feed.select(*STORED_COLUMNS, *_key()).withColumn("hashed", hashed).join(
        F.broadcast(marks), F.expr(f"(hashed >>> 6) % {MARK_WORDS}") == F.col("word")
    ).where("bits & shiftleft(1L, cast(hashed & 63 as int)) != 0").select(*[raw(c) for c in STORED_COLUMNS], _place().alias("place"))
    return lines.join(changed.select(_place().alias("place"), "key_version"), "place").distinct().select(
        *[raw(c) for c in STORED_COLUMNS], "key_version")


def _files_taken(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(FILES_DDL).parquet(f"{path}/files")
    except Exception as err:  # nothing taken in yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], FILES_DDL)


def _publish(spark: SparkSession, lake: Lakehouse, name: str, intakes: set[str]) -> None:
    """Show readers the partitions of all complete intakes, also in a new catalog."""
    table, rows = lake.table("bronze", name), f"{lake.data_path('bronze', name)}/rows"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STORED_DDL}, intake string) USING parquet PARTITIONED BY (intake) LOCATION '{rows}'")
    if intakes:
        parts = " ".join(f"PARTITION (intake = '{intake}')" for intake in sorted(intakes))
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")


def take_in_snapshots(spark: SparkSession, lake: Lakehouse, feed: DataFrame, name: str = CHANGES) -> list[str]:
    """Append what the snapshot files in ``feed`` bring that the table doesn't hold yet.

    Files count in order of modification time, then name. Those taken in before are
    skipped. A file that is older than one taken in can't be placed any more: ``ValueError``
    names it, and nothing is stored. Returns the names of the files taken in.
    """
    lake.create_layers(spark)
    path = lake.data_path("bronze", name)
    known = _files_taken(spark, path).collect()
    _publish(spark, lake, name, {r["intake"] for r in known})
    seen = {r["source_file"] for r in known}
    landed = feed.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at")).orderBy(*FILE_ORDER).collect()
    new = [r for r in landed if r["source_file"] not in seen]
    if not new:
        return []
    newest = max(((r["file_modified_at"], r["source_file"]) for r in known), default=None)
    late = [r["source_file"] for r in new if newest and (r["file_modified_at"], r["source_file"]) < newest]
    if late:
        raise ValueError(f"older than the newest snapshot in {name}; take all files into a new table: {', '.join(late)}")
    intake = lake.new_generation()
    files = spark.createDataFrame([(r["source_file"], r["file_modified_at"]) for r in new], "source_file string, file_modified_at timestamp")
    rows = feed.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")
    changed = f"{path}/changed/intake={intake}"  # read twice, so it is written first
    changed_versions(rows, lake.read(spark, "bronze", name)).write.parquet(changed)
    changed_lines(rows, spark.read.schema(CHANGED_DDL).parquet(changed)).write.parquet(f"{path}/rows/intake={intake}")
    files.coalesce(1).write.parquet(f"{path}/files/intake={intake}")
    _publish(spark, lake, name, {intake})
    return [r["source_file"] for r in new]


def stored_lines(spark: SparkSession, lake: Lakehouse, name: str = CHANGES) -> DataFrame:
    """All stored lines as they landed, with their file and its time."""
    return lake.read(spark, "bronze", name).select(*[raw(c) for c in STORED_COLUMNS])
