"""Snapshot files of the daily feed: versions, duplicates, revisions and the
newest row per country and day.

Every daily snapshot file repeats history up to the day it was taken, so one
(country, day) key appears in many files. All reductions here are
aggregations with map-side partial aggregation: repeated keys, and a hot key
holding a large share of the rows, are combined before the shuffle. Windows
run only over per-file or per-key summaries whose size is bounded by the
number of files, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.operators.daily import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    SILVER_COLUMNS,
    line_digest,
    raw,
)
from vitalstat.functions.parse import is_below_zero, normalize_code

# Order in which one row wins over another for the same key: newest file,
# then the greatest source_file, then the greatest population and measures in
# cleaned-column order (null lowest, NaN highest), then the text columns so
# that the choice is total.
TIE_BREAK_COLUMNS = [
    "file_modified_at", "source_file", "population", *MEASURE_COLUMNS,
    "country_name", "continent",
]


def file_order_window() -> Window:
    return Window.orderBy(F.col("file_modified_at").asc(), F.col("source_file").asc())


def file_versions(feed: DataFrame) -> DataFrame:
    """One row per snapshot file: ``version`` (1.. by ``file_modified_at``, ties
    by ``source_file``), ``source_file``, ``file_modified_at``, ``row_count``,
    ``key_count`` (distinct normalised code and raw date text, null parts
    counted as values) and ``is_latest``.

    The distinct keys are found by a two-level aggregation (file and key, then
    file), so a large file is spread over many tasks. The window numbering
    versions runs over one row per file.
    """
    per_key = feed.groupBy(
        raw("source_file").alias("source_file"),
        normalize_code(raw("code")).alias("__code"),
        raw("date").alias("__date"),
    ).agg(F.count(F.lit(1)).alias("__rows"), F.max("file_modified_at").alias("__modified"))
    per_file = per_key.groupBy("source_file").agg(
        F.max("__modified").alias("file_modified_at"),
        F.sum("__rows").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
    )
    numbered = per_file.withColumn("version", F.row_number().over(file_order_window()).cast("int"))
    return numbered.select(
        "version", "source_file", "file_modified_at", "row_count", "key_count",
        (F.col("version") == F.max("version").over(Window.partitionBy())).alias("is_latest"),
    )


def latest_snapshot_rows(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows of the newest snapshot file only. The versions table holds one
    row per file, and only its latest row is joined."""
    latest = versions.filter("is_latest").select("source_file")
    return feed.join(F.broadcast(latest), on="source_file", how="left_semi")


def numbered_files(feed: DataFrame) -> DataFrame:
    """One row per distinct file with its ``version``, 1.. by modification time
    then name."""
    files = feed.groupBy("source_file").agg(F.max("file_modified_at").alias("file_modified_at"))
    return files.withColumn("version", F.row_number().over(file_order_window()).cast("int"))


def exact_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Per file: ``row_count``, ``distinct_rows`` (rows equal in all 24 feed
    columns as exact text, null equal to null) and ``repeated_rows``.

    Lines are told apart by their SHA-256, so no line is shuffled as a whole."""
    distinct = feed.groupBy("source_file", F.unhex(line_digest()).alias("__digest")).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    return distinct.groupBy("source_file").agg(
        F.sum("__copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def best_row(df: DataFrame, keys: list[str], count_name: str | None) -> DataFrame:
    """Reduce to one row per key by the tie-break order, using ``max`` over a
    struct of the ordering columns (a partial aggregation, not a sort of all
    rows per key)."""
    aggs = [F.max(F.struct(*TIE_BREAK_COLUMNS)).alias("__best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    best = df.groupBy(*keys).agg(*aggs)
    kept = [F.col(f"__best.{c}").alias(c) for c in TIE_BREAK_COLUMNS if c not in keys]
    return best.select(*keys, *kept, *([count_name] if count_name else []))


def resolve_duplicates(valid: DataFrame) -> DataFrame:
    """One row per (country_code, observation_date) among valid cleaned rows:
    the row from the newest file holding the key, with a total tie-break, plus
    ``row_count``, the number of valid rows with that key over all files."""
    best = best_row(valid, KEY_COLUMNS, "row_count")
    return best.select(
        *SILVER_COLUMNS[:-2],
        is_below_zero("new_cases").alias("has_negative_case_correction"),
        is_below_zero("new_deaths").alias("has_negative_death_correction"),
        "source_file", "file_modified_at", "row_count",
    )


def revision_history(valid: DataFrame) -> DataFrame:
    """Each revision of a country-day between successive files that carry it.

    Per file a key is reduced to one row by the tie-break order; then the
    files holding the key are ordered by modification time and name, and a
    row is emitted when new or total cases or deaths differ null-safely from
    the previous file's row. The window per key spans one row per file.
    """
    per_file = best_row(valid, [*KEY_COLUMNS, "source_file"], None)
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("file_modified_at", "source_file")
    compared = ["new_cases", "new_deaths", "total_cases", "total_deaths"]
    lagged = per_file.select(
        *KEY_COLUMNS, "source_file",
        F.lag("source_file").over(w).alias("previous_source_file"),
        *[F.col(c) for c in compared],
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in compared],
    )
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    return lagged.filter(F.col("previous_source_file").isNotNull() & changed).select(
        *KEY_COLUMNS, "source_file", "previous_source_file",
        F.col("__prev_new_cases").alias("old_new_cases"),
        F.col("new_cases").alias("new_new_cases"),
        F.col("__prev_new_deaths").alias("old_new_deaths"),
        F.col("new_deaths").alias("new_new_deaths"),
    )


def late_row_report(valid: DataFrame, files: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per file: how many valid rows arrive late relative to earlier files.

    ``files`` numbers every file (see :func:`numbered_files`). The watermark of
    a country for file k is its latest observation date over files 1..k-1; a
    row is late when its date is more than ``lateness_days`` before it, and a
    late new key when no earlier file holds its (country, day).

    Rows are first reduced to (country, day, version) counts; the running
    watermark is a window per country over one row per file holding it.
    """
    versioned = valid.join(files.select("source_file", "version"), "source_file")
    per_key = versioned.groupBy("country_code", "observation_date", "version").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    per_key = per_key.withColumn(
        "__first_version",
        F.min("version").over(Window.partitionBy("country_code", "observation_date")),
    )
    marks = per_key.groupBy("country_code", "version").agg(F.max("observation_date").alias("__latest"))
    running = Window.partitionBy("country_code").orderBy("version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marks = marks.select("country_code", "version", F.max("__latest").over(running).alias("__watermark"))
    judged = per_key.join(marks, ["country_code", "version"]).select(
        "version", "__rows",
        F.coalesce(
            F.date_diff(F.col("__watermark"), F.col("observation_date")) > lateness_days, F.lit(False)
        ).alias("__late"),
        (F.col("__first_version") == F.col("version")).alias("__new_key"),
    )
    per_version = judged.groupBy("version").agg(
        F.sum("__rows").alias("row_count"),
        F.sum(F.when(F.col("__late"), F.col("__rows")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("__late") & F.col("__new_key"), F.col("__rows")).otherwise(0)).alias(
            "late_new_keys"
        ),
    )
    return files.join(per_version, "version", "left").select(
        "source_file", "version",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("late_new_keys", F.lit(0)).cast("bigint").alias("late_new_keys"),
    )


def approx_distinct_keys(valid: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct (country_code, observation_date) pairs per file and,
    under ``source_file = '*'``, for the whole table, from HyperLogLog++
    sketches merged across partitions (``rollup`` gives the grand total)."""
    key = F.concat_ws("|", F.col("country_code"), F.col("observation_date").cast("string"))
    est = valid.rollup("source_file").agg(
        F.approx_count_distinct(key, relative_sd).cast("double").alias("approx_keys"),
        F.grouping("source_file").alias("__total"),
    )
    return est.select(
        F.when(F.col("__total") == 1, F.lit("*")).otherwise(F.col("source_file")).alias("source_file"),
        "approx_keys",
    )
