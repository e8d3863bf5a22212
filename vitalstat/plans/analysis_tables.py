"""The stored tables that analysts read by name, kept up to date together.

Each table is a function of the raw feeds' rows so far, so replayed and late files never
bring back older values. Tables whose feeds have no new file are left alone. All others
are written first and then switched, so readers always find complete tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.operators import analysis, indicators, series, snapshots
from vitalstat.operators.daily import clean_whole_rows, keep_parsed_dates, keep_three_capital_codes, valid_daily_rows
from vitalstat.streaming.lakehouse import Lakehouse, point_table

INPUTS_PROPERTY = "vitalstat.inputs"


@dataclass(frozen=True)
class Feeds:
    """All rows landed so far. The first three carry ``source_file`` and ``file_modified_at``."""

    daily: DataFrame
    gdp: DataFrame
    health: DataFrame
    metadata: DataFrame


@dataclass(frozen=True)
class StoredTable:
    """A table, the feeds that it depends on, and how it is built from these and from the
    tables before it, which ``read`` returns by name."""

    layer: str
    name: str
    feeds: tuple[str, ...]
    build: Callable[[Feeds, Callable[[str], DataFrame]], DataFrame]
    comment: str


def _latest_snapshot(feeds: Feeds, read: Callable[[str], DataFrame]) -> DataFrame:
    files = snapshots.numbered_files(feeds.daily)
    latest = files.orderBy(F.desc("version")).limit(1).withColumn("is_latest", F.lit(True))
    return clean_whole_rows(snapshots.latest_snapshot_rows(feeds.daily, latest))


def _country(feeds: Feeds, read: Callable[[str], DataFrame]) -> DataFrame:
    aligned = analysis.align_annual(analysis.indicator_values(read("indicators"), read("gdp")))
    return analysis.gold_country(read("country_dimension"), read("mortality"), aligned)


TABLES = (
    StoredTable("silver", "daily", ("daily",), lambda feeds, read: clean_whole_rows(feeds.daily),
                "Cleaned daily country-level time series; one row per raw row, corrections flagged"),
    StoredTable("silver", "daily_current", ("daily",),
                lambda feeds, read: snapshots.resolve_duplicates(valid_daily_rows(feeds.daily, clean_whole_rows)),
                "One cleaned row per country and day, from the newest file that holds it"),
    StoredTable("silver", "daily_latest_snapshot", ("daily",), _latest_snapshot,
                "Cleaned rows of the newest daily snapshot file"),
    StoredTable("silver", "gdp", ("gdp",), lambda feeds, read: indicators.silver_gdp(feeds.gdp),
                "Output per person; one row per country, indicator and year, from the newest release"),
    StoredTable("silver", "health", ("health",), lambda feeds, read: indicators.silver_health(feeds.health),
                "Typed health indicator rows of all four feeds"),
    StoredTable("silver", "indicators", ("health",),
                lambda feeds, read: indicators.newest_indicator_values(
                    indicators.silver_health(feeds.health, keep=("file_modified_at",))),
                "Newest value per health indicator, country, year and sector"),
    StoredTable("gold", "country_dimension", ("daily", "gdp", "health", "metadata"),
                lambda feeds, read: analysis.country_dimension(
                    keep_parsed_dates(keep_three_capital_codes(read("daily"))), read("health"), read("gdp"), feeds.metadata),
                "One row per country code in any source, with name, regions and income group"),
    StoredTable("gold", "mortality", ("daily",), lambda feeds, read: series.mortality_outcome(read("daily_current")),
                "Deaths and cases per million people and country, 2020 to 2022"),
    StoredTable("gold", "country", ("daily", "gdp", "health", "metadata"), _country,
                "One row per country: mortality beside its economy and health capacity"),
)


def fingerprint(feed: DataFrame) -> str:
    """A text that changes when a feed gets a file, or a table without files a row."""
    if "source_file" in feed.columns:
        feed = feed.select("source_file", "file_modified_at").distinct()
    rows, total = feed.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*feed.columns).cast("decimal(38, 0)"))).first()
    return f"{rows}:{total}"


def refresh_analysis_tables(spark: SparkSession, lake: Lakehouse, feeds: Feeds) -> list[str]:
    """Bring all stored tables up to date with ``feeds``; returns the names of those that changed.

    A new table's version is complete before any table switches to its own, so a run
    that fails changes nothing. Running again on the same files changes nothing either.
    """
    lake.create_layers(spark)
    now = {name: fingerprint(getattr(feeds, name)) for name in ("daily", "gdp", "health", "metadata")}
    version, changed = lake.new_generation(), {}

    def read(name: str) -> DataFrame:
        table = next(t for t in TABLES if t.name == name)
        if name in changed:
            return spark.read.parquet(lake.data_path(table.layer, name, version))
        return lake.read(spark, table.layer, name)

    for table in TABLES:
        inputs = " ".join(f"{name}={now[name]}" for name in table.feeds)
        if lake.exists(spark, table.layer, table.name):
            properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {lake.table(table.layer, table.name)}").collect()}
            if properties.get(INPUTS_PROPERTY) == inputs:
                continue
        table.build(feeds, read).write.parquet(lake.data_path(table.layer, table.name, version))
        changed[table.name] = inputs
    for table in TABLES:
        if table.name in changed:
            point_table(spark, lake, table.layer, table.name, version, table.comment)
            spark.sql(f"ALTER TABLE {lake.table(table.layer, table.name)} SET TBLPROPERTIES ('{INPUTS_PROPERTY}' = '{changed[table.name]}')")
    return list(changed)


def table_sizes(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """(layer, table_name, row_count, countries) of every stored analysis table."""
    sizes = None
    for table in TABLES:
        own = lake.read(spark, table.layer, table.name).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("country_code").alias("countries")
        ).select(F.lit(table.layer).alias("layer"), F.lit(table.name).alias("table_name"), "row_count", "countries")
        sizes = own if sizes is None else sizes.unionByName(own)
    return sizes
