"""Readers for the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller. Reads are lazy, so the optimizer pushes filters and the
needed columns down into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DAILY_FEED = "daily_country_feed"
DAILY_UPDATES = "daily_update_feed"
GDP_FEED = "gdp_wide_feed"
HEALTH_FEED = "health_indicator_feed"
LANDED_FILES = "landed_files"
COUNTRY_METADATA = "country_metadata"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily feed, every value as text."""
    return read_table(spark, tables_dir, DAILY_FEED)


def daily_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feed as small daily files, with the columns of the daily feed."""
    return read_table(spark, tables_dir, DAILY_UPDATES)


def all_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete snapshots and daily updates as one feed."""
    return daily_feed(spark, tables_dir).unionByName(daily_updates(spark, tables_dir))


def gdp_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GDP_FEED)


def health_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEALTH_FEED)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def country_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNTRY_METADATA)
