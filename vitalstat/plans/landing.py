"""Jobs over the landed-file listing that only read it: archive members,
routing targets, column names and types, and reader formats. The jobs that write
landed files live in ``vitalstat.operators.landing``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstat.operators import landing as ld
from vitalstat.sources.tables import landed_files


def archive_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV members of every economy archive, one row per distinct base name."""
    return ld.archive_targets(landed_files(spark, tables_dir)).drop("target_path")


def route_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members with their data or metadata target."""
    return ld.archive_targets(landed_files(spark, tables_dir)).select(
        "archive_path", "member_name", "entry_name", "target_path"
    )


def route_by_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health drop files with their dataset, content type and target."""
    return ld.health_targets(landed_files(spark, tables_dir)).select(
        "path", "modification_time", "dataset", "content_type", "target_path"
    )


def schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and inferred type of every column of every landed CSV file."""
    return ld.column_types(landed_files(spark, tables_dir))


def scan_detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader format of every landed file, from its extension."""
    return ld.detect_formats(landed_files(spark, tables_dir))
