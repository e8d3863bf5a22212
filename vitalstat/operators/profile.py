"""Completeness and grain profiles of a table.

Each profile is one aggregation over one scan: the per-column null counts and
the row count are computed together, then turned into one row per column with
``inline`` rather than collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rate_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``total_count`` and
    ``null_rate`` (rounded to 4 places, halves away from zero; null for an empty
    table), highest rate first, then by name.

    Only SQL nulls count: empty strings, spaces and ``'NaN'`` are values.
    """
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("null_count"),
                F.col("__total").alias("total_count"),
            )
            for i, c in enumerate(names)
        ]
    )
    profile = counts.select(F.inline(rows)).withColumn(
        "null_rate", F.round(F.try_divide(F.col("null_count"), F.col("total_count")), 4)
    )
    return profile.orderBy(F.desc("null_rate"), F.asc("column_name"))


def acceptable_columns(
    profile: DataFrame, max_null_rate: float = 0.4, excluded_fragment: str = "_rescued_data"
) -> DataFrame:
    """Columns complete enough to use: rounded null rate at most
    ``max_null_rate`` and a name that does not contain ``excluded_fragment``
    (case-sensitive). Columns of an empty table have no rate and are left out."""
    return profile.filter(
        (F.col("null_rate") <= F.lit(max_null_rate)) & ~F.col("column_name").contains(excluded_fragment)
    ).select("column_name")


def duplicate_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with ``record_count``. A null key
    part groups as its own value, so null keys are reported too."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .filter(F.col("record_count") > 1)
    )


def layer_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts of two layers side by side, in one job and without a join."""
    tagged = bronze.select(F.lit(True).alias("__bronze")).unionByName(
        silver.select(F.lit(False).alias("__bronze"))
    )
    return tagged.agg(
        F.count_if(F.col("__bronze")).alias("bronze_count"),
        F.count_if(~F.col("__bronze")).alias("silver_count"),
    )


def preview(df: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows (fewer when the table is smaller), for inspection."""
    return df.limit(n)


def record_count(df: DataFrame) -> DataFrame:
    """The table's row count as one row."""
    return df.agg(F.count(F.lit(1)).alias("record_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column as one wide row, named after the columns."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
