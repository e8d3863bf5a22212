"""Running totals over groups of any size, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.llm.storage import stored


def running_total(df: DataFrame, group: str, part: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same group before this one.

    Rows count in order of ``part``, then ``order``. Windows only span one part of
    one group, and the parts' totals; so parts should have a bounded number of rows.
    ``group`` must not be null, and ``df`` must give the same rows when read twice.
    """
    df = df.withColumn("part_", part).withColumn("value_", value)
    totals = df.groupBy(F.col(group).alias("group_"), F.col("part_").alias("part_of_total_")).agg(F.sum("value_").alias("total_"))
    before = Window.partitionBy("group_").orderBy("part_of_total_").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("earlier_", F.coalesce(F.sum("total_").over(before), F.lit(0))).drop("total_")
    within = Window.partitionBy(group, "part_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum("value_").over(within), F.lit(0)))
        .join(totals, (F.col(group) == F.col("group_")) & (F.col("part_") == F.col("part_of_total_")))
        .withColumn(name, F.col(name) + F.col("earlier_"))
        .drop("part_", "value_", "group_", "part_of_total_", "earlier_")
    )


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2 and so on in ``order``, without a window over its rows.

    Rows are dealt out by ranges of ``order`` and written, so that their places stay;
    only one count per written part takes part in the window. ``df`` is read twice.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()))
    # The id is the part's number, then 33 bits for the row's place within it.
    sizes = placed.groupBy(F.shiftright(name, 33).alias("part_")).agg(F.count("*").alias("rows_"))
    before = Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part_", F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("start_"))
    return placed.join(starts, F.shiftright(name, 33) == F.col("part_")).withColumn(
        name, F.col(name) - F.shiftleft("part_", 33) + F.col("start_")).drop("part_", "start_")
