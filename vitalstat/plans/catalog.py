"""Publishing batch results into the layered catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstat.streaming.lakehouse import Lakehouse, point_table


def publish(spark: SparkSession, lake: Lakehouse, df: DataFrame, layer: str, name: str, comment: str) -> None:
    """Create the layers if missing, write ``df`` as a new generation of
    table ``name`` in ``layer`` and attach ``comment`` as its description.
    Readers switch to the new generation only once it is fully written."""
    lake.create_layers(spark)
    generation = lake.new_generation()
    df.write.mode("errorifexists").parquet(lake.data_path(layer, name, generation))
    point_table(spark, lake, layer, name, generation, comment)
