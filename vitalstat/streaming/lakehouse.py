"""Where layered tables live: the bronze, silver and gold layers, their
tables' storage folders and the progress (checkpoint) folder of each stream.

Tables are external Parquet tables registered in the session catalog; data
and checkpoints sit under one root folder on storage that every executor
shares. A table and its stream's checkpoint always change together: a rebuild
takes a new generation folder for both, because a fresh checkpoint over an
old Parquet sink would silently skip data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """Layered tables under ``root``. ``namespace`` prefixes the catalog
    schema names (empty gives plain ``bronze``, ``silver`` and ``gold``), so
    several independent lakehouses can share one catalog."""

    root: str
    namespace: str = ""

    def schema(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.schema(layer)}`.`{name}`"

    def data_path(self, layer: str, name: str, generation: str = "g0") -> str:
        return f"{self.root}/{layer}/{name}/{generation}"

    def checkpoint_path(self, layer: str, name: str, generation: str = "g0", purpose: str = "stream") -> str:
        return f"{self.root}/_checkpoints/{layer}/{name}/{generation}/{purpose}"

    def create_layers(self, spark: SparkSession) -> None:
        """Create the three layer schemas if missing; running again is harmless."""
        for layer in LAYERS:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{self.schema(layer)}` LOCATION '{self.root}/{layer}'"
            )

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        return spark.catalog.tableExists(f"{self.schema(layer)}.{name}")

    def location(self, spark: SparkSession, layer: str, name: str) -> str | None:
        """Storage folder of an existing table, or None."""
        if not self.exists(spark, layer, name):
            return None
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}").filter(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0]["data_type"] if rows else None

    def current_generation(self, spark: SparkSession, layer: str, name: str) -> str:
        """Generation folder name of an existing table, ``g0`` for a new one."""
        loc = self.location(spark, layer, name)
        return loc.rstrip("/").rsplit("/", 1)[-1] if loc else "g0"

    @staticmethod
    def new_generation() -> str:
        return f"g{uuid.uuid4().hex[:12]}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.table(self.table(layer, name))

    def publish_comment(self, spark: SparkSession, layer: str, name: str, comment: str) -> None:
        """Attach a description to a published table."""
        escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {self.table(layer, name)} IS '{escaped}'")

    def list_tables(self, spark: SparkSession, layers: tuple[str, ...] = ("bronze", "silver")) -> DataFrame:
        """(layer, table_name) for the stored tables of the given layers;
        temporary views are left out."""
        frames = []
        for layer in layers:
            shown = spark.sql(f"SHOW TABLES IN `{self.schema(layer)}`").filter(~F.col("isTemporary"))
            frames.append(shown.select(F.lit(layer).alias("layer"), F.col("tableName").alias("table_name")))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def describe(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        """Columns, types and properties of a stored table."""
        return spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}")


def _registry_path(lake: Lakehouse) -> str:
    return f"{lake.root}/_registry"


def record_generation(spark: SparkSession, lake: Lakehouse, layer: str, name: str, generation: str) -> None:
    """Note which generation folder holds a table, so a restarted process can
    find it again (the session catalog does not outlive the process)."""
    spark.createDataFrame(
        [(layer, name, generation)], "layer string, table_name string, generation string"
    ).withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").json(_registry_path(lake))


def attach(spark: SparkSession, lake: Lakehouse) -> None:
    """Register in this session's catalog every table recorded under the
    lakehouse root that the catalog does not know yet."""
    lake.create_layers(spark)
    try:
        registry = spark.read.schema(
            "layer string, table_name string, generation string, recorded_at timestamp"
        ).json(_registry_path(lake))
        latest = registry.groupBy("layer", "table_name").agg(
            F.max_by("generation", "recorded_at").alias("generation")
        ).collect()
    except Exception as err:  # no registry yet: nothing to attach
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return
        raise
    for row in latest:
        if not lake.exists(spark, row["layer"], row["table_name"]):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {lake.table(row['layer'], row['table_name'])} "
                f"USING parquet LOCATION '{lake.data_path(row['layer'], row['table_name'], row['generation'])}'"
            )


def point_table(spark: SparkSession, lake: Lakehouse, layer: str, name: str, version: str, comment: str | None = None) -> None:
    """Make the complete version folder ``version`` the contents of a table.

    Readers find the old contents or the new ones, never none. Only a version with
    other columns or types than the table has makes it a new table."""
    path = lake.data_path(layer, name, version)
    if lake.exists(spark, layer, name):
        if lake.read(spark, layer, name).dtypes == spark.read.parquet(path).dtypes:
            spark.sql(f"ALTER TABLE {lake.table(layer, name)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{lake.schema(layer)}.{name}")
        else:
            spark.sql(f"DROP TABLE {lake.table(layer, name)}")
    if not lake.exists(spark, layer, name):
        spark.sql(f"CREATE TABLE {lake.table(layer, name)} USING parquet LOCATION '{path}'")
    record_generation(spark, lake, layer, name, version)
    if comment:
        lake.publish_comment(spark, layer, name, comment)


def replace_table(spark: SparkSession, lake: Lakehouse, layer: str, name: str, df: DataFrame, version: str) -> str:
    """Write ``df`` as version ``version`` of a table and point the table at
    it. Writing the same version again overwrites only that version's folder,
    so a replayed step is harmless; readers switch once the folder is
    complete."""
    lake.create_layers(spark)
    path = lake.data_path(layer, name, version)
    df.write.mode("overwrite").parquet(path)
    point_table(spark, lake, layer, name, version)
    return path
