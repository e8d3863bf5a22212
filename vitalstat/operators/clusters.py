"""Grouping countries into clusters by standardised features.

k-means runs with Spark ML over the per-country table. A few Lloyd passes
then make the assignment stable: every country ends at least as near its own
cluster's mean as any other cluster's mean. Only the k cluster means (k rows)
reach the driver between passes; they are applied back as literals in a
projection, so each pass is one select and one small aggregation.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import is_number


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """Each feature centred to mean 0 and scaled to population standard
    deviation 1 over all rows; a zero deviation leaves the feature at 0."""
    everything = Window.partitionBy()
    return df.select(
        *[c for c in df.columns if c not in features],
        *[
            F.when(
                F.stddev_pop(f).over(everything) > 0,
                (F.col(f) - F.avg(f).over(everything)) / F.stddev_pop(f).over(everything),
            ).otherwise(F.lit(0.0)).alias(f)
            for f in features
        ],
    )


def nearest_centre(centres: list[tuple[int, list[float]]], features: list[str]) -> Column:
    """Cluster id of the nearest centre, ties to the lower id."""
    def dist(point: list[float]) -> Column:
        return sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(features, point))

    best = F.struct(dist(centres[0][1]).alias("d"), F.lit(centres[0][0]).alias("c"))
    for cid, point in centres[1:]:
        best = F.least(best, F.struct(dist(point).alias("d"), F.lit(cid).alias("c")))
    return best.getField("c")


def _distance_to_own(centres: list[tuple[int, list[float]]], features: list[str]) -> Column:
    d = F.lit(None).cast("double")
    for cid, point in centres:
        dist = sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(features, point))
        d = F.when(F.col("cluster") == cid, dist).otherwise(d)
    return d


def kmeans_clusters(points: DataFrame, features: list[str], k: int = 4, seed: int = 7, max_passes: int = 1000) -> DataFrame:
    """Cluster ids 0..k-1 per row by k-means on ``features``.

    After Spark ML's fit, Lloyd passes run until no row changes cluster; an
    emptied cluster is re-seeded with the row farthest from its own mean. Rows
    that still move after ``max_passes`` raise an error.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="__v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="__v", predictionCol="cluster", maxIter=100, tol=1e-12).fit(assembled)
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    assigned = points.withColumn("cluster", nearest_centre(centres, features))
    for _ in range(max_passes):
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in features]).collect()
        centres = sorted((int(r["cluster"]), [float(r[f]) for f in features]) for r in means)
        missing = sorted(set(range(k)) - {c for c, _ in centres})
        if missing:
            far = (
                assigned.withColumn("__d", _distance_to_own(centres, features))
                .orderBy(F.desc("__d"), F.asc("country_code")).limit(len(missing)).collect()
            )
            centres = sorted(centres + [(cid, [float(r[f]) for f in features]) for cid, r in zip(missing, far)])
        moved = assigned.filter(nearest_centre(centres, features) != F.col("cluster")).count()
        assigned = points.withColumn("cluster", nearest_centre(centres, features))
        if moved == 0 and not missing:
            return assigned
    raise RuntimeError(f"clusters are not stable after {max_passes} passes")


def country_clusters(gold: DataFrame, k: int = 4) -> DataFrame:
    """Clusters of countries by log output per person, hospital beds and
    deaths per million, each standardised."""
    usable = gold.filter(
        (F.col("gdp_per_capita") > 0) & is_number("hospital_beds_per_10k") & is_number("deaths_per_million")
    ).select(
        "country_code",
        F.ln("gdp_per_capita").alias("f_gdp"),
        F.col("hospital_beds_per_10k").alias("f_beds"),
        F.col("deaths_per_million").alias("f_deaths"),
    )
    features = ["f_gdp", "f_beds", "f_deaths"]
    # The per-country table is small and read once per pass; keep it in memory
    # rather than recomputing it from the source tables each time.
    points = standardize(usable, features).persist()
    clustered = kmeans_clusters(points, features, k=k)
    return clustered.select("country_code", F.col("cluster").cast("int").alias("cluster"))
