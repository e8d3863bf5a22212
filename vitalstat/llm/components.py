"""Connected components of a graph too large for one machine.

Dense groups come with many more links than nodes. So first each task keeps only a
spanning forest of its part of the links. Then alternating large-star and small-star steps: each step links every node's
neighbours to the smallest of them, until the graph is a star per component.
A node with very many neighbours only takes part in joins that Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstat.llm.storage import stored

LINKS_PER_TASK = 250_000


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from every node to the smallest node that the links ``a`` - ``b`` lead to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[:len(a)], ends[len(a):]
    least = np.arange(len(nodes))
    while (apart := least[one] != least[other]).any():
        one, other = one[apart], other[apart]
        np.minimum.at(least, np.maximum(least[one], least[other]), np.minimum(least[one], least[other]))
        while (nearer := least[least]).tobytes() != least.tobytes():
            least = nearer
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def thinned(links: DataFrame) -> DataFrame:
    """Links (node, neighbour) with the same components, at most one a node and task.

    ``links`` is a stored table; a task holds about ``LINKS_PER_TASK`` of them.
    """
    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            node, neighbour = spanning_stars(np.asarray(table["node"]), np.asarray(table["neighbour"]))
            return pa.RecordBatch.from_pydict({"node": node, "neighbour": neighbour})

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= 4 * LINKS_PER_TASK:
                yield stars(waiting)
                waiting, rows = [], 0
        if waiting:
            yield stars(waiting)

    return links.coalesce(links.count() // LINKS_PER_TASK + 1).mapInArrow(span, "node long, neighbour long")


def _star(links: DataFrame, large: bool) -> DataFrame:
    """(node, neighbour) pairs after one step; ``links`` has node > neighbour."""
    if large:
        links = links.unionByName(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
    least = links.groupBy("node").agg(F.min("neighbour").alias("least")).select(
        F.col("node").alias("centre"), F.least("node", "least").alias("least"))
    joined = links.join(least, links["node"] == least["centre"])
    if large:
        out = joined.where("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
    else:
        out = joined.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).unionByName(
            least.select(F.col("centre").alias("node"), F.col("least").alias("neighbour")))
    return out.where("node > neighbour").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one neighbour, and that one is no node itself."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("up")), F.struct(F.col("neighbour").alias("end"), F.lit(0).alias("up")))))
    return ends.groupBy("end").agg(F.sum("up").alias("up"), F.min("up").alias("least_up")).where(
        "up > 1 or (up = 1 and least_up = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two long columns, ``a`` and ``b``. Self-loops, repeats and
    null ends are ignored; without edges the result is empty.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")))
    links = stored(thinned(links).distinct())
    while not _are_stars(links):
        links = stored(_star(_star(links, large=True), large=False))
    roots = links.select(F.col("neighbour").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("neighbour").alias("component")).unionByName(roots)


def cluster_units(clusters: DataFrame, pools: int, block_rows: int) -> DataFrame:
    """(node, component, block, other, unit): which nodes to compare in one task.

    Clusters of at most ``block_rows`` nodes share ``pools`` units. A larger one is cut
    into blocks, and every two of its blocks, and each block with itself, meet in a
    unit of their own: ``block`` is the node's block and ``other`` the one it meets.
    """
    sizes = clusters.groupBy(F.col("component").alias("cluster_")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks_"))
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    return (
        clusters.join(sizes, F.col("component") == F.col("cluster_"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks_")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks_") - 1)))
        .withColumn("unit", F.when(F.col("blocks_") == 1, F.pmod(F.xxhash64("component"), F.lit(pools)))
                    .otherwise(F.shiftright(pair, 1) + pools))
        .select("node", "component", "block", "other", "unit")
    )
