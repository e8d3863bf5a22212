"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits space by random directions, again and again; vectors close to a
split go to both sides, so that near ones rarely part, and never in all trees. Trees
are fitted to a bounded sample, every vector runs through all of them, and vectors in
one leaf are compared exactly. A crowd of vectors too close together to be split is
compared in blocks, spread over tasks. Links join vectors into components, within which
all links are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.columns import row_key
from vitalstat.llm.components import cluster_units, connected_components
from vitalstat.llm.packed import bucket_count, exchange, pack, unpack
from vitalstat.llm.storage import stored
from vitalstat.llm.words import mix

TREES = 8
SAMPLE_VECTORS = 8192
LEAF_SAMPLE = 64
LEAF_ROWS = 2048
DIRECTIONS = 8
COUNT_ROWS = 2048


class Tree:
    """Random splits of unit vectors, fitted until a leaf has at most ``leaf`` of them.

    ``margin`` is how far beyond a split a vector still goes to both sides. Where so many
    do that comparing both sides takes as long as comparing all, vectors stay one leaf.
    """

    def __init__(self, vectors: np.ndarray, leaf: int, margin: float, random: np.random.Generator):
        self.direction = None
        if len(vectors) <= leaf:
            return
        for _ in range(DIRECTIONS):
            direction = random.standard_normal(vectors.shape[1])
            direction /= np.linalg.norm(direction)
            at = vectors @ direction
            split = float(np.median(at))
            sides = [vectors[at <= split], vectors[at > split]]
            reached = [int((at - split <= margin).sum()), int((at - split > -margin).sum())]
            if min(map(len, sides)) >= len(vectors) // 4 and sum(n * n for n in reached) < len(vectors) ** 2:
                self.direction, self.split, self.margin = direction, split, margin
                self.sides = [Tree(side, leaf, margin, random) for side in sides]
                return

    def leaves(self, vectors: np.ndarray, rows: np.ndarray, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows) for the rows of ``vectors`` that reach each leaf."""
        if self.direction is None:
            yield name, rows
            return
        at = vectors[rows] @ self.direction - self.split
        for side, inside in enumerate((at <= self.margin, at > -self.margin)):
            if inside.any():
                yield from self.sides[side].leaves(vectors, rows[inside], 2 * name + side)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def split_margin(threshold: float, width: int) -> float:
    """Half of twice the typical distance, along one direction, of vectors that just link."""
    return float(np.sqrt(max(2 - 2 * threshold, 0.0) / width))


def small_leaves(vectors: np.ndarray, rows: np.ndarray, threshold: float, random: np.random.Generator) -> Iterator[np.ndarray]:
    """The rows of a leaf, split further while there are more than ``LEAF_ROWS`` and they can be."""
    if len(rows) > LEAF_ROWS:
        tree = Tree(vectors[rows], LEAF_ROWS // 2, split_margin(threshold, vectors.shape[1]), random)
        parts = [part for _, part in tree.leaves(vectors, rows)]
        if max(map(len, parts)) < len(rows):
            for part in parts:
                yield from small_leaves(vectors, part, threshold, random)
            return
    yield rows


def linked_stars(ids: np.ndarray, vectors: np.ndarray, threshold: float, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the unit vectors of the rows ``left`` and ``right``, as stars."""
    group = np.arange(len(ids))
    near = vectors[left] @ vectors[right].T >= threshold
    for row in np.flatnonzero(near.any(axis=1)):
        linked, own = group[right[near[row]]], group[left[row]]
        if (linked != own).any():
            group[np.isin(group, linked)] = own
    apart = group != np.arange(len(ids))
    return ids[apart], ids[group[apart]]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.98) -> DataFrame:
    """Per row: its id, n_links, component_id and kept.

    Rows with equal labels link when their vectors' cosine is at least ``threshold``.
    A null label, and a vector that is null, empty, zero or has null or non-finite
    parts, links with nothing. Equal vectors count as one another's links but are
    compared once; vectors of different lengths never link. component_id is the
    smallest id reachable by links, and kept marks the row that has it.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
                                 F.col(f"`{label}`").alias("label")).withColumn(
        "node", F.when(F.col("label").isNotNull() & finite & F.exists(v, lambda x: x != 0), row_key("vector", "label"))))
    # A copy of a vector sends only its id, so a group of any size is one row here.
    counts = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    nodes = stored(rows.where("node is not null").dropDuplicates(["node"]).select("node", "vector", F.xxhash64("label", F.size("vector")).alias("kind")).join(counts, "node"))
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("vector").collect()

    def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """Unit vectors, the shorter ones filled with zeros."""
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        lengths = np.asarray(column.value_lengths())
        full = np.zeros((len(column), width))
        full[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
        return unit_vectors(full)

    random = np.random.default_rng(7)
    fitted = matrix(pa.array([r["vector"] for r in sample], pa.list_(pa.float64()))) if sample else np.zeros((0, width))
    forest = [Tree(fitted, LEAF_SAMPLE, split_margin(threshold, width), random) for _ in range(TREES)]
    buckets = bucket_count(vectors)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, LEAF_ROWS):
                part = batch.slice(first, LEAF_ROWS)
                ids, kinds, units = np.asarray(part["node"]), np.asarray(part["kind"]), matrix(part["vector"])
                for number, tree in enumerate(forest):
                    places = [(leaf, found) for leaf, found in tree.leaves(units, np.arange(len(ids)))]
                    found = np.concatenate([f for _, f in places])
                    leaf = np.repeat([mix(np.array([n << 8 | number], np.uint64))[0] for n, _ in places], [len(f) for _, f in places])
                    place = mix(leaf ^ mix(kinds[found].view(np.uint64)))
                    yield pack((place % np.uint64(buckets)).astype(np.int32), {"place": place, "node": ids[found], "vector": units[found]})

    def receive(table: pa.Table) -> pa.Table:
        place, ids = unpack(table, "place", np.uint64), unpack(table, "node", np.int64)
        units = unpack(table, "vector", np.float64).reshape(len(ids), -1)
        order = np.argsort(place, kind="stable")
        stars, crowds = [], []
        for leaf in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            for rows in small_leaves(units, leaf, threshold, np.random.default_rng(len(leaf))):
                if len(rows) > LEAF_ROWS:  # named by its members, as several trees find the same crowd
                    crowds.append((ids[rows], np.full(len(rows), mix(ids[rows].view(np.uint64)).sum()).view(np.int64)))
                else:
                    stars.append(linked_stars(ids[rows], units[rows], threshold, np.arange(len(rows)), np.arange(len(rows))))
        a, b = (np.concatenate(x) for x in zip(*stars, *crowds)) if stars or crowds else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": a, "b": b, "crowd": np.arange(len(a)) >= sum(len(x) for x, _ in stars)})

    def compare(table: pa.Table) -> pa.Table:
        block, other = np.asarray(table["block"]), np.asarray(table["other"])
        a, b = linked_stars(np.asarray(table["node"]), matrix(table["vector"]), threshold,
                            np.flatnonzero(block <= other), np.flatnonzero(block >= other))
        return pa.table({"a": a, "b": b})

    found = stored(exchange(nodes.select("node", "kind", "vector"), send, ["place", "node", "vector"], receive, "a long, b long, crowd boolean"))
    crowds = found.where("crowd").select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
    links = found.where("not crowd").select("a", "b").unionByName(
        cluster_units(crowds, buckets, LEAF_ROWS).join(nodes.select(F.col("node").alias("own"), "vector"), F.col("node") == F.col("own"))
        .select("unit", "node", "block", "other", "vector").groupBy("unit").applyInArrow(compare, "a long, b long"))
    components = stored(connected_components(links))

    def count(table: pa.Table) -> pa.Table:
        units, cluster, copies = matrix(table["vector"]), np.asarray(table["component"]), np.asarray(table["copies"])
        block, other = np.asarray(table["block"]), np.asarray(table["other"])
        found = np.zeros(len(units), np.int64)
        order = np.argsort(cluster, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            near = units[rows] @ units[rows].T >= threshold
            np.fill_diagonal(near, False)
            if (block[rows] != other[rows]).any():
                near &= block[rows][:, None] != block[rows]
            found[rows] = near @ copies[rows]
        return pa.table({"linked": table["node"].combine_chunks(), "found": found})

    members = cluster_units(components, buckets, COUNT_ROWS).join(nodes.withColumnRenamed("node", "own"), F.col("node") == F.col("own"))
    found = members.select("unit", "node", "component", "block", "other", "vector", "copies").groupBy("unit").applyInArrow(
        count, "linked long, found long").groupBy("linked").agg(F.sum("found").alias("found"))
    labelled = nodes.select("node", "copies", "least").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = labelled.join(smallest, "component").join(found, F.col("node") == F.col("linked"), "left").select(
        F.col("node").alias("known"), "component_id", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "node").join(labelled, F.col("node") == F.col("known"), "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with their near-duplicates of the same label, at a cosine of 0.98."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
