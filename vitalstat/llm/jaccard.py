"""Exact Jaccard self-join of texts on their word n-grams.

Each text is the set of its distinct shingles; two texts link when their sets
are similar enough. The join is size-aware:

* **Small sets** enumerate subsets. Sets of ``a`` and ``b`` shingles link exactly
  when they share a subset of ``needed(a, b)`` of them, so equal subsets are
  links and nothing has to be verified.
* **Large sets** scan inverted lists. Sets that can link agree in at least one
  slice of the shingle space, which puts them in one cluster; within a cluster, the
  lists of a set's shingles are scanned and count its overlap with every other set.

The boundary is the size from which a set's subsets outnumber the lists it
would scan. Equal texts are one set throughout, and every step passes on stars
instead of pairs, so large groups of copies stay linear outside a cluster's scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalstat.llm.columns import row_key, unused_name
from vitalstat.llm.components import cluster_units, connected_components, spanning_stars
from vitalstat.llm.packed import bucket_count, exchange, pack, unpack
from vitalstat.llm.storage import stored
from vitalstat.llm.words import mix, sequence_hashes, text_chunks, word_hashes

SCAN_SETS = 4096
SIZE_CLASS = 1.3
MOST_MEMBERS = 1 << 31
MOST_IN_SLICE = 12
MORE_KEYS = 1.5
MISSED = 1e-8
SENT_TOGETHER = 250_000
LINK, CANDIDATE, FOLLOWS = 0, 2, 1


def needed(a: int, b: int, percent: int) -> int:
    """The least overlap of sets of sizes ``a`` and ``b`` at ``percent`` similarity."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    """Sizes of the sets that a set of ``size`` can link with."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def boundary(percent: int) -> int:
    """The least size whose subsets cost more than scanning a list per shingle, twice
    over as a scan also ships the set; from two missing shingles on they always do."""
    size = 1
    while True:
        missing = [size - needed(size, b, percent) for b in partner_sizes(size, percent)]
        if max(missing) > 1 or sum(size if m else 1 for m in missing) > 2 * size + len(missing):
            return size
        size += 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles of ``words`` words, A-Z in
    lower case. A shorter text is one shingle; without words the set is empty."""
    for _, _, part in text_chunks(texts):
        hashes, offsets = word_hashes(part, fold_case=True)
        shingles = sequence_hashes(hashes, words)
        for begin, end in zip(offsets[:-1], offsets[1:]):
            if end - begin >= words:
                yield np.unique(shingles[begin:end - words + 1])
            elif end > begin:
                yield mix(sequence_hashes(hashes[begin:end], int(end - begin)) + np.uint64(end - begin))
            else:
                yield np.zeros(0, np.uint64)


def set_id(members: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mix(mix(members + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def slicing(largest: int, percent: int) -> tuple[int, int]:
    """Into how many slices to cut sets of up to ``largest`` members, and how often anew.

    Sets that link always agree in one of ``differences + 1`` slices, but slices of so few
    members also agree by chance, such as in texts that only quote the same passage. So
    these are the fewest slices that leave linked sets without a common one with a chance
    below ``MISSED``, for at most ``MORE_KEYS`` times as many keys.
    """
    differences = 2 * largest * (100 - percent) // (100 + percent)
    # A slice that is empty in both sets says nothing; small sets are sliced repeatedly for that.
    sure = differences + 1, 3 if largest < 64 else 2 if largest < 256 else 1
    for slices in range(max(2, largest // MOST_IN_SLICE), differences + 1):
        common = (1 - 1 / slices) ** differences * (1 - math.exp(-largest / SIZE_CLASS * percent / 100 / slices))
        turns = math.ceil(math.log(MISSED) / (slices * math.log1p(-common)))
        if slices * turns <= MORE_KEYS * sure[0] * sure[1]:
            return slices, turns
    return sure


def size_classes(percent: int, first_large: int) -> list[tuple[int, int, int]]:
    """(largest size, slices, turns) of each class of sizes, from ``first_large`` on."""
    classes, top = [], int(first_large * SIZE_CLASS)
    while not classes or classes[-1][0] < MOST_MEMBERS:
        classes.append((top, *slicing(top, percent)))
        top = int((top + 1) * SIZE_CLASS)
    return classes


def signatures(members: np.ndarray, percent: int, first_large: int, classes: list[tuple[int, int, int]]) -> Iterator[tuple[np.ndarray, int]]:
    """Keys under which a set meets every set it can link with, and what a meeting says."""
    size = len(members)
    values = mix(members + np.uint64(1))
    total = values.sum(dtype=np.uint64)
    if size < first_large:
        for other in partner_sizes(size, percent):
            if other < first_large:
                pair = np.uint64(min(size, other) << 32 | max(size, other))
                subsets = total - values if needed(size, other, percent) < size else np.array([total])
                yield mix(subsets) ^ mix(np.array([pair])), LINK | (FOLLOWS if size > other else 0)
    largest = 100 * size // percent
    if largest < first_large:
        return
    for number, (top, slices, turns) in enumerate(classes):
        if top < size:
            continue
        for turn in range(turns):
            spread = mix(members ^ np.uint64(0x5851_F42D_4C95_7F2D * (turn + 1) & (1 << 64) - 1))
            part = (spread >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            part = part[order]
            heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            place = part[heads] | np.uint64(number << 40 | turn << 48)
            yield mix(np.add.reduceat(values[order], heads)) ^ mix(place + np.uint64(1 << 60)), CANDIDATE
        if top >= largest:
            return


def stars(keys: np.ndarray, sets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between the sets that meet under a key, each with the key's centre: the
    smallest set that does not merely follow. Also marks the postings of centres."""
    order = np.lexsort((sets, kinds & FOLLOWS, keys))
    keys, sets, kinds = keys[order], sets[order], kinds[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    centre = np.repeat(heads, np.diff(np.append(heads, len(keys))))
    met = (sets != sets[centre]) & (kinds[centre] & FOLLOWS == 0)
    return sets[met], sets[centre][met], kinds[met] & CANDIDATE, order[~met]


def meetings(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(a, b, candidate): stars of sets that link, or that may link, by their ids."""
    buckets, first_large = bucket_count(docs), boundary(percent)
    classes = size_classes(percent, first_large)

    def combined(keys: np.ndarray, sets: np.ndarray, kinds: np.ndarray) -> pa.RecordBatch:
        """Packed postings; sets that met already send one link instead of all of theirs."""
        a, b, kind, rest = stars(keys, sets, kinds)
        links = np.unique(np.rec.fromarrays([a, b, kind]))
        own_key = mix(links.f0.view(np.uint64) ^ mix(links.f1.view(np.uint64))) + links.f2
        keys = np.concatenate([keys[rest], own_key, own_key])
        sets = np.concatenate([sets[rest], links.f0, links.f1])
        kinds = np.concatenate([kinds[rest], links.f2, links.f2]).astype(np.uint8)
        return pack((mix(keys) % np.uint64(buckets)).astype(np.int32), {"key": keys, "set": sets, "kind": kinds})

    def postings(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        seen = set()
        for members in shingle_sets(texts, words):
            if len(members) and (own := set_id(members)) not in seen:
                seen.add(own)
                for keys, kind in signatures(members, percent, first_large, classes):
                    yield keys, np.full(len(keys), own), np.full(len(keys), kind, np.uint8)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, size = [], 0
            for posting in postings(batch.column(0)):
                waiting.append(posting)
                size += len(posting[0])
                if size >= SENT_TOGETHER:
                    yield combined(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
            if waiting:
                yield combined(*map(np.concatenate, zip(*waiting)))

    def receive(table: pa.Table) -> pa.Table:
        a, b, kind, _ = stars(unpack(table, "key", np.uint64), unpack(table, "set", np.int64), unpack(table, "kind", np.uint8))
        (a, b), (c, d) = (spanning_stars(a[kind == k], b[kind == k]) for k in (LINK, CANDIDATE))
        return pa.table({"a": np.concatenate([a, c]), "b": np.concatenate([b, d]), "candidate": np.arange(len(a) + len(c)) >= len(a)})

    return exchange(docs.select(F.col(f"`{text}`")), send, ["key", "set", "kind"], receive, "a long, b long, candidate boolean")


def scan_lists(ids: np.ndarray, members: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets, found by scanning the inverted lists of each one's members,
    as a star to the smallest id of every linked group."""
    count = len(ids)
    sizes = np.array([len(m) for m in members])
    owner = np.repeat(np.arange(count), sizes)
    _, element, used = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    shared = used[element] > 1
    element, owner = element[shared], owner[shared]
    order = np.argsort(element, kind="stable")
    lists, begins = owner[order], np.append(0, np.cumsum(np.bincount(element, minlength=len(used))))
    bounds = np.searchsorted(owner, np.arange(count + 1))
    group = np.arange(count)
    for one in range(count):
        own = element[bounds[one]:bounds[one + 1]]
        if not len(own):
            continue
        lengths = begins[own + 1] - begins[own]
        at = np.arange(lengths.sum()) + np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths)
        overlap = np.bincount(lists[at], minlength=count)
        linked = np.unique(group[overlap * (100 + percent) >= percent * (sizes + sizes[one])])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return ids, least[group]


def similar_sets(docs: DataFrame, sets: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(set, component) for every set that links with a different one.

    ``sets`` has a row per text of ``docs``: ``key``, and the id ``set`` of its shingles.
    """
    met = stored(meetings(docs, text, words, percent))
    clusters = connected_components(met.where("candidate").select("a", "b"))
    units = cluster_units(clusters, bucket_count(docs), SCAN_SETS).join(
        sets.groupBy("set").agg(F.min(key).alias("wanted_key")), F.col("node") == F.col("set"))
    texts = docs.select(F.col(key), F.col(f"`{text}`").alias("text")).join(units.hint("shuffle_hash"), F.col(key) == F.col("wanted_key"))

    def scan(table: pa.Table) -> pa.Table:
        found = []
        members = list(shingle_sets(table["text"].combine_chunks(), words))
        ids = np.array([set_id(m) for m in members])
        cluster = np.asarray(table["component"])
        order = np.lexsort((ids, cluster))
        same = np.append(False, (np.diff(ids[order]) == 0) & (np.diff(cluster[order]) == 0))
        order = order[~same]
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            found.append(scan_lists(ids[rows], [members[i] for i in rows], percent))
        a, b = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    scanned = texts.select("unit", "component", "text").groupBy("unit").applyInArrow(scan, "a long, b long")
    return connected_components(scanned.unionByName(met.where("not candidate").select("a", "b"))).withColumnRenamed("node", "set")


SET = StructType([StructField("size", LongType()), StructField("id", LongType())])


def link_similar(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(``id_column``, n_shingles, component_id) for every row of ``docs``.

    Rows link when the shingle sets of their whole texts are at least ``percent``
    similar; component_id is the smallest id reachable by links, the row's own
    included (a null id never is the smallest unless all are null). A text without
    words, or null, has 0 shingles and links with nothing. Other columns are ignored.
    """
    @F.arrow_udf(SET)
    def described(texts: pa.Array) -> pa.Array:
        pairs = [(len(m), set_id(m)) for m in shingle_sets(texts, words)]
        sizes, ids = zip(*pairs) if pairs else ((), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["size", "id"])

    key = unused_name(docs, "row_key_")
    keyed = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text")).withColumn(key, row_key("id", "text"))
    sets = stored(keyed.withColumn("described", described("text")).select(
        "id", key, F.col("described.size").alias("n_shingles"), F.col("described.id").alias("set")))
    filled = sets.where("n_shingles > 0")
    components = similar_sets(keyed, filled, key, "text", words, percent)
    least = filled.groupBy("set").agg(F.min("id").alias("least")).join(components, "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = least.join(smallest, "component").select(F.col("set").alias("labelled"), "component_id")
    return sets.join(labels, (F.col("set") == F.col("labelled")) & (F.col("n_shingles") > 0), "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return link_similar(docs, words=3, percent=90)
