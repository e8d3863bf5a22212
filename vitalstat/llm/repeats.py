"""Removal of long word sequences that occur more than once in a corpus.

The repeats are the deep internal nodes of the corpus's suffix tree: nodes ``length``
words below the root with two or more leaves. The tree is split by prefixes, and every
subtree is built in one task:

1. A suffix's prefix is as long as it needs to be to reach the end of its key, the
   ``KEY_WORDS`` words of lowest hash among its first ``length`` words. Equal paths have
   equal keys, and neighbouring suffixes mostly share theirs, so they travel together
   with their words. A first pass counts the suffixes of every key. A key that stands in
   one place only has no repeat below it, and its suffixes stay where they are.
2. Subtrees are gathered into groups that fit into a task's memory; their number follows
   the counts. A key with too many suffixes gets longer prefixes, of all ``length`` words:
   each is a deep node by itself, and only its leaves are counted.

Of equal runs of suffixes a task sends two, which is enough to find the repeat. The
others are known to be repeated, so a passage in very many texts makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitalstat.llm.columns import row_key, unused_name
from vitalstat.llm.memory import then_release
from vitalstat.llm.packed import bucket_count, exchange, pack, unpack
from vitalstat.llm.words import mix, sequence_hashes, text_chunks, word_hashes

KEY_WORDS = 8
GROUP_SUFFIXES = 1 << 20
#: What the first pass found passes on as two bitmaps of this many bits, whatever the size of
#: the corpus. When many bits are set, more suffixes than needed travel, and none is missed.
KEY_BITS = 1 << 27


class Runs(NamedTuple):
    """Neighbouring suffixes with the same key, of a chunk of texts."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # word of the text at which the first suffix starts
    place: np.ndarray  # the same word's place in the chunk
    size: np.ndarray  # suffixes
    key: np.ndarray
    content: np.ndarray  # a hash of all the run's paths
    repeats: np.ndarray  # whether one of its paths occurs again in the chunk


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def suffix_runs(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[Runs, np.ndarray] | None:
    """The suffixes of at least ``length`` words in runs, and a hash of each one's path."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not counts.sum():
        return None
    width = min(KEY_WORDS, length)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = offsets[:-1][text] + start
    paths = sequence_hashes(words, length)[place]
    keys = _sliding_minimum(sequence_hashes(words, width), length - width + 1)[place]
    heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])))
    ordered = np.sort(paths)
    repeated = np.isin(paths, ordered[1:][ordered[1:] == ordered[:-1]])
    size = np.diff(np.append(heads, len(text)))
    content = mix(np.add.reduceat(paths, heads) + keys[heads]) + size.astype(np.uint64)
    return Runs(text[heads], start[heads], place[heads], size, keys[heads], content, np.logical_or.reduceat(repeated, heads)), paths


def positions(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] numbers), then the same for first[1], and so on."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


class SentTwice:
    """Tells which of a task's hashes were met twice before."""

    def __init__(self):
        self.sent = np.zeros(0, np.uint64)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        before = np.searchsorted(self.sent, hashes, "right") - np.searchsorted(self.sent, hashes)
        known = np.arange(len(hashes)) - np.searchsorted(hashes, hashes) + before >= 2
        self.sent = np.sort(np.concatenate([self.sent, hashes[~known]]), kind="stable")
        result = np.empty(len(known), bool)
        result[order] = known
        return result


def key_bitmaps(texts: DataFrame, length: int, group: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bitmaps of the keys that stand in several places and of those with more than ``group``
    suffixes, by the keys' low bits; and how many suffixes the keys in several places have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, part in text_chunks(batch.column(0)):
                found = suffix_runs(*word_hashes(part), length)
                if found:
                    runs = found[0]
                    keys, own = np.unique(runs.key, return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.view(np.int64), "places": np.bincount(own, 1 + runs.repeats).astype(np.int64),
                        "suffixes": np.bincount(own, runs.size).astype(np.int64)})

    keys = texts.mapInArrow(lambda batches: then_release(count(batches)), "key long, places long, suffixes long").groupBy("key").agg(
        F.sum("places").alias("places"), F.sum("suffixes").alias("suffixes")).where("places > 1")
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(F.expr(f"(key & {KEY_BITS - 1}) div 64").alias("word")).agg(
        F.bit_or(bit).alias("shared"), F.coalesce(F.bit_or(F.when(F.col("suffixes") > group, bit)), F.lit(0)).alias("crowded"),
        F.sum("suffixes").alias("suffixes")).toArrow()  # at most KEY_BITS / 64 rows
    shared, crowded = np.zeros((2, KEY_BITS // 64), np.int64)
    shared[np.asarray(found["word"])], crowded[np.asarray(found["word"])] = np.asarray(found["shared"]), np.asarray(found["crowded"])
    return shared, crowded, int(np.asarray(found["suffixes"]).sum())


def has_bit(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys & np.uint64(KEY_BITS - 1)).astype(np.int64)
    return bitmap[place >> 6] >> (place & 63) & 1 == 1


def deep_leaves(words: np.ndarray, suffix: np.ndarray, length: int) -> np.ndarray:
    """The suffixes below nodes that are ``length`` words deep and have two or more leaves.

    ``words`` are the numbers of all words of a group of subtrees; ``suffix`` marks where its
    suffixes start. The nodes are named level by level: the node at twice the depth is a pair
    of nodes, one after the other. Branches with a single leaf are cut on the way (-1).
    """
    node, depth, names = words.astype(np.int64), 1, 1 << 32
    while depth < length:
        step = min(depth, length - depth)
        depth += step
        first, second = node[:-step], node[step:]
        inner = (first >= 0) & (second >= 0)
        if depth == length:
            inner &= suffix[:len(inner)]
        inner = np.flatnonzero(inner)
        pairs = first[inner].astype(np.uint64) * np.uint64(names) + second[inner].astype(np.uint64)
        _, name, leaves = np.unique(pairs, return_inverse=True, return_counts=True)
        node = np.full(len(first), -1)
        node[inner] = np.where(leaves[name] > 1, name, -1)
        names = len(leaves) + 1
    if length == 1:
        _, name, leaves = np.unique(node[suffix], return_inverse=True, return_counts=True)
        return np.flatnonzero(suffix)[leaves[name] > 1]
    return np.flatnonzero(node >= 0)


def repeated_in_group(table: pa.Table, length: int) -> pa.Table:
    """The word spans of one group's suffixes that are repeated.

    Rows with ``words`` hold runs of suffixes for the subtrees, rows with ``path`` hold suffixes
    whose prefix is the whole path, and the others hold runs that are known to be repeated.
    """
    def spans(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return unpack(rows, "row", np.int64), unpack(rows, "start", np.int32), unpack(rows, "size", np.int32)

    with_words, with_path = pc.is_valid(table["words"]), pc.is_valid(table["path"])
    found = [spans(table.filter(pc.invert(pc.or_(with_words, with_path))))]
    row, start, size = spans(table.filter(with_path))
    _, node, leaves = np.unique(unpack(table, "path", np.uint64), return_inverse=True, return_counts=True)
    found.append(tuple(x[leaves[node] > 1] for x in (row, start, size)))
    row, start, size = spans(table.filter(with_words))
    if len(row):
        words = unpack(table, "words", np.uint32)
        first = np.cumsum(size + length - 1) - size - length + 1
        suffix = np.zeros(len(words), bool)
        suffix[positions(first, size)] = True
        leaf = deep_leaves(words, suffix, length)
        run = np.searchsorted(first, leaf, "right") - 1
        heads = np.flatnonzero(np.append(True, (np.diff(leaf) > 1) | (np.diff(run) > 0))[:len(leaf)])
        run, begin = run[heads], leaf[heads]
        found.append((row[run], start[run] + begin - first[run], np.diff(np.append(heads, len(leaf)))))
    row, start, size = map(np.concatenate, zip(*found))
    return pa.table({"row": row, "begin": start.astype(np.int32), "end": (start + size + length - 1).astype(np.int32)})


def repeated_spans(docs: DataFrame, key: str, text: str = "text", length: int = 35, group: int = GROUP_SUFFIXES) -> DataFrame:
    """(row, begin, end): word spans of texts made of sequences of ``length`` words
    that start at more than one place in the corpus.

    ``key`` is a long column that identifies a row's text; spans of one row may
    touch or overlap. Null, empty and shorter texts have none. ``group`` is the number of
    suffixes whose subtrees one task builds at a time.
    """
    shared, crowded, suffixes = key_bitmaps(docs.select(F.col(f"`{text}`")), length, group)
    bitmaps = docs.sparkSession.sparkContext.broadcast((shared, crowded))
    buckets = max(bucket_count(docs), suffixes // group + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_runs, sent_paths = SentTwice(), SentTwice()
        for batch in batches:
            rows = np.asarray(batch.column(0))
            for first, last, texts in text_chunks(batch.column(1)):
                words, offsets = word_hashes(texts)
                found = suffix_runs(words, offsets, length)
                if found:
                    yield from packed(words, *found, rows[first:last], sent_runs, sent_paths)

    def packed(words: np.ndarray, runs: Runs, paths: np.ndarray, rows: np.ndarray, sent_runs: SentTwice, sent_paths: SentTwice):
        shared, crowded = (has_bit(bitmap, runs.key) for bitmap in bitmaps.value)
        known = np.zeros(len(shared), bool)
        known[shared] = sent_runs.known(runs.content[shared])
        run = np.flatnonzero(shared & ~crowded & ~known)
        width = runs.size[run] + length - 1
        bucket = bucket_of(runs.key[run])
        yield from send_rows(bucket, rows[runs.text[run]], runs.start[run], runs.size[run], words=pack(
            np.repeat(bucket, width), {"words": words[positions(runs.place[run], width)].astype(np.uint32)}))
        run = np.flatnonzero(known)
        row = rows[runs.text[run]]
        yield from send_rows(bucket_of(row.view(np.uint64)), row, runs.start[run], runs.size[run])
        run = np.flatnonzero(shared & crowded & ~known)
        size = runs.size[run]
        path = paths[positions((np.cumsum(runs.size) - runs.size)[run], size)]
        row, start = np.repeat(rows[runs.text[run]], size), positions(runs.start[run], size)
        known = sent_paths.known(path)
        bucket = bucket_of(path[~known])
        yield from send_rows(bucket, row[~known], start[~known], np.ones(len(bucket)), path=pack(bucket, {"path": path[~known]}))
        yield from send_rows(bucket_of(row[known].view(np.uint64)), row[known], start[known], np.ones(known.sum()))

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return (mix(hashes) % np.uint64(buckets)).astype(np.int32)

    def send_rows(bucket: np.ndarray, row: np.ndarray, start: np.ndarray, size: np.ndarray, **content: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(bucket):
            runs = pack(bucket, {"row": row, "start": start.astype(np.int32), "size": size.astype(np.int32)})
            nothing = pa.nulls(len(runs), pa.binary())
            yield pa.RecordBatch.from_pydict({c: runs[c] for c in ("bucket", "row", "start", "size")} | {
                c: content[c][c] if c in content else nothing for c in ("words", "path")})

    return exchange(
        docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")), send, ["row", "start", "size", "words", "path"],
        lambda table: repeated_in_group(table, length), "row long, begin int, end int",
    )


KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words_before, removed, kept = [], [], []
    for text, cuts in zip(texts, spans):
        words = (text.as_py() or "").encode().split()  # bytes split at exactly the six separators
        words_before.append(len(words))
        if cuts.is_valid:
            place, left = 0, []
            for begin, end in sorted((c["begin"], c["end"]) for c in cuts.as_py()):
                left += words[place:begin]
                place = max(place, end)
            left += words[place:]
            words = left
        removed.append(words_before[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays(
        [pa.array(words_before, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
        ["n_words", "n_removed", "kept_text"])


@F.arrow_udf(KEPT)
def _without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return then_release(_cut_spans(texts, spans) for texts, spans in batches)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 35) -> DataFrame:
    """Every row of ``docs`` with n_words, n_removed and kept_text: its text without
    the words covered by a sequence of ``length`` words that also starts elsewhere.

    All occurrences go, the first one too, judged on the input and not on what is
    left. Words are kept unchanged and joined by one space; a null or empty text
    has 0 words and an empty kept_text. Repeated rows are occurrences of their own.
    The three new columns replace input columns of the same names.
    """
    key, spans, result = (unused_name(docs, x) for x in ("row_key_", "spans_", "result_"))
    keyed = docs.withColumn(key, row_key(*[c for c, kind in docs.dtypes if c == text or kind in ("bigint", "int", "string")]))
    found = repeated_spans(keyed, key, text, length).groupBy("row").agg(
        F.collect_set(F.struct("begin", "end")).alias(spans)).withColumnRenamed("row", unused_name(keyed, "row_"))
    joined = keyed.join(found.hint("shuffle_hash"), keyed[key] == found[found.columns[0]], "left")
    joined = joined.withColumn(result, _without_spans(F.col(f"`{text}`"), F.col(spans)))
    return joined.select(
        *(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept_text")),
        *(F.col(f"{result}.{c}") for c in ("n_words", "n_removed", "kept_text")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them belong to repeated 35-word passages,
    and a digest of what stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
