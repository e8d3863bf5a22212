"""Best-fit packing of tokenised documents into training sequences.

Documents are cut into pieces of at most a sequence's capacity. Pieces of equal
length are interchangeable, so the search for the best fit works on runs: so many
pieces of one length, so many sequences with one gap. Lengths go from long to
short; each run of pieces sweeps to its successor, the smallest gap that holds
it, takes as many of those sequences as it fills, and hands the changed gaps to
the next sweep. Conflicts are settled by rank: the piece of rank r within its
length takes the r-th place that the sweeps found for that length.

The runs are bounded by the capacity, not by the corpus. Tokenising, ranking and
placing the pieces are Spark jobs over all of them.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from vitalstat.llm.memory import then_release
from vitalstat.llm.ranking import running_total
from vitalstat.llm.storage import stored

CAPACITY = 4096
DOCUMENT_END = 1
ROWS_PER_PART = 5_000
KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 500

PIECE = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                    StructField("length", LongType()), StructField("ids_crc32", LongType())])
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


class WordIds(dict):
    """Token ids of words between ASCII white space, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so a text's
    ids are those of its words. Frequent words are encoded once, and new plain words
    many at a time: their ids are told apart by the tokens that end a word.
    """

    LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
    # ASCII punctuation but for "'" and "<", which begin tokens with letters.
    MARKS = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # Lower-case letters between spaces need no normalizer and no pattern to be split.
        self.for_letters = Tokenizer.from_str(tokenizer.to_str())
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        return ids

    def learn(self, words: set[bytes]) -> None:
        """Encode the plain ones among ``words`` that are new: letters, and perhaps
        punctuation after them, which the tokenizer splits off and encodes by itself."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        new = list(words.difference(self))
        stems = [word.rstrip(self.MARKS) for word in new]
        letters = [stem.lower() if stem.isalpha() else self.lowered(stem) for stem in stems]
        distinct = list(set(letters) - {b""})
        known: dict[bytes, bytes] = {}
        for first in range(0, len(distinct), 1000):
            part = distinct[first:first + 1000]
            [encoded] = self.for_letters.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends))))
        for word, stem, text in zip(new, stems, letters):
            if text:
                self[word] = known[text] if len(stem) == len(word) else known[text] + self[word[len(stem):]]

    def lowered(self, stem: bytes) -> bytes:
        """The lower-case form of a word of plain letters, some not ASCII; else nothing."""
        text = stem.decode()
        return text.lower().encode() if self.LETTERS.fullmatch(text) else b""


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The ``WordIds`` of a tokenizer's JSON text. A process keeps the last one, so its next
    tasks need not build the tokenizer again."""
    return WordIds(Tokenizer.from_str(definition))


def cut_batches(batches: Iterator[pa.Array], definition: str, cut: Callable[[pa.Array, WordIds], pa.Array]) -> Iterator[pa.Array]:
    """``cut`` of every batch of a task's texts, with the ``WordIds`` of ``definition``.

    The words learned serve the whole task and are forgotten after it, so that a process
    without work stays small.
    """
    def each() -> Iterator[pa.Array]:
        ids_of = word_ids(definition)
        try:
            for texts in batches:
                yield cut(texts, ids_of)
        finally:
            ids_of.clear()

    return then_release(each())


def document_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``docs`` without its text, one row per piece: piece, start, length, ids_crc32.

    A document is its token ids and then ``DOCUMENT_END``; a null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([DOCUMENT_END], dtype="<u4").tobytes()

    def cut(texts: pa.Array, ids_of: WordIds) -> pa.Array:
        counts, rows = [0], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            words = [(text or "").encode().split() for text in texts.slice(first, TEXTS_AT_ONCE).to_pylist()]
            ids_of.learn(set().union(*words))
            for own in words:
                ids = b"".join(map(ids_of.__getitem__, own)) + end
                rows += [(k, at // 4, min(len(ids) - at, 4 * capacity) // 4, zlib.crc32(ids[at:at + 4 * capacity]))
                         for k, at in enumerate(range(0, len(ids), 4 * capacity))]
                counts.append(len(rows))
        values = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(values, PIECE.names))

    @F.arrow_udf(ArrayType(PIECE))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_batches(batches, definition, cut)

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), *PIECE.names)]
    return docs.select(*others, F.explode(pieces(F.col(f"`{text}`"))).alias("cut_")).select(*others, "cut_.*")


def best_fit(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Places for ``counts[length]`` pieces of every length.

    Per length, rows of (first rank, first sequence, offset): consecutive ranks take
    consecutive sequences at one offset, up to the next row.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    places: dict[int, list[tuple[int, int, int]]] = {}
    sequences = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                gap = sizes[successor]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[successor]
            else:
                gap, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = gap // length
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            for used, start, many in ((each, first, full), (rest, first + full, 1 if rest else 0)):
                for place in range(used if many else 0):
                    places.setdefault(length, []).append((rank, start, capacity - gap + place * length))
                    rank += many
                leave(gap - used * length, start, many)
            left -= full * each + rest
            leave(gap, first + full + bool(rest), count - full - bool(rest))
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset; no piece is longer than ``capacity``.

    Sequences are filled from offset 0 without gaps. Equal pieces of repeated rows
    are packed one by one; an empty input gives an empty result.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = best_fit(counts, capacity)
    parts = sum(counts.values()) // ROWS_PER_PART + 1

    @F.arrow_udf(PLACE)
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = np.asarray(lengths), np.asarray(ranks)
        sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            runs = places[int(lengths[rows[0]])]
            run = np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1
            sequence[rows] = runs[run, 1] + ranks[rows] - runs[run, 0]
            offset[rows] = runs[run, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], PLACE.names)

    identity = [F.col(f"`{c}`") for c, kind in pieces.dtypes if not kind.startswith("map")]
    part = F.pmod(F.xxhash64("ids_crc32", "piece", *identity[:1]), F.lit(parts))
    ranked = running_total(pieces, "length", part, identity, F.lit(1), "rank_")
    return ranked.withColumn("place_", placed("length", "rank_")).select(
        *(F.col(f"`{c}`") for c in pieces.columns if c.lower() not in PLACE.names), "place_.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their sequence and place in it.

    Returns the other columns of ``docs`` and piece, start, length, ids_crc32,
    sequence_id and offset, which replace input columns of the same names.
    """
    return pack_pieces(document_pieces(docs, tokenizer_file, text, capacity), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
