"""Phrases whose words belong together, mined per language from all texts.

Counting every run of words exactly would hold mostly runs that hardly recur. So two
passes read the texts:

1. Runs are hashed into partitions, and each partition keeps a Misra-Gries summary:
   counters for more runs than could reach the threshold within the partition's mass,
   where the smallest counts are subtracted from all when the counters run out. Such
   summaries merge, and no run that is frequent enough is ever lost.
2. Runs that survived are counted exactly, by their words.

The exact counts then give each phrase the score of its weakest cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.llm.packed import pack
from vitalstat.llm.storage import stored
from vitalstat.llm.terms import encode_words, split_parts
from vitalstat.llm.words import mix, sequence_hashes, text_chunks, word_hashes

LONGEST = 4
LEAST_COUNT = 30
KEPT_PER_LANGUAGE = 2000
CONTAINED_PERCENT = 80

BREAKS = r".,;:!?\x0A-\x0D"
SPACES = r"\x20\x09"
CHUNK_BYTES = 4 << 20
PARTITION_BYTES = 1 << 30
#: Survivors pass on as a bitmap of this many bits. It has one size for every corpus; when
#: many bits are set, more runs than needed are counted exactly, and none is missed.
SURVIVOR_BITS = 1 << 27


class Summary:
    """Misra-Gries counters of one hash partition, merged in large steps.

    Every key that occurs at least ``least`` times in ``mass`` occurrences survives.
    """

    def __init__(self, mass: int, least: int):
        self.least, self.capacity = least, mass // least
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.subtracted = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting_size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.waiting_size += len(keys)
        if self.waiting_size > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys, counts = map(np.concatenate, zip((self.keys, self.counts), *self.waiting))
        self.waiting, self.waiting_size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.keys, self.counts = keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts
        if len(self.keys) > self.capacity:
            rank = len(self.keys) - self.capacity - 1
            least = int(np.partition(self.counts, rank)[rank])
            left = self.counts > least
            self.keys, self.counts = self.keys[left], self.counts[left] - least
            self.subtracted += least

    def survivors(self) -> np.ndarray:
        """Keys that may have reached ``least``: all that have, and few others."""
        self.merge()
        return self.keys[self.counts + self.subtracted >= self.least]


def word_places(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(distinct words, the word at every place, its piece, its language's number).

    A text's pieces are what stands between ``BREAKS``; phrases never cross them.
    """
    languages = np.asarray(langs.dictionary_encode().indices, dtype=np.int64)
    for first, _, part in text_chunks(texts, CHUNK_BYTES):
        pieces, text = split_parts(pc.ascii_lower(part), BREAKS)
        for begin, _, some in text_chunks(pieces, CHUNK_BYTES):
            words, ids, piece = encode_words(some, SPACES)
            if len(ids):
                yield words, ids, piece, languages[first + text[begin + piece]]


def run_keys(words: pa.Array, ids: np.ndarray, piece: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one to ``LONGEST`` words: (where each begins, its 64-bit key)."""
    hashes = word_hashes(words)[0][ids]
    for length in range(1, LONGEST + 1):
        if length > len(ids):
            return
        begins = np.flatnonzero(piece[:len(ids) - length + 1] == piece[length - 1:])
        yield begins, mix(sequence_hashes(hashes, length)[begins] ^ seeds[begins])


def language_seeds(langs: pa.Array) -> np.ndarray:
    """A 64-bit number per distinct language, in dictionary order."""
    return np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
                     for lang in langs.dictionary_encode().dictionary.to_pylist()], dtype=np.uint64)


def survivor_bits(docs: DataFrame, least: int) -> np.ndarray:
    """Bitmap over the low bits of the keys of all runs that may occur ``least`` times.

    ``docs`` has the columns lang and text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows are large, so a task gets fewer of them than the session's partitions would give it.
    partitions = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = language_seeds(batch["lang"])
            for words, ids, piece, lang in word_places(batch["lang"], batch["text"]):
                keys, counts = np.unique(np.concatenate([k for _, k in run_keys(words, ids, piece, seeds[lang])]), return_counts=True)
                partition = ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int32)
                packed = pack(partition, {"keys": keys.astype(np.uint32), "counts": counts.astype(np.int32)})
                masses = np.bincount(partition, weights=counts, minlength=partitions).astype(np.int64)[np.asarray(packed["bucket"])]
                nothing = pa.nulls(len(masses), pa.binary())
                yield pa.RecordBatch.from_pydict({"bucket": packed["bucket"], "mass": pa.array(masses), "keys": nothing, "counts": nothing})
                yield pa.RecordBatch.from_pydict({"bucket": packed["bucket"], "mass": pa.nulls(len(masses), pa.int64()),
                                                  "keys": packed["keys"], "counts": packed["counts"]})

    def bits(summary: Summary) -> pa.RecordBatch:
        place = np.unique(summary.survivors() & np.uint32(SURVIVOR_BITS - 1)).astype(np.int64)
        word, bit = place >> 6, np.left_shift(np.int64(1), place & 63)
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
        return pa.RecordBatch.from_pydict({"word": word[heads], "bits": np.bitwise_or.reduceat(bit, heads) if len(heads) else bit})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's masses come before its keys, so its capacity is known in time."""
        bucket, mass, summary = None, 0, None
        for batch in batches:
            for row in range(batch.num_rows):
                own, more = batch["bucket"][row].as_py(), batch["mass"][row].as_py()
                if own != bucket:
                    if summary:
                        yield bits(summary)
                    bucket, mass, summary = own, 0, None
                if more is not None:
                    mass += more
                    continue
                summary = summary or Summary(mass, least)
                summary.add(np.frombuffer(batch["keys"][row].as_buffer(), np.uint32), np.frombuffer(batch["counts"][row].as_buffer(), np.int32))
        if summary:
            yield bits(summary)

    found = (
        docs.mapInArrow(send, "bucket int, mass long, keys binary, counts binary")
        .repartition(partitions, "bucket").sortWithinPartitions("bucket", F.col("mass").isNull())
        .mapInArrow(summarise, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )  # at most SURVIVOR_BITS / 64 rows
    bitmap = np.zeros(SURVIVOR_BITS // 64, np.int64)
    bitmap[np.asarray(found["word"])] = np.asarray(found["bits"])
    return bitmap


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, occurrences) for every run of up to ``LONGEST`` words that
    occurs at least ``least`` times in its language.

    A row with 0 words and an empty phrase counts all words of the language.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(survivor_bits(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, names = language_seeds(batch["lang"]), batch["lang"].dictionary_encode().dictionary
            for words, ids, piece, lang in word_places(batch["lang"], batch["text"]):
                total = np.bincount(lang)
                used = np.flatnonzero(total)
                yield rows(names.take(pa.array(used)), 0, pa.array([""] * len(used)), total[used])
                for length, (begins, keys) in enumerate(run_keys(words, ids, piece, seeds[lang]), 1):
                    place = (keys & np.uint64(SURVIVOR_BITS - 1)).astype(np.int64)
                    begins = begins[bitmap.value[place >> 6] >> (place & 63) & 1 == 1]
                    # Runs are told apart by their words' numbers, one word after the other.
                    run = lang[begins]
                    for k in range(length):
                        run = np.unique(run * len(words) + ids[begins + k], return_inverse=True)[1]
                    _, first, times = np.unique(run, return_index=True, return_counts=True)
                    begins = begins[first]
                    spelled = [words.take(pa.array(ids[begins + k])) for k in range(length)]
                    yield rows(names.take(pa.array(lang[begins])), length, pc.binary_join_element_wise(*spelled, " "), times)

    def rows(langs: pa.Array, length: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "lang": langs, "words": pa.array(np.full(len(times), length, np.int32)), "phrase": phrases, "times": pa.array(times, pa.int64())})

    found = docs.mapInArrow(count, "lang string, words int, phrase string, times long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("occurrences")).where(
        (F.col("occurrences") >= least) | (F.col("words") == 0))


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) for every phrase of two or more words.

    Each cut compares the phrase's count ``a`` with those of its parts, ``l`` and ``r``.
    """
    parts = counts.where("words > 0").select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), "occurrences")
    cut = counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "k", F.col("occurrences").alias("a"),
        F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(parts, (F.col("lang") == F.col("part_lang")) & (F.col(side) == F.col("part"))).withColumnRenamed(
            "occurrences", name).drop("part_lang", "part", side)
    # Whole numbers throughout: decimals hold products beyond 64 bits.
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")
    return cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inner_phrases(phrase: Column) -> Column:
    """All runs of at least two words inside ``phrase``, but not the whole."""
    words = F.split(phrase, " ")
    return F.array_compact(F.array(*(
        F.when(F.size(words) >= F.lit(max(first + length - 1, length + 1)), F.array_join(F.slice(words, first, length), " "))
        for length in range(2, LONGEST) for first in range(1, LONGEST - length + 2))))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST_COUNT, top: int = KEPT_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have two to ``LONGEST`` words and occur at least ``least`` times. One that mostly
    occurs inside a longer phrase is left out, also where the longer one is left out
    itself. Equal scores are ordered by count, then by the phrase's bytes. A null language is ``und``;
    null and empty texts have no words. Repeated rows count each time, other columns
    are ignored, and no rows give no phrases.
    """
    docs = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = stored(phrase_counts(docs, least))
    covering = counts.where("words > 2").select("lang", F.explode(inner_phrases(F.col("phrase"))).alias("phrase"), "occurrences").groupBy(
        "lang", "phrase").agg(F.max("occurrences").alias("longer"))
    covered = F.col("longer").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * CONTAINED_PERCENT
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    kept = weakest_cuts(counts).join(covering, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("occurrences").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
