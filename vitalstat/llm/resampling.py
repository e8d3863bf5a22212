"""Importance resampling towards a target: documents that read like a target corpus.

Documents and target texts are bags of hashed features: every run of one to three
words, in one of ``BUCKETS`` buckets. A bucket's gain is the log ratio of its smoothed
share in the target to its share in the documents. A document weighs the sum of its
features' gains, and the draw adds Gumbel noise to the weights and takes the highest,
which samples without replacement in proportion to the weights' exponentials.

Two passes read the texts: one counts buckets, the other adds up gains. Only tables of
``BUCKETS`` numbers pass through the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitalstat.llm.ranking import numbered
from vitalstat.llm.storage import stored
from vitalstat.llm.terms import encode_words
from vitalstat.llm.words import text_chunks

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
#: Everything in ASCII but digits and lower-case letters, after A-Z are lower-cased.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

WEIGHED = StructType([StructField("n_words", LongType()), StructField("n_features", LongType()), StructField("weight", LongType())])


def checksums(starts: list[int], words: list[bytes]) -> np.ndarray:
    """CRC-32 of each word, carried on from the checksum of what stands before it."""
    return np.fromiter(map(zlib.crc32, words, starts), dtype=np.int64, count=len(words))


def feature_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: (the text of every run, its bucket)."""
    words, ids, owner = encode_words(pc.ascii_lower(texts), SEPARATORS)
    spelled = [word.encode() for word in words.to_pylist()]
    continued = [b" " + word for word in spelled]
    sums, runs = checksums([0] * len(spelled), spelled), ids
    yield owner, sums[runs] % BUCKETS
    for length in (2, 3):
        within = owner[length - 1:] == owner[:len(owner) - length + 1]
        # A run is the run before it, without its last place, and one more word.
        pairs = runs[:len(within)] * len(spelled) + ids[length - 1:]
        distinct, place = np.unique(pairs[within], return_inverse=True)
        if not len(distinct):
            return
        before, last = np.divmod(distinct, len(spelled))
        sums = checksums(sums[before].tolist(), list(map(continued.__getitem__, last.tolist())))
        runs = np.zeros(len(within), np.int64)
        runs[within] = place
        yield owner[:len(within)][within], sums[place] % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (one string column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, part in text_chunks(batch.column(0)):
                for _, buckets in feature_buckets(part):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "features": total[used]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]  # at most ``BUCKETS`` rows
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    of_source, of_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of standard Gumbel noise that depends on ``seed`` and ``key`` only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """(``id_column``, n_features, weight, score, rank) for every row of ``docs``.

    ``target`` has one column of texts. Words are runs of ASCII letters and digits and
    of all other characters beyond ASCII. Of the rows with at least ``LEAST_WORDS``
    words, the ``DRAWN_PERCENT`` percent with the highest scores are drawn and ranked from
    1, ties by id; ``rank`` is null for all others. Null and empty texts have no features
    and weigh 0. Rows with the same id get the same noise and are drawn one by one. An
    empty target, like an empty ``docs``, is a corpus without features.
    """
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target))

    @F.arrow_udf(WEIGHED)
    def weighed(texts: pa.Array) -> pa.Array:
        words, features, weight = np.zeros((3, len(texts)), np.int64)
        for first, last, part in text_chunks(texts):
            for run, (owner, buckets) in enumerate(feature_buckets(part)):
                many = np.bincount(owner, minlength=last - first)
                features[first:last] += many
                if not run:
                    words[first:last] = many
                if len(owner):
                    heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                    weight[first + owner[heads]] += np.add.reduceat(gains[buckets], heads)
        return pa.StructArray.from_arrays(list(map(pa.array, (words, features, weight))), WEIGHED.names)

    scored = stored(docs.select("id", weighed("text").alias("weighed")).select("id", "weighed.*").withColumn(
        "score", F.col("weight") + noise(F.col("id"), seed)))
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    drawn = DRAWN_PERCENT * eligible.count() // 100
    ranked = numbered(eligible, [F.desc("score"), F.asc("id")], "rank").withColumn("rank", F.col("rank") + 1)
    rest = scored.where(F.col("n_words") < LEAST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(
        F.col("id").alias(id_column), "n_features", "weight", "score",
        F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of the documents that reads most like the benchmark, drawn by weight."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return resample(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("text"))
