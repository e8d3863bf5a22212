"""Language identification by rank-order n-gram profiles.

A profile is a text's most frequent letter n-grams in order. A document gets the
language whose profile is least out of place: the sum, over the document's own
n-grams, of how far each one's rank is from its rank in the language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

PROFILE = 400
LONGEST_GRAM = 3
TRAINING_DOCUMENTS = 3_000
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the whole text as numbers, and their counts.

    Letters count in lower case; whatever stands between two words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    is_letter = letters[codes]
    codes = np.where(is_letter, codes, 32)[np.append(True, is_letter[1:] | is_letter[:-1])]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = [codes[codes != 32]]
    longer = codes
    for n in range(1, LONGEST_GRAM):
        longer = longer[:-1] << 21 | codes[n:]
        grams.append(longer)
    return np.unique(np.concatenate(grams), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent n-grams in order; the lower number first among equals."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def language_profiles(docs: DataFrame, lang: str = "lang", text: str = "text",
                      most_documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """A profile per non-null value of ``lang``, from about ``most_documents`` of its
    different whole texts with letters, chosen by a hash of the text. Copies of a text
    count once. Languages without letters are left out."""
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    share = docs.groupBy("lang").agg((F.lit(most_documents) / F.count_distinct("key")).alias("share")).withColumnRenamed("lang", "of")
    # One row per language, each of which gets a profile on the driver; so only the sample is shuffled.
    sample = docs.join(F.broadcast(share), F.col("lang") == F.col("of")).where(
        F.pmod("key", F.lit(1 << 20)) < F.col("share") * (1 << 20)).dropDuplicates(["lang", "key"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found: dict[str, list] = {}
            for language, one in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(language, []).append(gram_counts(one, letters))
            for language, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": counts})

    totals = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")  # keeps a profile's length per task
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(grams, dtype=np.int64) for name, grams in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, which replace input columns of those names.

    A null text, or one without a letter, is ``und`` with score 0; so is every text
    when there are no profiles. The score compares the two nearest languages: 0.5
    when they tie, towards 1 the further the second one is. Ties go to the first name.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))
    letters = []

    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def nearest(texts: pa.Array) -> pa.Array:
        if not letters:
            letters.append(letter_table())
        found, scores = [], []
        for one in texts:
            own = ranked(*gram_counts(one.as_py() or "", letters[0]))
            if not len(own) or not names:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            distances = []
            for grams, ranks in tables:
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                off = np.where(grams[at] == own, np.abs(ranks[at] - np.arange(len(own))), PROFILE)
                distances.append(int(off.sum()))
            best = int(np.argmin(distances))
            second = min((d for k, d in enumerate(distances) if k != best), default=PROFILE * len(own))
            found.append(names[best])
            scores.append(second / (second + distances[best]) if second else 0.5)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn("nearest_", nearest(F.col(f"`{text}`"))).select(
        *(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")), "nearest_.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    profiles = language_profiles(docs.where(~F.col("held_out")))
    return identify(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")
