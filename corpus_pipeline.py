"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last one returns the packed pieces. Between stages the documents
are written as Parquet, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm import jaccard, mixing, packing, quality, repeats
from vitalstat.llm.columns import row_key
from vitalstat.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; their source counts as their host."""
    return quality.judge(stored(quality.measure(docs.select(*COLUMNS)))).where("kept").select(*COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles are at least 80 % alike.

    Texts without words are like no other; of fully equal rows one stays.
    """
    keyed = docs.select(*COLUMNS, row_key(*COLUMNS[:2]).alias("row_key"))
    groups = jaccard.link_similar(keyed, "row_key", words=5, percent=80)
    first = groups.where("row_key = component_id").select(F.col("row_key").alias("stays")).distinct()
    return keyed.join(first, F.col("row_key") == F.col("stays")).dropDuplicates(["row_key"]).select(*COLUMNS)


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once; other texts
    stay as they are, and a document that was nothing but such passages goes."""
    cut = F.col("n_removed") > 0
    found = repeats.remove_repeats(docs.select(*COLUMNS)).where(~cut | (F.col("n_removed") < F.col("n_words")))
    return found.withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text"))).withColumn(
        "n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, in whole copies.

    A text without words is never taken.
    """
    keyed = docs.select(*COLUMNS, row_key(*COLUMNS).alias("row_key"))
    taken = mixing.mix_sources(keyed, keep=("row_key",)).groupBy(F.col("row_key").alias("taken_key")).agg(
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")).where("copies > 0")
    return keyed.join(taken, F.col("row_key") == F.col("taken_key")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", remove_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
