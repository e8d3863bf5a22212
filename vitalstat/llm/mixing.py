"""Mixing text sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream and cut into blocks of equal
token counts. A source has as many slots of the mix as blocks fill its target. Slot
``n`` takes place ``n * step`` among them all, round and round, with a step close to
the golden ratio: each place is taken once, so that every source gets all its slots,
and every stretch of the schedule is close to the target weights. The r-th slot of a
source takes its block ``r``, and starts over after the last one. DataFrame operations
only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstat.llm.columns import WORD
from vitalstat.llm.ranking import running_total
from vitalstat.llm.storage import stored

GOLDEN = 0.618_033_988_749_894_9
STEPS_TRIED = 50
BLOCK_WORDS = 128
MOST_REPEATS = 3
ROWS_PER_PART = 5_000
CELLS = 4096


def word_count(text: Column) -> Column:
    """Words of a text between spaces and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of ``sizes`` (source, source_key, size): source_size and target.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    corpus's size. No target is above ``MOST_REPEATS`` times its source; the excess
    goes to the others by weight. That level is the largest of those that follow
    from filling the sources one by one, the soonest full first.
    """
    sources = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    everything = Window.partitionBy()
    by_fill = Window.orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_fill), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_fill), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
        .select("source_key", "source", "source_size",
                F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def golden_step(slots: int) -> int:
    """A step near the golden ratio of ``slots`` that reaches each of them once.

    Of the nearest ones it is the one whose ratio to ``slots`` has the smallest
    continued fraction terms, which keeps any run of steps evenly spread.
    """
    def largest_term(step: int) -> int:
        rest, most = slots, 0
        while step:
            most = max(most, rest // step)
            rest, step = step, rest % step
        return most

    near = round(slots * GOLDEN)
    return min((n for n in range(max(near - STEPS_TRIED, 1), near + STEPS_TRIED + 1) if math.gcd(n, slots) == 1), key=largest_term)


def schedule(targets: DataFrame) -> DataFrame:
    """(slot, source_key, turn, block) of the whole mix, for a stored table of targets
    with the number of ``blocks`` of each source.

    ``turn`` counts how often the source began again, from 0. A slot that would take
    a block more than ``MOST_REPEATS`` times is left out.
    """
    upto = Window.orderBy("source_key")  # one row per source
    shares = targets.where("target > 0").withColumn(
        "high", F.round(F.sum(F.col("target") / F.col("source_size") * F.col("blocks")).over(upto)).cast("long"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0))).where("low < high")
    total = shares.agg(F.max("high")).first()[0] or 1
    step, many = golden_step(total), 1 << 20  # steps are taken in two parts, as their product could be too large
    slots = targets.sparkSession.range(total).select(F.col("id").alias("slot")).withColumn(
        "place", (F.col("slot") % many * step + F.floor(F.col("slot") / many) * (step * many % total)) % total
    ).withColumn("cell", F.floor(F.col("place") / total * CELLS))
    # A place meets only the sources in its own small cell of all places.
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") / total * CELLS), F.floor((F.col("high") - 1) / total * CELLS))))
    drawn = slots.join(cells, "cell").where("place >= low and place < high").select("slot", "source_key", "blocks")
    ranked = running_total(drawn, "source_key", F.floor(F.col("slot") / ROWS_PER_PART), [F.col("slot")], F.lit(1), "rank")
    return ranked.select("slot", "source_key", F.floor(F.col("rank") / F.col("blocks")).alias("turn"),
                         (F.col("rank") % F.col("blocks")).alias("block")).where(F.col("turn") < MOST_REPEATS)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", keep: tuple[str, ...] = ("doc_id",),
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: ``keep``, source, size, source_size, target and taken.

    ``taken`` is how many words the mix takes from the row, repeats counted. A null
    source is a source of its own; a text without words is never taken. Reruns on
    the same rows agree; rows that are equal in ``keep`` and size are interchangeable.
    A source's blocks have at most ``block_words`` words and differ by one at most.
    """
    sizes = stored(docs.select(
        *(F.col(f"`{c}`") for c in keep), F.col(f"`{source}`").cast("string").alias("source"),
        word_count(F.col(f"`{text}`")).alias("size"), F.monotonically_increasing_id().alias("row_")
    ).withColumn("source_key", F.xxhash64("source", F.col("source").isNull())))
    targets = stored(source_targets(sizes).withColumn("blocks", F.ceil(F.col("source_size") / block_words)))
    uses = schedule(targets).groupBy("source_key", "block").agg(F.count("*").alias("uses"))
    parts = sizes.count() // ROWS_PER_PART + 1
    shuffled = F.xxhash64(*(F.col(f"`{c}`") for c in keep), "size")
    placed = running_total(sizes, "source_key", F.pmod(shuffled, F.lit(parts)),
                           [shuffled, *(F.col(f"`{c}`") for c in keep), F.col("size"), F.col("row_")], F.col("size"), "begin")
    # The first ``longer`` blocks of a source have one word more than the others.
    cuts = targets.where("blocks > 0").select("source_key", F.floor(F.col("source_size") / F.col("blocks")).alias("least"),
                          (F.col("source_size") % F.col("blocks")).alias("longer"))

    def block_of(word: Column) -> Column:
        return F.greatest(F.floor(word / (F.col("least") + 1)), F.floor((word - F.col("longer")) / F.col("least")))

    def first_word(block: Column) -> Column:
        return block * F.col("least") + F.least(block, F.col("longer"))

    pieces = placed.where("size > 0").join(cuts, "source_key").withColumn("end", F.col("begin") + F.col("size")).withColumn(
        "block", F.explode(F.sequence(block_of(F.col("begin")), block_of(F.col("end") - 1))))
    words = F.least("end", first_word(F.col("block") + 1)) - F.greatest("begin", first_word(F.col("block")))
    taken = pieces.join(uses, ["source_key", "block"]).groupBy("row_").agg(F.sum(words * F.col("uses")).alias("taken"))
    return sizes.join(taken, "row_", "left").join(targets.drop("source"), "source_key").select(
        *(F.col(f"`{c}`") for c in keep), "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
