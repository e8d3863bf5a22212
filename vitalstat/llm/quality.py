"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured and held against fixed rules. A rule that many texts
break by chance says little about one text, but much about a host whose texts
break it again and again. So rule failures are counted per host, and each host's
failure rate is shrunk towards the corpus by a beta prior that is fitted to all
hosts. A host whose shrunk rate is high is an offender for that rule, and its
documents that break the rule are rejected. Documents that break no rule are
always kept. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.columns import unused_name
from vitalstat.llm.storage import stored

SEPARATORS = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(words: str) -> Column:
    """Words in 3-word windows that occur at least twice in the text: equal windows
    are neighbours once sorted, and overlapping ones count their words once."""
    return F.expr(f"""
        aggregate(
            sort_array(transform({words}_repeated, x -> x.at)), named_struct('words', 0L, 'upto', 0),
            (sum, at) -> named_struct('words', sum.words + at + 3 - greatest(at, sum.upto), 'upto', at + 3),
            sum -> sum.words)""")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the five ``METRICS`` of each whole text, all 0 for null and empty ones."""
    w = unused_name(docs, "words_")
    full = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    others = [c for c in docs.columns if c.lower() not in METRICS]
    return (
        docs.select(*(F.col(f"`{c}`") for c in others), full.alias(f"{w}text"))
        .withColumn(f"{w}trimmed", F.btrim(f"{w}text", F.lit(" \t\n\x0b\x0c\r")))
        .withColumn(w, F.when(F.col(f"{w}trimmed") == "", F.array().cast("array<string>")).otherwise(
            F.split(f"{w}trimmed", SEPARATORS)))
        .withColumn(f"{w}joined", F.array_join(w, ""))
        .withColumn(f"{w}lines", F.expr(f"filter(split({w}text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
        .withColumn(f"{w}windows", F.expr(f"""
            if(size({w}) < 3, array(), sort_array(transform(sequence(0, size({w}) - 3),
               i -> named_struct('hash', xxhash64({w}[i], {w}[i + 1], {w}[i + 2]), 'at', i))))"""))
        .withColumn(f"{w}_repeated", F.expr(f"""
            filter({w}windows, (x, i) -> coalesce(x.hash = get({w}windows, i - 1).hash, false)
                                      or coalesce(x.hash = get({w}windows, i + 1).hash, false))"""))
        .select(
            *(F.col(f"`{c}`") for c in others),
            F.size(w).cast("long").alias("n_words"),
            F.length(f"{w}joined").cast("long").alias("word_chars"),
            F.regexp_count(f"{w}joined", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(f"{w}lines") - F.size(F.array_distinct(f"{w}lines"))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        )
    )


# Signs of menus, tables, debris and encodings rather than prose.
HOST_RULES = {
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 10 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
OFFENDING_RATE = 0.01
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """Per host (null is one too): its number of documents, and per rule the shrunk
    failure rate and whether that makes it an offender.

    The prior is the beta distribution with the mean and variance of the hosts'
    rates; hosts that hardly differ pull each other harder. It is never weaker than
    ``WEAKEST_PRIOR`` documents or stronger than ``STRONGEST_PRIOR``.
    """
    hosts = measured.groupBy(F.col(f"`{host}`").alias("host")).agg(
        F.count("*").alias("n_docs"), *(F.sum(F.expr(rule).cast("long")).alias(f"{name}_failures") for name, rule in HOST_RULES.items()))
    corpus = hosts.agg(*(
        column for name in HOST_RULES for column in (
            (F.sum(f"{name}_failures") / F.sum("n_docs")).alias(f"{name}_mean"),
            F.var_pop(F.col(f"{name}_failures") / F.col("n_docs")).alias(f"{name}_variance"))))
    hosts = hosts.join(F.broadcast(corpus))  # a single row
    for name in HOST_RULES:
        mean, variance = F.col(f"{name}_mean"), F.col(f"{name}_variance")
        strength = F.greatest(F.lit(WEAKEST_PRIOR), F.least(F.lit(STRONGEST_PRIOR), F.when(
            variance > 0, mean * (1 - mean) / variance - 1).otherwise(STRONGEST_PRIOR)))
        rate = (F.col(f"{name}_failures") + mean * strength) / (F.col("n_docs") + strength)
        hosts = hosts.withColumn(f"{name}_rate", rate).withColumn(f"{name}_offender", rate > OFFENDING_RATE)
    return hosts.select("host", "n_docs", *(f"{n}_{x}" for n in HOST_RULES for x in ("rate", "offender")))


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with base_failed and kept.

    base_failed: under ``LEAST_WORDS`` words, or over ``MOST_REPEATED_PERCENT``
    percent of them in repeated windows. kept: neither that, nor a broken rule for
    which the document's host is an offender.
    """
    name, verdict = unused_name(measured, "host_"), unused_name(measured, "verdict_")
    verdicts = host_verdicts(measured, host).select(F.col("host").alias(name), F.struct("*").alias(verdict))
    broken = F.lit(False)
    for rule, fails in HOST_RULES.items():
        broken = broken | (F.expr(fails) & F.col(f"{verdict}.{rule}_offender"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    columns = [F.col(f"`{c}`") for c in measured.columns if c.lower() not in ("base_failed", "kept")]
    return measured.join(verdicts, F.col(f"`{host}`").eqNullSafe(F.col(name)), "left").select(
        *columns, failed.alias("base_failed"), (~failed & ~broken).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(stored(measure(docs.select("doc_id", "source", "text")).drop("text"))).drop("source")
