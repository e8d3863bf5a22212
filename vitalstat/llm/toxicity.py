"""Toxicity scores from a learned lexicon, matched despite misspellings.

Terms are whole words and word stems that mark toxic texts far more often than
chance. They form a trie, and a Levenshtein automaton of one edit runs over it:
its states are sets of (trie node, edits so far) and are built when a word first
needs them, so a word costs a few look-ups however large the lexicon is. Each
hit then counts by its context window: inside quotation marks it is reported, not
said, and hardly counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vitalstat.llm.storage import stored

TRAINING_DOCUMENTS = 20_000
MOST_TERMS = 1_000
STEMS = range(4, 9)
LEAST_FUZZY = 5
MISSPELT_SHARE = 0.05
WINDOW = 8
QUOTED_WEIGHT = 0.1
TEXTS_AT_ONCE = 500
TERM = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”„«»]")


class FuzzyTrie:
    """Lexicon terms within one edit of a word. A term that ends in ``*`` is a stem:
    any letters may follow. Shorter terms than ``LEAST_FUZZY`` must match exactly."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[dict[int, bool]] = [{}]  # per node: term number -> is a stem
        self.fuzzy: list[bool] = [False]
        for number, term in enumerate(terms):
            letters, node = term.rstrip("*"), 0
            path = [0]
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append({})
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                path.append(node)
            self.ends[node][number] = term.endswith("*")
            for node in path if len(letters) >= LEAST_FUZZY else ():
                self.fuzzy[node] = True
        self.lengths = [len(t.rstrip("*")) for t in terms]
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a state. Letters missing from the word are skipped right away,
        and a stem that is complete stays in the state as (-1 - term, edits)."""
        places |= {(c, 1) for node, edits in places if node >= 0 and not edits
                   for c in self.children[node].values() if self.fuzzy[c]}
        for node, edits in list(places):
            if node >= 0:
                places |= {(-1 - t, edits) for t, stem in self.ends[node].items() if stem and self._allowed(t, edits)}
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.numbers[key]

    def _allowed(self, term: int, edits: int) -> bool:
        return not edits or self.lengths[term] >= LEAST_FUZZY

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if node < 0:
                after.add((node, edits))
                continue
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits and self.fuzzy[node]:
                after.add((node, 1))
                after.update((c, 1) for c in self.children[node].values() if self.fuzzy[c])
        self.moves[state][letter] = number = self._state(after)
        return number

    def match(self, word: str) -> dict[int, int]:
        """Matching term numbers, each with its least edits (0 or 1)."""
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter, -1) if letter in self.moves[state] else self._step(state, letter)
            if not self.states[state]:
                return {}
        found: dict[int, int] = {}
        for node, edits in self.states[state]:
            for term in [-1 - node] if node < 0 else [t for t in self.ends[node] if self._allowed(t, edits)]:
                found[term] = min(edits, found.get(term, 1))
        return found


@dataclass(frozen=True)
class Lexicon:
    """What ``learn_lexicon`` found: terms, each with its weight when exact and when
    misspelt; the log odds of a toxic text; and uses of terms per word in toxic and
    in other texts."""

    terms: list[str]
    weights: list[tuple[float, float]]
    prior: float
    toxic_rate: float
    other_rate: float


def _features(text: str) -> set[str]:
    words = set(TERM.findall(text.lower()))
    return words | {f"{w[:k]}*" for w in words for k in STEMS if len(w) >= k}


def _best(matches: dict[int, int], weights: list[tuple[float, float]] | None = None) -> tuple[int, int]:
    """The one (term, edits) that a word counts for: exact before misspelt."""
    return min(matches.items(), key=lambda m: (m[1], m[0] if weights is None else -weights[m[0]][m[1]]))


def _significant_terms(labelled: DataFrame, bad: int, good: int, most_terms: int) -> list[str]:
    """Words and stems whose share of toxic texts is beyond what chance produces among
    as many tested terms; none is a beginning of another."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, seen = batch.slice(first, TEXTS_AT_ONCE), (Counter(), Counter())
                for text, toxic in zip(*(c.to_pylist() for c in part.columns)):
                    seen[toxic].update(_features(text))
                terms = list(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()),
                    "other": pa.array([seen[0][t] for t in terms], pa.int64())})

    share, total = bad / (bad + good), F.col("toxic") + F.col("other")
    surprise = F.col("toxic") * F.log(F.col("toxic") / total / share) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / total / (1 - share))).otherwise(0)
    counts = labelled.mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic > 2").where(F.col("toxic") > 2 * share * total)
    counts = stored(counts.withColumn("surprise", surprise))
    rows = counts.where(F.col("surprise") > math.log(counts.count() + 1)).orderBy(
        F.desc("surprise"), F.desc(F.length("term")), "term").limit(most_terms).collect()
    kept: list[str] = []
    for term in (r["term"] for r in rows):
        letters = term.rstrip("*")
        if not any(letters.startswith(k.rstrip("*")) or k.startswith(letters) for k in kept):
            kept.append(term)
    return kept


def learn_lexicon(labelled: DataFrame, most_terms: int = MOST_TERMS) -> Lexicon:
    """Learn from ``labelled`` (text, toxic: 0 or 1), which must be of bounded size.

    A term weighs the log ratio of its uses per word in toxic and in other texts. A
    misspelling counts as ``MISSPELT_SHARE`` of a term's toxic uses at least, against
    how often other texts have words one edit away from it. Without texts of both
    kinds the lexicon is empty.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    size = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    prior = math.log((bad + 0.5) / (good + 0.5))
    terms = _significant_terms(labelled, bad, good, most_terms) if bad and good else []
    if not terms:
        return Lexicon([], [], prior, 0.0, 0.0)
    trie = FuzzyTrie(terms)

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = TERM.findall(text.lower())
                seen[toxic, -1, 0] += len(words)
                seen.update((toxic, *_best(m)) for w in words if (m := trie.match(w)))
            toxic, term, edits = zip(*seen)
            yield pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "term": pa.array(term, pa.int32()),
                                              "edits": pa.array(edits, pa.int32()), "n": pa.array(list(seen.values()), pa.int64())})

    n = {(r["toxic"], r["term"], r["edits"]): r["n"] for r in labelled.mapInArrow(
        uses, "toxic int, term int, edits int, n long").groupBy("toxic", "term", "edits").agg(F.sum("n").alias("n")).collect()}
    words = [n.get((k, -1, 0), 0) + 1 for k in (0, 1)]
    weights, rates = [], [0.0, 0.0]
    for term in range(len(terms)):
        exact, near = ([(n.get((k, term, e), 0) + 0.5) / words[k] for k in (0, 1)] for e in (0, 1))
        near[1] = max(near[1], MISSPELT_SHARE * exact[1])
        weights.append((max(0.0, math.log(exact[1] / exact[0])), max(0.0, math.log(near[1] / near[0]))))
        rates = [r + e for r, e in zip(rates, exact)]
    return Lexicon(terms, weights, prior, rates[1], rates[0])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the estimated probability that the whole text is toxic.

    Toxic texts use the lexicon's terms at rates that vary from text to text, others
    only by accident, so one doubtful hit in a long text says little and several say
    much. A null or empty text gets the probability of the prior. An input column
    ``score`` is replaced.
    """
    trie, weights = FuzzyTrie(lexicon.terms), lexicon.weights

    def quoted(text: str, word: re.Match) -> bool:
        before = text[max(0, word.start() - 40 * WINDOW):word.start()].rsplit(None, WINDOW)[-WINDOW:]
        after = text[word.end():word.end() + 40 * WINDOW].split(None, WINDOW)[:WINDOW]
        return bool(QUOTES.search(" ".join(before)) and QUOTES.search(" ".join(after)))

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        scores = []
        for one in texts:
            lower = (one.as_py() or "").lower()
            words = TERM.findall(lower)
            hits = {w: weight for w in set(words) if (m := trie.match(w)) and (weight := weights[(b := _best(m, weights))[0]][b[1]])}
            said = evidence = 0.0
            for word in TERM.finditer(lower) if hits else ():
                if word[0] in hits:
                    share = QUOTED_WEIGHT if quoted(lower, word) else 1.0
                    said += share
                    evidence += share * hits[word[0]]
            # Log ratio of a geometric number of uses (toxic) to a Poisson number (other).
            odds = (lexicon.prior + evidence + math.lgamma(said + 1) + len(words) * lexicon.other_rate
                    - (said + 1) * math.log1p(len(words) * lexicon.toxic_rate))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        return pa.array(scores, pa.float64())

    return docs.withColumn("score", scored(F.col(f"`{text}`")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    sample = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    labelled = stored(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic").dropDuplicates(["text"]))
    return score_toxicity(docs, learn_lexicon(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
