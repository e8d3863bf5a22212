"""Importance resampling against plain counts of every feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from vitalstat.llm import resampling

FIELDS = "doc_id long, text string, weight string, rank string"


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draw(rows, target):
    bags = [features(r[1]) for r in rows]
    source, wanted = Counter(b for _, f in bags for b in f), Counter(b for t in target for b in features(t)[1])
    of_source, of_target = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    result = []
    for (key, *_), (words, own) in zip(rows, bags):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * of_source / ((source[b] + 1) * of_target))) for b in own)
        share = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5
        result.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share / 4294967296))), None, words])
    drawn = sorted((r for r in result if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawn[:5 * len(drawn) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in result]


def made_up_rows():
    """Invented texts of 0 to 80 words, some in the target's words; nulls, odd characters, copies."""
    pick = random.Random(8)
    words = [f"w{n}" for n in range(200)] + ["Über", "naïve", "x\x85y", "a-b", "{c}", "\x00", "日本"]
    rows = []
    for n in range(900):
        own = words[:40] if n % 9 == 0 else words
        rows.append((n, " ".join(pick.choices(own, k=pick.choice([0, 1, 2, 3, 19, 20, 21, 80]))), "kept", None))
    return rows + [(1000, None, None, None), (1001, "", None, None), (1002, " .\n", None, None), (1003, "long text " * 100_000, None, None)] + [
        (2000 + n, rows[9][1], None, None) for n in range(300)]


def test_draw_matches_plain_counts(spark):
    rows, target = made_up_rows(), [" ".join(f"w{n}" for n in range(k, 40)) for k in range(20)] + [None, ""]
    got = resampling.resample(spark.createDataFrame(rows, FIELDS), spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_draw(rows, target))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (None, "a b", None, None)]])
def test_few_rows_and_no_target(spark, rows):
    got = resampling.resample(spark.createDataFrame(rows, FIELDS), spark.createDataFrame([], "text string")).collect()
    assert {(r.doc_id, r.n_features, r["rank"]) for r in got} == {(r[0], 3 if r[1] else 0, None) for r in rows}


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(7, "word " * 20, None, None)] * 40
    got = resampling.resample(spark.createDataFrame(rows, FIELDS), spark.createDataFrame([("word",)], "text string")).collect()
    assert len(got) == 40 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
