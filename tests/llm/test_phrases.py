"""Phrases of each language against counting every run of words by hand."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalstat.llm import phrases

FIELDS = "lang string, text string, n long, score string, phrase string"


def plain_phrases(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score) from complete counts."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(" ".join(own[i:i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    for lang, count in counts.items():
        found, longer = [], Counter()
        for phrase, a in count.items():
            own = phrase.split(" ")
            for k in range(2, len(own)):
                for i in range(len(own) - k + 1):
                    inner = " ".join(own[i:i + k])
                    longer[inner] = max(longer[inner], a if a >= least else 0)
        for phrase, a in count.items():
            own = phrase.split(" ")
            if len(own) > 1 and a >= least and 100 * longer[phrase] < 80 * a:
                parts = [(count[" ".join(own[:k])], count[" ".join(own[k:])]) for k in range(1, len(own))]
                score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
                found.append((-score, -a, phrase.encode(), *parts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


def made_up_rows():
    """Invented texts: fixed phrases among random words, odd spaces and breaks, nulls, copies."""
    pick = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Été", "\x85", "#"]
    rows = []
    for n in range(400):
        text = ""
        for _ in range(pick.randrange(40)):
            text += pick.choice(["New York City ", "new\tyork  ", "one two three four five ", pick.choice(words) + " ", pick.choice(words) + pick.choice(".,;:!?\n\r\x0b")])
        rows.append((pick.choice(["en", "de", None, ""]), text, n, None, "kept"))
    return rows + [("en", None, 0, None, None), ("en", "", 0, None, None), ("fr", " \t.", 0, None, None), ("de", "so lang " * 30_000, 1, None, None)] + rows[:20]


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 12), (1, 50)])
def test_phrases_match_complete_counts(spark, least, top):
    rows = made_up_rows()
    got = phrases.collocations(spark.createDataFrame(rows, FIELDS), least=least, top=top).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, least, top))


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], FIELDS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", None, 1, None, None)], FIELDS)).collect() == []


def test_full_bitmap_changes_no_result(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(phrases, "SURVIVOR_BITS", 64)
    got = phrases.collocations(spark.createDataFrame(rows, FIELDS)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, 30, 2000))


def test_summary_keeps_every_frequent_key_within_its_capacity():
    numbers = np.random.default_rng(3)
    frequent = np.repeat(np.arange(50, dtype=np.uint32), 30)
    stream = numbers.permutation(np.concatenate([frequent, numbers.integers(1000, 1 << 31, 40_000).astype(np.uint32)]))
    summary = phrases.Summary(len(stream), 30)
    for part in np.array_split(stream, 100):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert summary.subtracted > 0
    assert set(range(50)) <= set(summary.survivors().tolist())
