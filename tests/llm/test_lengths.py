"""Power-of-two sequences: every token lies in exactly one, and none holds two documents."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

tokenizers = pytest.importorskip("tokenizers")

from vitalstat.llm import lengths, packing

FIELDS = "doc_id long, text string, offset string, length string, source string"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("longest", [1, 16, 2048])
def test_pieces_hold_every_token_once(spark, longest):
    texts = [None, "", " \n", "One word", "Même chose, où?", "the same " * 700, "a b c d e f g " * 12, "long text " * 5_000]
    rows = [(n, t, "x", None, "kept") for n, t in enumerate(texts)] + [(5, texts[5], "x", None, "kept"), (None, texts[3], None, None, None)]
    got = lengths.split_by_length(spark.createDataFrame(rows, FIELDS), tokenizer_file(), longest=longest).collect()
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    pieces = defaultdict(list)
    for r in got:
        assert r.length <= longest and r.length & (r.length - 1) == 0 and r.offset == 0
        pieces[r.doc_id].append(r)
    for number, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        copies = sum(r[0] == number for r in rows)
        own = sorted(pieces[number], key=lambda r: r.start)[::copies]
        assert len(pieces[number]) == copies * len(own)
        assert [r.start for r in own] == [0, *accumulate(r.length for r in own)][:-1]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        assert [r.length for r in own if r.length < longest] == sorted({r.length for r in own if r.length < longest}, reverse=True)
        assert {r.source for r in own} == {None if number is None else "kept"}
    by_number = sorted(got, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in by_number] == list(range(len(got)))
    assert [r.length for r in by_number] == sorted((r.length for r in got), reverse=True)


def test_no_documents_and_wrong_length(spark):
    nothing = spark.createDataFrame([], FIELDS)
    assert lengths.split_by_length(nothing, tokenizer_file()).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        lengths.split_by_length(nothing, tokenizer_file(), longest=1000)


def test_word_ids_are_kept_and_equal_the_tokenizers():
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    ids_of = packing.word_ids(definition)
    assert packing.word_ids(definition) is ids_of
    words = {w.encode() for w in ["Plain", "plain,", "Où?!", "don't", "it's.", "a<b", "<", "x'", "...", "ÿ)", "×", "3.5", "日本", "end^_`"]}
    ids_of.learn(words)
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    for word in words:
        assert np.frombuffer(ids_of[word], "<u4").tolist() == tokenizer.encode(word.decode(), add_special_tokens=False).ids


def test_idle_processes_keep_no_words(spark):
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([("some plain words",)] * 8, "text string")
    learned = F.udf(lambda _: len(packing.word_ids(definition)), "int")
    for cut in (packing.document_pieces, lengths.binary_pieces):
        assert cut(docs, tokenizer_file()).count() >= 8
        assert {r[0] for r in spark.range(8).select(learned("id")).collect()} == {0}
