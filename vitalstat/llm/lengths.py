"""Training sequences of power-of-two lengths that never mix documents.

A document's tokens are cut into pieces by the binary digits of their number: as many
pieces of the longest length as fit, then at most one of every shorter power of two.
Each piece is a sequence of its own, without padding. Sequences are numbered by length,
so that every run of numbers within a length is a batch of equal shape.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vitalstat.llm.packing import DOCUMENT_END, TEXTS_AT_ONCE, WordIds, cut_batches
from vitalstat.llm.ranking import numbered
from vitalstat.llm.storage import stored

LONGEST = 2048

PIECE = StructType([StructField(name, LongType()) for name in ("start", "length", "ids_crc32", "doc_tokens")])
PLACE = ("sequence_id", "offset")


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``tokens``, from long to short; only ``longest`` repeats."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def binary_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``docs`` without its text, one row per piece: start, length, ids_crc32, doc_tokens.

    A document is its token ids and then ``DOCUMENT_END``; a null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([DOCUMENT_END], dtype="<u4").tobytes()

    def cut(texts: pa.Array, ids_of: WordIds) -> pa.Array:
        counts, rows = [0], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            words = [(text or "").encode().split() for text in texts.slice(first, TEXTS_AT_ONCE).to_pylist()]
            ids_of.learn(set().union(*words))
            for own in words:
                ids = b"".join(map(ids_of.__getitem__, own)) + end
                tokens, start = len(ids) // 4, 0
                for length in binary_lengths(tokens, longest):
                    rows.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), tokens))
                    start += length
                counts.append(len(rows))
        values = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(PIECE)
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(values, PIECE.names))

    @F.arrow_udf(ArrayType(PIECE))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_batches(batches, definition, cut)

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), *PIECE.names, *PLACE)]
    return docs.select(*others, F.explode(pieces(F.col(f"`{text}`"))).alias("cut_")).select(*others, "cut_.*")


def split_by_length(docs: DataFrame, tokenizer_file: str, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """Every document's pieces, each with a ``sequence_id`` of its own at ``offset`` 0.

    ``longest`` must be a power of two. Sequences are numbered from 0, from the longest
    length to the shortest. Returns the other columns of ``docs`` too; those named like
    a result are replaced. Repeated rows are cut one by one; no rows give no sequences.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} is not a power of two")
    pieces = stored(binary_pieces(docs, tokenizer_file, text, longest))
    # Within a length a hash of the row spreads pieces, also those of copies, over many ranges.
    order = [F.desc("length"), F.xxhash64(*(F.col(f"`{c}`") for c, kind in pieces.dtypes if "map<" not in kind)).asc()]
    return numbered(pieces, order, "sequence_id").withColumn("offset", F.lit(0).cast("long"))


def length_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens, each from one document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return split_by_length(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
