"""Vectorised words of whole texts: 64-bit word hashes and hashes of word sequences.

A word is a longest run of characters other than space and U+0009 to U+000D.
Those separators are single bytes in UTF-8, so a batch of texts is cut into
words on its raw bytes. Functions here run inside Spark tasks on one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_229)).integers(
    1, 1 << 63, size=256, dtype=np.uint64
)
_WORD_BASE = 0x9E37_79B9_7F4A_7C15
_SEQUENCE_BASE = 0xD6E8_FEB8_6659_FD93
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51_AFD7_ED55_8CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CE_B9FE_1A85_EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1), modulo 2**64."""
    factors = np.full(max(count, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)[:count]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a string array of about ``limit`` bytes each; a longer text
    is a chunk of its own. Null texts count as empty."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        part = texts.slice(first, last - first)
        yield first, last, pc.fill_null(part, "") if part.null_count else part
        done, first = int(ends[last - 1]), last


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    ``offsets`` has one entry more than there are texts: text ``i`` has the
    words ``offsets[i]:offsets[i + 1]``. ``fold_case`` lower-cases A-Z only.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    data, inside = data[starts[0]:], inside[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = _BYTE_VALUES[data] * powers(_WORD_BASE, int(place.max()) + 1)[place]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, starts)), offsets


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each ``length`` consecutive words; entry ``i`` starts at word ``i``.

    Sequences that cross from one text into the next are included; the caller
    knows the texts' offsets and leaves them out.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        total = np.zeros(count, np.uint64)
        for k, factor in enumerate(powers(_SEQUENCE_BASE, length)):
            total += words[k:k + count] * factor
        return mix(total)
    inverse = pow(_SEQUENCE_BASE, -1, 1 << 64) & _MASK
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_SEQUENCE_BASE, len(words)), dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * powers(inverse, count))
