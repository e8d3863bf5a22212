"""Words of whole texts as numbers: each distinct word once, and where it occurs.

Works on one batch inside a Spark task, with Arrow's string kernels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_parts(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
    """The non-empty parts of all texts between runs of ``separators``, and each one's text.

    ``separators`` is the inside of a regular expression's character class. A null
    text has no parts.
    """
    lists = pc.split_pattern_regex(texts, pattern=f"[{separators}]+")
    parts, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(pc.binary_length(parts), 0)
    return parts.filter(filled), np.asarray(owner.filter(filled), dtype=np.int64)


def encode_words(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, the number of the word at every place, each place's text)."""
    words, owner = split_parts(texts, separators)
    encoded = words.dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices, dtype=np.int64), owner
