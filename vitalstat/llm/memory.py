"""Memory of Python processes between Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")


def then_release(batches: Iterator[Batch]) -> Iterator[Batch]:
    """``batches``; after the last one, what Arrow has freed goes back to the system.

    Spark's Python processes wait for further tasks, and would hold that memory while
    the executor's other tasks need it.
    """
    try:
        yield from batches
    finally:
        pa.default_memory_pool().release_unused()
