"""Many small numbers per shuffled row.

A task sorts its NumPy columns by bucket and sends one row per bucket, so an
exchange moves the plain bytes of the numbers and no per-number row overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstat.llm.memory import then_release

Columns = dict[str, np.ndarray]


def pack(bucket: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """One row per distinct bucket: its number, and each column's values as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    out = {"bucket": pa.array(bucket[heads], pa.int32())}
    for name, values in columns.items():
        values = np.ascontiguousarray(values[order])
        width = values.itemsize * int(np.prod(values.shape[1:]))
        ends = np.append(heads, len(bucket)).astype(np.int64) * width
        out[name] = pa.Array.from_buffers(
            pa.large_binary(), len(heads), [None, pa.py_buffer(ends), pa.py_buffer(values)]
        ).cast(pa.binary())
    return pa.RecordBatch.from_pydict(out)


def unpack(table: pa.Table, name: str, dtype) -> np.ndarray:
    """All values of a packed column, in row order; rows may lack it."""
    return np.frombuffer(b"".join(table[name].drop_null().to_pylist()), dtype=dtype)


def exchange(
    df: DataFrame,
    send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: list[str],
    receive: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Send packed columns to their buckets and let each bucket's receiver see all of them."""
    fields = ", ".join(["bucket int", *(f"{c} binary" for c in columns)])
    return df.mapInArrow(lambda batches: then_release(send(batches)), fields).groupBy("bucket").applyInArrow(receive, schema)


def bucket_count(df: DataFrame) -> int:
    """Buckets for ``exchange``: four per shuffle partition, the session's knob for
    how finely data is divided."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
