"""Exchange of many small values in packed rows: one row holds what a batch sends to a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.frames import shuffle_partitions, tidily


def bucket_bits(spark: SparkSession) -> int:
    """Buckets are 2 to this power, at least two for each shuffle partition, so that they grow with the cluster's setting."""
    return max(4, (2 * shuffle_partitions(spark) - 1).bit_length())


def packed(keys: np.ndarray, bits: int, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Rows for the buckets that the top bits of the 64-bit keys name: the buckets, and each column's values as bytes.

    The first column holds the next 32 bits of the keys; the others are given.
    """
    order = np.argsort(keys, kind="stable")
    bucket = (keys[order] >> np.uint64(64 - bits)).astype(np.int64)
    low = (keys[order] >> np.uint64(32 - bits)).astype(np.uint32)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    out = []
    for values in (low, *(column[order] for column in columns)):
        edges = np.append(first, len(values)).astype(np.int64) * values.itemsize
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))]
        out.append(pa.Array.from_buffers(pa.large_binary(), len(first), buffers).cast(pa.binary()))
    return bucket[first], out


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All values of a packed column, in the order of the rows."""
    return np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(x.as_buffer(), dtype=kind) for x in table[column].combine_chunks() if x.is_valid)])


def by_bucket(sent: DataFrame, reply: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `reply` makes of all rows sent to one bucket."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return tidily(reply, key[0].as_py(), table)

    return sent.groupBy("bucket").applyInArrow(run, schema)


def pieces(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about `limit` bytes or less, one row at least."""
    for batch in batches:
        step = max(1, int(batch.num_rows * limit / max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def concatenated(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Small batches joined and large ones cut to tables of about `limit` bytes, so that many values share a packed row."""
    held, size = [], 0
    for batch in pieces(batches, limit):
        if held and size + batch.nbytes > limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)
