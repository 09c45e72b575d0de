"""Helpers for DataFrames: columns computed per Arrow batch, durable cuts of the lineage, checked broadcasts."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows up to which a side of a join is broadcast.
BROADCAST_ROWS = 50_000

#: Rows of a stored frame for which a task of its own is worth while, where they are short.
ROWS_PER_TASK = 50_000


def give_back() -> None:
    """Return freed memory to the system, where its C library can do that.

    Python workers outlive their tasks. What one keeps for itself is missing for the next job on its machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidily(compute: Callable, *given):
    """What `compute` makes of the arguments; the memory that it took meanwhile is given back."""
    result = compute(*given)
    give_back()
    return result


def map_batches(frame: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """What `compute` makes of the batches of each task; the memory that it took meanwhile is given back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        give_back()

    return frame.mapInArrow(run, schema)


def with_arrow_columns(
    frame: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: str, drop: tuple[str, ...] = ()
) -> DataFrame:
    """The frame with the columns that `compute` returns for each batch, and without those in `drop`.

    `compute` sees all columns of the frame. Columns that it had under the new names are replaced.
    """
    added = T.StructType.fromDDL(fields)
    gone = {*added.names, *drop}
    kept = [f for f in frame.schema.fields if f.name not in gone]
    names = [*(f.name for f in kept), *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name not in gone]
            yield pa.RecordBatch.from_arrays([*old, *compute(batch)], names=names)

    return map_batches(frame, run, T.StructType([*kept, *added.fields]))


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder for checkpoints, below the one that spark.checkpoint.dir names.

    Where none is named, a session on one machine gets a new temporary folder; on a cluster this is an error, since
    other machines could not read such a folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoint-"))
    return context.getCheckpointDir()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Frames that are made in this context give up the disk of their shuffles as soon as a job over them ends.

    Otherwise Spark keeps it until the driver happens to collect its garbage. Only for frames that are computed once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def durable(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and stored in the session's checkpoint folder."""
    checkpoint_folder(frame.sparkSession)
    with shuffles_released(frame.sparkSession):
        return frame.select("*").checkpoint()


def counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """The durable frame and the number of its rows, which should be short.

    Few rows lie in few partitions, so that what follows doesn't start a task for each partition of the shuffle before.
    """
    frame = durable(frame)
    with shuffles_released(frame.sparkSession):
        rows = frame.count()
    parts = 1 + rows // ROWS_PER_TASK
    return frame.coalesce(parts) if parts < shuffle_partitions(frame.sparkSession) else frame, rows


def small(frame: DataFrame, rows: int, most: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a counted side of a join for broadcast if it has at most `most` rows; a larger one is left to a shuffled join."""
    return F.broadcast(frame) if rows <= most else frame


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def without_rows(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents without those that `gone` names by doc_id and content (the xxhash64 of the text), with all columns."""
    gone = durable(gone.select(F.col("doc_id").alias("__id"), F.col("content").alias("__content")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__content"))
    return documents.join(small(gone, gone.count()), same, "left_anti")
