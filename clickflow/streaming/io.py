"""Stream sources and retry-safe sinks of the continuous jobs.

Sources add the arrival order (``_file``, ``_row``) that breaks ties between
events with equal times.  Sinks are ``foreachBatch`` writers that are safe to
retry: Spark re-runs a failed micro-batch with the same batch id, and every
writer here derives its output location from that id, so a retried batch
overwrites exactly what its failed attempt wrote.  Progress (source offsets
and operator state) lives in the query's checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch"


def file_stream(spark: SparkSession, folder: str, schema: StructType, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with their arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def line_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files landing in ``folder``, one ``line`` per row, with their arrival order.

    Text files have no row index. The start of the part of the file that a line was read in stands for it, so the
    order of equal times inside a part is open.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder).withColumnRenamed("value", "line")
    return df.select("line", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_row"))


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def append_batches(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending each micro-batch as ``path/batch=<id>``.

    ``transform`` runs on the micro-batch as a batch DataFrame first, so batch
    operators such as ``row_number`` can finish what streaming cannot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def route_batches(paths: dict[str, str], column: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """Like ``append_batches``, with one output folder per value of ``column`` (side outputs)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for value, path in paths.items():
                part = batch.where(F.col(column) == F.lit(value))
                out = transform(part) if transform else part
                out.write.mode("overwrite").parquet(batch_folder(path, batch_id))
        finally:
            batch.unpersist()

    return write


def jdbc_batches(url: str, table: str, properties: dict[str, str], transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending each micro-batch to a JDBC table with its ``batch`` id.

    JDBC appends cannot replace what a failed attempt wrote, so every row
    carries its batch id: readers keep the rows of each id once (or the
    table has a unique key including it), which makes retries harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.withColumn(BATCH, F.lit(batch_id).cast("long")).write.jdbc(url, table, mode="append", properties=properties)

    return write


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch with this id has written to ``path``; no rows before the first batch."""
    return spark.read.schema(schema).parquet(batch_folder(path, batch_id)) if batch_id >= 0 else spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that every batch writes anew as a whole: the rows of the last batch that wrote any."""
    saved = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    newest = saved.agg(F.max(BATCH)).first()[0]
    return saved.where(F.col(BATCH) == F.lit(newest)).drop(BATCH)


def read_latest(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """A keyed table kept as per-batch updates: the newest row of every key."""
    updates = spark.read.parquet(path)
    value = [c for c in updates.columns if c not in key and c != BATCH]
    newest = updates.groupBy(*key).agg(F.max_by(F.struct(*value), F.col(BATCH)).alias("_row"))
    return newest.select(*key, *[F.col("_row." + c).alias(c) for c in value])


def start(
    df: DataFrame,
    writer: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a checkpoint folder."""
    stream = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        stream = stream.queryName(name)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()
