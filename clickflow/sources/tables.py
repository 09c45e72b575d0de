"""Reading the event tables.

Several jobs break ties between events with equal timestamps by arrival
order, and the streaming jobs define lateness by it.  For a Parquet table the
arrival order is the order of its files by path and, inside a file, the row
position.  Both come from Spark's hidden ``_metadata`` column, so the order is
exact, costs no shuffle, and survives re-reads and retried tasks (unlike
``monotonically_increasing_id``, which depends on how the scan is split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Name of the arrival-order column: ``struct<file: string, row: bigint>``.
ARRIVAL = "arrival"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *, arrival: bool = False) -> DataFrame:
    """Read table ``name`` below ``data_dir``; optionally add the arrival order."""
    df = spark.read.parquet(table_path(data_dir, name))
    return with_arrival(df) if arrival else df


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival`` (file path, row position) to a DataFrame read from files."""
    return df.withColumn(
        ARRIVAL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )
