"""Writing results.

Reruns and retried batches must not add rows twice.  Tables keyed by a
column (window end, order id) are therefore written with *dynamic partition
overwrite*: only the partitions present in the new data are replaced, so a
rerun replaces a window's rows and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sinks.versions import publish


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; keep the rest."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_split(parsed: DataFrame, path: str, flag: str = "bad") -> None:
    """Write good and bad rows of a parse in one pass, partitioned by the flag."""
    write_table(parsed.withColumn("quality", F.when(F.col(flag), "bad").otherwise("good")).drop(flag), path, partition_by=["quality"])


def write_by_status(df: DataFrame, path: str, status: str = "status") -> None:
    """Route rows to one folder per status (the side outputs of a job)."""
    write_table(df, path, partition_by=[status])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], *, batch_size: int = 1000) -> None:
    """Append rows to a JDBC table in batches."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


def purchase_count_rows(ranked: DataFrame) -> DataFrame:
    """Leaderboard rows in the purchase-count table layout: item_id, buy_count, create_date."""
    return ranked.select("item_id", "buy_count", F.col("window_end").alias("create_date"))


def save_purchase_counts(ranked: DataFrame, path: str) -> DataFrame:
    """Replace the saved purchase leaderboards in one step; windows that a rerun no longer has vanish.

    Read them with ``read_published``.
    """
    return publish(purchase_count_rows(ranked), path)
