"""Top-N per window and the text leaderboard report."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Counts that a task compares at once, unless the best of its windows are more.
ROWS_AT_ONCE = 1 << 18


def top_n_per_window(df: DataFrame, key: str, count: str, n: int, window_col: str = "window_start") -> DataFrame:
    """Keep ranks 1..n of each window; higher count first, ties to the smaller key.

    ``row_number`` with a ``<= n`` filter lets Spark plan a ``WindowGroupLimit``
    that keeps only the top rows of every window on the map side, so the
    shuffle for ranking carries at most ``n`` rows per window and task.
    """
    order = Window.partitionBy(window_col).orderBy(F.col(count).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _best(table: pa.Table, key: str, count: str, n: int) -> pa.Table:
    """The first ``n`` rows of each window, in the order of ``top_n_per_window``."""
    order = [("window_start", "ascending"), (count, "descending"), (key, "ascending")]
    table = table.take(pc.sort_indices(table, sort_keys=order, null_placement="at_start"))
    starts, at = table["window_start"].cast(pa.int64()).to_numpy(), np.arange(table.num_rows)
    first = np.where(np.diff(starts, prepend=starts[:1] - 1) != 0, at, 0)
    return table.filter(pa.array(at - np.maximum.accumulate(first) < n))


def best_of_tasks(df: DataFrame, key: str, count: str, n: int) -> DataFrame:
    """The rows that are among the ``n`` best of their window in their own task.

    A task reads its counts once and remembers only the best rows of each
    window, so its memory depends on the number of windows, not of counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, ROWS_AT_ONCE
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= limit:
                held = _best(pa.Table.from_batches(held), key, count, n).combine_chunks().to_batches()
                rows = sum(b.num_rows for b in held)
                limit = max(ROWS_AT_ONCE, 2 * rows)
        if rows:
            yield from _best(pa.Table.from_batches(held), key, count, n).to_batches()

    return df.mapInArrow(run, df.schema)


def top_n_per_sliding_window(df: DataFrame, key: str, count: str, n: int) -> DataFrame:
    """``top_n_per_window`` for the counts of sliding windows, which are too many for a task to sort."""
    return top_n_per_window(best_of_tasks(df, key, count, n), key, count, n)


def leaderboard_report(ranked: DataFrame, key: str, count: str, key_label: str, count_label: str) -> DataFrame:
    """One text block per window: a header line, then one line per rank.

    ``window_end=YYYY-MM-DD HH:MM:SS`` followed by ``rank=R <key_label>=K
    <count_label>=C`` lines in rank order, joined by newlines.  Each window
    holds at most ``n`` ranked rows, so collecting them per window is bounded.
    """
    lines = ranked.groupBy("window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), F.col(key).alias("k"), F.col(count).alias("c")))).alias("_rows")
    )
    header = F.concat(F.lit("window_end="), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    body = F.transform(
        "_rows",
        lambda row: F.format_string(f"rank=%d {key_label}=%s {count_label}=%d", row["r"], row["k"].cast("string"), row["c"]),
    )
    return lines.select(
        "window_start",
        "window_end",
        F.array_join(F.concat(F.array(header), body), "\n").alias("report"),
    )
