"""Event-time watermarks defined by arrival order.

A stream job with a disorder allowance ``D`` treats a row ``r`` as late when
its time is earlier than ``M(r) - D``, where ``M(r)`` is the largest event
time among all rows that arrived before it.  A windowed count takes ``r`` into
a window only if the window ends after ``M(r) - D``.  These operators compute
``M(r)`` for a whole table, so that the final state of a stream over the
table can be computed and checked as a batch job.

``M(r)`` is a prefix maximum over arrival order.  It is computed in chunks of
consecutive rows: a running maximum inside each chunk, plus the maximum of
all earlier chunks from a table with one row per chunk.  No task sees more
than one chunk, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.sources.tables import ARRIVAL

#: Rows per chunk of the prefix maximum.
CHUNK_ROWS = 1 << 20
MAX_BEFORE = "_max_before_us"


def with_max_before(df: DataFrame, ts: str = "ts", *, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_max_before_us``: the largest ``ts`` (epoch µs) among earlier-arrived rows."""
    chunk = F.struct(F.col(ARRIVAL + ".file").alias("file"), F.floor(F.col(ARRIVAL + ".row") / F.lit(chunk_rows)).alias("n"))
    base = df.withColumn("_chunk", chunk).withColumn("_us", F.unix_micros(F.col(ts)))
    inner = Window.partitionBy("_chunk").orderBy(F.col(ARRIVAL)).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local_max", F.max("_us").over(inner))
    per_chunk = base.groupBy("_chunk").agg(F.max("_us").alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = local.join(carry, "_chunk", "left")
    return joined.withColumn(MAX_BEFORE, F.greatest(F.col("_local_max"), F.col("_carry"))).drop(
        "_chunk", "_us", "_local_max", "_carry"
    )


def drop_late(df: DataFrame, delay_s: float, ts: str = "ts") -> DataFrame:
    """Keep the rows whose time is not earlier than ``M(r) - delay``."""
    marked = with_max_before(df, ts)
    bound = F.col(MAX_BEFORE) - F.lit(int(delay_s * MICROS_PER_SECOND))
    return marked.where(F.col(MAX_BEFORE).isNull() | (F.unix_micros(F.col(ts)) >= bound)).drop(MAX_BEFORE)


def with_min_window_end(df: DataFrame, delay_s: float, ts: str = "ts", out: str = "_min_end_us") -> DataFrame:
    """Add ``out``: windows of a row must end after this time (epoch µs), or null for any."""
    marked = with_max_before(df, ts)
    return marked.withColumn(out, F.col(MAX_BEFORE) - F.lit(int(delay_s * MICROS_PER_SECOND))).drop(MAX_BEFORE)
