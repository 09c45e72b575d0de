"""Ordered scans over each key's events that stay parallel for hot keys.

Pattern jobs look at a key's events in order: the previous or next event, the
last marker so far, the next pay.  ``Window.partitionBy(key)`` would send all
events of a key to one task, and one user (an attacked account, a crawler)
can hold a large share of a table.  These helpers instead partition by key
*and* a time bucket, scan inside each bucket, and patch the first or last rows
of a bucket from a summary with one row per ``(key, bucket)``.  The summary is
scanned per key over its buckets only, so its size depends on the time span,
not on the number of events.  The results equal an unbucketed scan exactly.

``order`` lists the sort columns; the time column is the first and decides the
bucket.  Keys may be empty, for one sequence over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.operators.joins import join_on

#: Default bucket of the stitched scans.
BUCKET_S = 3600


def _bucket(ts: str, bucket_s: int) -> Column:
    us = F.unix_micros(F.col(ts))
    return us - F.pmod(us, F.lit(bucket_s * MICROS_PER_SECOND))


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc() for c in order]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    *,
    previous: bool = True,
    following: bool = False,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>``: the neighbouring event's columns.

    Null where the key has no previous (next) event.
    """
    keys = list(keys)
    b = "_bucket"
    w = Window.partitionBy(*keys, b).orderBy(*_order_cols(order))
    out = df.withColumn(b, _bucket(order[0], bucket_s))
    if previous:
        out = out.withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
        for c in cols:
            out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    if following:
        out = out.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        for c in cols:
            out = out.withColumn(f"_lead_{c}", F.lead(c).over(w))
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    summary = df.withColumn(b, _bucket(order[0], bucket_s)).groupBy(*keys, b).agg(
        F.max_by(row, rank).alias("_last_row"), F.min_by(row, rank).alias("_first_row")
    )
    ws = Window.partitionBy(*keys).orderBy(b)
    summary = summary.select(
        *keys,
        b,
        F.lag("_last_row").over(ws).alias("_carry_prev"),
        F.lead("_first_row").over(ws).alias("_carry_next"),
    )
    out = join_on(out, summary, [*keys, b])
    for c in cols:
        if previous:
            out = out.withColumn(
                f"prev_{c}", F.when(F.col("_is_first"), F.col("_carry_prev")[c]).otherwise(F.col(f"_lag_{c}"))
            )
        if following:
            out = out.withColumn(
                f"next_{c}", F.when(F.col("_is_last"), F.col("_carry_next")[c]).otherwise(F.col(f"_lead_{c}"))
            )
    drop = [b, "_carry_prev", "_carry_next", "_is_first", "_is_last"]
    drop += [f"_lag_{c}" for c in cols] + [f"_lead_{c}" for c in cols]
    return out.drop(*drop)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each event of its key."""
    keys = list(keys)
    b = "_bucket"
    w = Window.partitionBy(*keys, b).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = df.withColumn(b, _bucket(order[0], bucket_s))
    local = base.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    rank = F.struct(*[F.col(c) for c in order])
    # one row per (key, bucket): the bucket's last value, then the last value
    # of any earlier bucket as the carry into this one
    per_bucket = base.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), rank)).alias("_bucket_last")
    )
    ws = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, b, F.last("_bucket_last", ignorenulls=True).over(ws).alias("_carry"))
    joined = join_on(local, per_bucket, [*keys, b])
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_local", "_carry", b)


def fill_backward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    strictly_after: bool = True,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """``out`` = the first non-null ``value`` after (or at) each event of its key."""
    keys = list(keys)
    b = "_bucket"
    start = 1 if strictly_after else 0
    w = Window.partitionBy(*keys, b).orderBy(*_order_cols(order)).rowsBetween(start, Window.unboundedFollowing)
    base = df.withColumn(b, _bucket(order[0], bucket_s))
    local = base.withColumn("_local", F.first(value, ignorenulls=True).over(w))
    rank = F.struct(*[F.col(c) for c in order])
    per_bucket = base.groupBy(*keys, b).agg(
        F.min_by(F.col(value), F.when(F.col(value).isNotNull(), rank)).alias("_bucket_first")
    )
    ws = Window.partitionBy(*keys).orderBy(b).rowsBetween(1, Window.unboundedFollowing)
    per_bucket = per_bucket.select(*keys, b, F.first("_bucket_first", ignorenulls=True).over(ws).alias("_carry"))
    joined = join_on(local, per_bucket, [*keys, b])
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_local", "_carry", b)
