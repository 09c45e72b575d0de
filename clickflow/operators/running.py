"""Running totals that do not put a whole partition in one task.

A running sum over ``partitionBy(p).orderBy(o)`` sends every row of a ``p``
to one task; an hour with a third of all traffic would then run as one task.
``running_total`` splits each partition into consecutive buckets of the
order (minutes of a timestamp, chunks of the arrival order): a running sum
inside each bucket, plus the total of all earlier buckets, taken from a
table with one row per bucket and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.joins import join_on


def running_total(
    df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the partition up to this one in ``order``.

    ``bucket`` must not decrease along ``order`` inside a partition.  Rows
    equal in ``order`` are summed in turn (a ROWS frame), so callers give
    ``order`` a unique tie-breaker or reduce to one row per order value first.
    """
    keyed = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local", F.sum(value).over(inner))
    totals = keyed.groupBy(*partition, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*partition, "_bucket", F.sum("_bucket_total").over(earlier).alias("_carry"))
    joined = join_on(local, carry, [*partition, "_bucket"])
    return joined.withColumn(out, (F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long")).drop(
        "_bucket", "_local", "_carry"
    )
