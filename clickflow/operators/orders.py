"""Order lifecycle rules: create-then-pay matching and payment status.

Creates are order events of type exactly ``create`` and pays exactly ``pay``;
other events (``cancel``) take no part.  Events are ordered by time, equal
times by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.events import event_is
from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.operators.sequence import BUCKET_S, fill_backward
from clickflow.sources.tables import ARRIVAL

PAID = "paid"
TIMEOUT = "timeout"
PAID_LATE = "paid_late"
PAID_WITHOUT_CREATE = "paid_without_create"


def first_pay_after_create(
    orders: DataFrame,
    limit_s: float,
    keys: Sequence[str] = ("order_id",),
    *,
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Each create with the first later pay of its key (all orders if no key).

    Returns the create's columns plus ``status`` (paid when the pay comes less
    than ``limit_s`` after the create, else timeout), ``pay_ts`` and
    ``pay_order_id`` (null on timeout).  With a key, one window over its few events is enough; the single
    sequence of all orders is scanned in time buckets.
    """
    relevant = orders.where(event_is("event_type", "create") | event_is("event_type", "pay"))
    pay = F.when(event_is("event_type", "pay"), F.struct(F.col("ts").alias("ts"), F.col("order_id").alias("order_id")))
    marked = relevant.withColumn("_pay", pay)
    if keys:
        later = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc(ARRIVAL)).rowsBetween(Window.unboundedPreceding, -1)
        scanned = marked.withColumn("_next_pay", F.last("_pay", ignorenulls=True).over(later))
    else:
        scanned = fill_backward(marked, [], ["ts", ARRIVAL], "_pay", "_next_pay", strictly_after=True, bucket_s=bucket_s)
    creates = scanned.where(event_is("event_type", "create"))
    gap = F.unix_micros("_next_pay.ts") - F.unix_micros("ts")
    paid = F.col("_next_pay").isNotNull() & (gap < F.lit(int(limit_s * MICROS_PER_SECOND)))
    return creates.select(
        "*",
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.when(paid, F.col("_next_pay.ts")).alias("pay_ts"),
        F.when(paid, F.col("_next_pay.order_id")).alias("pay_order_id"),
    ).drop("_pay", "_next_pay")


def first_create_and_pay(orders: DataFrame) -> DataFrame:
    """Per order: earliest create time ``create_ts`` and earliest pay time ``pay_ts``.

    Orders with neither a create nor a pay give no row.
    """
    relevant = orders.where(event_is("event_type", "create") | event_is("event_type", "pay"))
    return relevant.groupBy("order_id").agg(
        F.min(F.when(event_is("event_type", "create"), F.col("ts"))).alias("create_ts"),
        F.min(F.when(event_is("event_type", "pay"), F.col("ts"))).alias("pay_ts"),
    )


def payment_status(orders: DataFrame, timeout_s: float) -> DataFrame:
    """paid, paid_late, paid_without_create or timeout per order."""
    firsts = first_create_and_pay(orders)
    gap = F.unix_micros("pay_ts") - F.unix_micros("create_ts")
    limit = F.lit(int(timeout_s * MICROS_PER_SECOND))
    status = (
        F.when(F.col("pay_ts").isNull(), F.lit(TIMEOUT))
        .when(F.col("create_ts").isNull() | (F.col("create_ts") > F.col("pay_ts")), F.lit(PAID_WITHOUT_CREATE))
        .when(gap < limit, F.lit(PAID))
        .otherwise(F.lit(PAID_LATE))
    )
    return firsts.select("order_id", status.alias("status"), "create_ts", "pay_ts")


def deadline_verdict(orders: DataFrame, timeout_s: float) -> DataFrame:
    """paid or timeout at create + timeout; orders without a create, or paid before it, give no row."""
    firsts = first_create_and_pay(orders).where(
        F.col("create_ts").isNotNull() & (F.col("pay_ts").isNull() | (F.col("pay_ts") >= F.col("create_ts")))
    )
    gap = F.unix_micros("pay_ts") - F.unix_micros("create_ts")
    paid = F.col("pay_ts").isNotNull() & (gap <= F.lit(int(timeout_s * MICROS_PER_SECOND)))
    return firsts.select(
        "order_id", F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"), "create_ts", "pay_ts"
    )
