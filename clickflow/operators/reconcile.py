"""Pairing order payments with payment-provider receipts.

A pay is an order event of type exactly ``pay`` with a transaction id that is
neither null nor empty.  Ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.events import event_is
from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.sources.tables import ARRIVAL

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"


def pays_of(orders: DataFrame) -> DataFrame:
    return orders.where(event_is("event_type", "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))


def interval_match(pays: DataFrame, receipts: DataFrame, tolerance_s: float) -> DataFrame:
    """Every (pay, receipt) pair with equal tx_id and receipt time within ±tolerance (inclusive).

    An equi-join on ``tx_id`` with the time bound as a join condition; Spark
    shuffles both sides by ``tx_id`` and checks the bound inside the join.
    """
    tol = F.expr(f"INTERVAL {int(tolerance_s * MICROS_PER_SECOND)} MICROSECONDS")
    p = pays.select("order_id", "tx_id", F.col("ts").alias("pay_ts"))
    r = receipts.select(F.col("tx_id").alias("r_tx_id"), F.col("ts").alias("receipt_ts"), "pay_channel")
    cond = (
        (p["tx_id"] == r["r_tx_id"])
        & (r["receipt_ts"] >= p["pay_ts"] - tol)
        & (r["receipt_ts"] <= p["pay_ts"] + tol)
    )
    return p.join(r, cond, "inner").select("order_id", "tx_id", "pay_ts", "receipt_ts", "pay_channel")


def _first_per_tx(df: DataFrame, value: list[str]) -> DataFrame:
    rank = F.struct(F.col("ts"), F.col(ARRIVAL))
    row = F.struct(*[F.col(c) for c in value])
    return df.groupBy("tx_id").agg(F.min_by(row, rank).alias("_first"))


def reconcile(pays: DataFrame, receipts: DataFrame, tolerance_s: float | None) -> DataFrame:
    """First pay and first receipt per tx_id, matched within ``tolerance_s``.

    ``None`` matches whatever the gap.  A tx_id with both sides out of
    tolerance yields an ``unmatched_pay`` and an ``unmatched_receipt`` row.
    Both sides are reduced to one row per tx_id with partial aggregation
    before the full outer join.
    """
    first_pay = _first_per_tx(pays, ["order_id", "ts"]).select(
        "tx_id", F.col("_first.order_id").alias("order_id"), F.col("_first.ts").alias("pay_ts")
    )
    first_receipt = _first_per_tx(receipts, ["ts", "pay_channel"]).select(
        F.col("tx_id").alias("_r_tx"), F.col("_first.ts").alias("receipt_ts"), F.col("_first.pay_channel").alias("pay_channel")
    )
    joined = first_pay.join(first_receipt, first_pay["tx_id"] == first_receipt["_r_tx"], "full_outer")
    tx = F.coalesce(F.col("tx_id"), F.col("_r_tx"))
    both = F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull()
    if tolerance_s is None:
        close = both
    else:
        gap = F.abs(F.unix_micros("receipt_ts") - F.unix_micros("pay_ts"))
        close = both & (gap <= F.lit(int(tolerance_s * MICROS_PER_SECOND)))
    null_ts = F.lit(None).cast("timestamp")
    null_id = F.lit(None).cast("long")
    null_str = F.lit(None).cast("string")

    def row(status, order_id, pay_ts, receipt_ts, channel):
        return F.struct(
            tx.alias("tx_id"),
            F.lit(status).alias("status"),
            order_id.alias("order_id"),
            pay_ts.alias("pay_ts"),
            receipt_ts.alias("receipt_ts"),
            channel.alias("pay_channel"),
        )

    matched = row(MATCHED, F.col("order_id"), F.col("pay_ts"), F.col("receipt_ts"), F.col("pay_channel"))
    lone_pay = row(UNMATCHED_PAY, F.col("order_id"), F.col("pay_ts"), null_ts, null_str)
    lone_receipt = row(UNMATCHED_RECEIPT, null_id, null_ts, F.col("receipt_ts"), F.col("pay_channel"))
    rows = F.when(close, F.array(matched)).otherwise(
        F.filter(
            F.array(
                F.when(F.col("pay_ts").isNotNull(), lone_pay),
                F.when(F.col("receipt_ts").isNotNull(), lone_receipt),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return joined.select(F.inline(rows))
