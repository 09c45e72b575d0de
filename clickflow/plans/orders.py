"""Order timeouts, payment status and settlement, and payment reconciliation.

* ``order_timeout_pattern``: each create with the first later pay of its
  order; paid within 15 seconds, otherwise timed out.
* ``order_timeout_unkeyed``: the same over all orders at once, where any
  order's pay completes a create.
* ``order_payment_status``: paid, paid late, paid without create or timed
  out, with a 15-minute limit.
* ``order_deadline_verdict``: paid or timed out at create + 15 minutes.
* ``order_settlement``: paid orders with whether their transaction got a
  receipt.
* ``match_transactions``: pays and receipts of one transaction within 5 s.
* ``reconcile_transactions``: first pay and first receipt per transaction,
  matched within 5 s or reported unmatched on either side; the
  ``_unbounded`` form matches whatever the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import event_is
from clickflow.operators.orders import (
    PAID,
    PAID_LATE,
    PAID_WITHOUT_CREATE,
    deadline_verdict,
    first_pay_after_create,
    payment_status,
)
from clickflow.operators.reconcile import interval_match, pays_of, reconcile
from clickflow.session import use_utc
from clickflow.sources.tables import ARRIVAL, read_table

PATTERN_LIMIT_S = 15
PAYMENT_TIMEOUT_S = 900
MATCH_TOLERANCE_S = 5
#: Bucket of the single, unkeyed order sequence: small, because every event
#: of a bucket is scanned by one task.
UNKEYED_BUCKET_S = 60


def orders_of(spark: SparkSession, data_dir: str, *, arrival: bool = False) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "order_log", arrival=arrival)


def receipts_of(spark: SparkSession, data_dir: str, *, arrival: bool = False) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "receipt_log", arrival=arrival)


def order_timeout_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each create with its order's first later pay: paid under 15 s, else timeout."""
    matched = first_pay_after_create(orders_of(spark, data_dir, arrival=True), PATTERN_LIMIT_S)
    return matched.select("order_id", F.col("ts").alias("create_ts"), "status", "pay_ts")


def order_timeout_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each create with the first later pay of any order."""
    matched = first_pay_after_create(
        orders_of(spark, data_dir, arrival=True), PATTERN_LIMIT_S, keys=(), bucket_s=UNKEYED_BUCKET_S
    )
    return matched.select(
        F.col("order_id").alias("create_order_id"), F.col("ts").alias("create_ts"), "status", "pay_order_id", "pay_ts"
    )


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every order with a create or a pay, 15-minute limit."""
    return payment_status(orders_of(spark, data_dir), PAYMENT_TIMEOUT_S)


def order_deadline_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid or timed out at create + 15 minutes."""
    return deadline_verdict(orders_of(spark, data_dir), PAYMENT_TIMEOUT_S)


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid orders with their first pay's transaction and its earliest receipt."""
    orders = orders_of(spark, data_dir, arrival=True)
    status = payment_status(orders, PAYMENT_TIMEOUT_S).where(
        F.col("status").isin(PAID, PAID_LATE, PAID_WITHOUT_CREATE)
    )
    first_tx = (
        orders.where(event_is("event_type", "pay"))
        .groupBy("order_id")
        .agg(F.min_by(F.col("tx_id"), F.struct(F.col("ts"), F.col(ARRIVAL))).alias("tx_id"))
    )
    receipt_ts = receipts_of(spark, data_dir).groupBy("tx_id").agg(F.min("ts").alias("receipt_ts"))
    paid = status.join(first_tx, "order_id")
    joined = paid.join(
        receipt_ts.withColumnRenamed("tx_id", "_r_tx"),
        (F.col("tx_id") == F.col("_r_tx")) & (F.col("tx_id") != F.lit("")),
        "left",
    )
    return joined.select(
        "order_id", "status", "tx_id", "receipt_ts", F.col("receipt_ts").isNotNull().alias("settled")
    )


def match_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay and receipt of one transaction within 5 seconds either side."""
    return interval_match(pays_of(orders_of(spark, data_dir)), receipts_of(spark, data_dir), MATCH_TOLERANCE_S)


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """matched, unmatched_pay or unmatched_receipt, 5 seconds tolerance."""
    pays = pays_of(orders_of(spark, data_dir, arrival=True))
    return reconcile(pays, receipts_of(spark, data_dir, arrival=True), MATCH_TOLERANCE_S)


def reconcile_transactions_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """matched, unmatched_pay or unmatched_receipt by transaction id alone."""
    pays = pays_of(orders_of(spark, data_dir, arrival=True))
    return reconcile(pays, receipts_of(spark, data_dir, arrival=True), None)


# DuckDB statements computing the same results; the tests compare with them.
# Arrival order is the row position in the file.
_ORDERS = "(SELECT *, row_number() OVER () AS seq FROM order_log)"
_RECEIPTS = "(SELECT *, row_number() OVER () AS seq FROM receipt_log)"

ORDER_TIMEOUT_PATTERN_SQL = f"""
WITH e AS (SELECT * FROM {_ORDERS} WHERE event_type IN ('create', 'pay')),
c AS (
  SELECT c.order_id, c.ts AS create_ts,
         (SELECT p.ts FROM e p WHERE p.order_id = c.order_id AND p.event_type = 'pay'
            AND (p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq)) ORDER BY p.ts, p.seq LIMIT 1) AS nts
  FROM e c WHERE c.event_type = 'create')
SELECT order_id, create_ts,
       CASE WHEN nts IS NOT NULL AND epoch_us(nts) - epoch_us(create_ts) < 15000000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nts IS NOT NULL AND epoch_us(nts) - epoch_us(create_ts) < 15000000 THEN nts END AS pay_ts
FROM c
"""

ORDER_TIMEOUT_UNKEYED_SQL = f"""
WITH e AS (SELECT * FROM {_ORDERS} WHERE event_type IN ('create', 'pay')),
p AS (SELECT order_id, ts, seq FROM e WHERE event_type = 'pay'),
c AS (
  SELECT c.order_id, c.ts AS create_ts,
         (SELECT struct_pack(oid := p.order_id, t := p.ts) FROM p
            WHERE p.ts > c.ts OR (p.ts = c.ts AND p.seq > c.seq) ORDER BY p.ts, p.seq LIMIT 1) AS nxt
  FROM e c WHERE c.event_type = 'create')
SELECT order_id AS create_order_id, create_ts,
       CASE WHEN nxt IS NOT NULL AND epoch_us(nxt.t) - epoch_us(create_ts) < 15000000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nxt IS NOT NULL AND epoch_us(nxt.t) - epoch_us(create_ts) < 15000000 THEN nxt.oid END AS pay_order_id,
       CASE WHEN nxt IS NOT NULL AND epoch_us(nxt.t) - epoch_us(create_ts) < 15000000 THEN nxt.t END AS pay_ts
FROM c
"""

_FIRSTS = """
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
  FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id
"""

ORDER_PAYMENT_STATUS_SQL = f"""
SELECT order_id,
  CASE WHEN pay_ts IS NULL THEN 'timeout'
       WHEN create_ts IS NULL OR create_ts > pay_ts THEN 'paid_without_create'
       WHEN epoch_us(pay_ts) - epoch_us(create_ts) < 900000000 THEN 'paid'
       ELSE 'paid_late' END AS status, create_ts, pay_ts
FROM ({_FIRSTS})
"""

ORDER_DEADLINE_VERDICT_SQL = f"""
SELECT order_id,
  CASE WHEN pay_ts IS NOT NULL AND epoch_us(pay_ts) - epoch_us(create_ts) <= 900000000 THEN 'paid' ELSE 'timeout' END AS status,
  create_ts, pay_ts
FROM ({_FIRSTS}) WHERE create_ts IS NOT NULL AND (pay_ts IS NULL OR pay_ts >= create_ts)
"""

ORDER_SETTLEMENT_SQL = f"""
WITH s AS ({ORDER_PAYMENT_STATUS_SQL}),
t AS (SELECT order_id, arg_min_null(tx_id, (ts, seq)) AS tx_id FROM {_ORDERS} WHERE event_type = 'pay' GROUP BY order_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts FROM receipt_log GROUP BY tx_id)
SELECT s.order_id, s.status, t.tx_id, r.receipt_ts, r.receipt_ts IS NOT NULL AS settled
FROM s JOIN t ON s.order_id = t.order_id LEFT JOIN r ON r.tx_id = t.tx_id AND t.tx_id <> ''
WHERE s.status IN ('paid', 'paid_late', 'paid_without_create')
"""

MATCH_TRANSACTIONS_SQL = """
SELECT p.order_id, p.tx_id, p.ts AS pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM order_log p JOIN receipt_log r ON p.tx_id = r.tx_id
 AND epoch_us(r.ts) BETWEEN epoch_us(p.ts) - 5000000 AND epoch_us(p.ts) + 5000000
WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL AND p.tx_id <> ''
"""

_RECONCILE = f"""
WITH p AS (SELECT tx_id, arg_min_null(order_id, (ts, seq)) AS order_id, min(ts) AS pay_ts FROM {_ORDERS}
           WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(ts) AS receipt_ts, arg_min_null(pay_channel, (ts, seq)) AS pay_channel FROM {_RECEIPTS} GROUP BY tx_id),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pay_ts, receipt_ts, pay_channel,
             pay_ts IS NOT NULL AND receipt_ts IS NOT NULL AND {{close}} AS ok
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_ts, receipt_ts, pay_channel FROM j WHERE ok
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, pay_ts, NULL, NULL FROM j WHERE NOT ok AND pay_ts IS NOT NULL
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, receipt_ts, pay_channel FROM j WHERE NOT ok AND receipt_ts IS NOT NULL
"""

RECONCILE_TRANSACTIONS_SQL = _RECONCILE.format(close="abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) <= 5000000")
RECONCILE_TRANSACTIONS_UNBOUNDED_SQL = _RECONCILE.format(close="true")
