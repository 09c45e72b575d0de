"""The result tables that other systems read, saved together and reported per day.

Purchase leaderboards, hourly visitor counts, login warnings and the ad blacklist are a table each; orders and
transactions have one table for each status.  Messages that don't decode are kept with their raw value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.orders import PAID, PAID_LATE, PAID_WITHOUT_CREATE, TIMEOUT
from clickflow.operators.reconcile import MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT
from clickflow.plans import ads, feeds, logins, orders, traffic
from clickflow.sinks.tables import purchase_count_rows
from clickflow.sinks.versions import publish
from clickflow.sources.messages import decode_actions, quarantined
from clickflow.sources.tables import read_table

#: Table of the messages that don't decode. It has no day and is not part of the report.
UNDECODABLE = "undecodable_messages"


def publish_result_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save all result tables below ``folder`` (by default in the session's warehouse) and count their rows per UTC day.

    Each table is replaced as a whole, so a run can be repeated at any time, also over less input.  The figures come
    from the saved tables.  ``total`` sums the table's own count, and is null for orders and transactions.
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/result_tables"
    bought = feeds.hot_items_bought(spark, data_dir)
    tables = {
        "purchase_counts": (purchase_count_rows(bought), "create_date", "buy_count"),
        "visitor_counts": (traffic.unique_visitors_bitmap(spark, data_dir), "window_end", "visitors"),
        "login_warnings": (logins.login_fail_bursts(spark, data_dir), "first_fail_ts", "fail_count"),
        "ad_blacklist": (ads.ad_blacklist(spark, data_dir), "day", "click_count"),
    }
    publish(quarantined(decode_actions(read_table(spark, data_dir, "action_messages"))), f"{folder}/{UNDECODABLE}")
    reports = [_daily(name, publish(rows, f"{folder}/{name}"), F.col(day), F.sum(total)) for name, (rows, day, total) in tables.items()]
    by_status = (
        (orders.order_payment_status(spark, data_dir), F.coalesce("create_ts", "pay_ts"), (PAID, PAID_LATE, PAID_WITHOUT_CREATE, TIMEOUT)),
        (orders.reconcile_transactions(spark, data_dir), F.coalesce("pay_ts", "receipt_ts"), (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)),
    )
    for rows, day, statuses in by_status:
        rows.persist()
        try:
            for status in statuses:
                reports.append(_daily(status, publish(rows.where(F.col("status") == status), f"{folder}/{status}"), day, F.lit(None)))
        finally:
            rows.unpersist()
    return reduce(DataFrame.unionByName, reports)


def _daily(name: str, saved: DataFrame, day, total) -> DataFrame:
    counts = saved.groupBy(F.to_date(day).alias("day")).agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("total"))
    return counts.select(F.lit(name).alias("table_name"), "day", "row_count", "total")
