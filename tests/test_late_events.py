"""Continuous jobs over rows that come late, in several micro-batches. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.streaming import io, jobs

BIG = 9007199254740993
FAR = 10**9
ORDER = "order_id long, event_type string, tx_id string, ts timestamp"
RECEIPT = "tx_id string, pay_channel string, ts timestamp"
BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, ts timestamp"


@pytest.fixture
def feed(spark, tmp_path):
    """Lands rows whose last value is a time in seconds, one file and micro-batch for each list."""

    def land(name: str, schema: str, batches: list[list[tuple]]):
        folder = str(tmp_path / name)
        plain = schema.replace("timestamp", "long")
        for rows in batches:
            spark.createDataFrame(rows, plain).withColumn("ts", F.timestamp_seconds("ts")).coalesce(1).write.mode("append").parquet(folder)
        return io.file_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)

    return land


def _run(query) -> None:
    assert query.awaitTermination(300)
    assert query.exception() is None


def test_pay_after_a_day_leaves_the_timeout(spark, feed, tmp_path):
    late = 30 * 3600
    stream = feed("orders", ORDER, [[(BIG, "create", None, 60)], [(1, "create", None, late - 60)], [(BIG, "pay", "t", late)], [(2, "other", None, FAR)], [(2, "other", None, FAR + 1)]])
    _run(jobs.start_order_payment_status(stream, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
    got = {r.order_id: r.status for r in jobs.read_status_table(spark, f"{tmp_path}/out").collect()}
    assert got == {BIG: "timeout", 1: "timeout"}


def test_events_at_the_newest_time_are_not_late(spark, feed, tmp_path):
    stream = feed("orders", ORDER, [[(k, "create", None, 100)] for k in range(4)] + [[(9, "other", None, FAR)]])
    _run(jobs.start_order_timeouts(stream, f"{tmp_path}/paid", f"{tmp_path}/timeout", f"{tmp_path}/ck", available_now=True))
    assert {r.order_id for r in spark.read.parquet(f"{tmp_path}/timeout").collect()} == set(range(4))


def test_receipt_sent_again_after_a_day_is_ignored(spark, feed, tmp_path):
    late = 30 * 3600
    pays = feed("orders", ORDER, [[(BIG, "pay", "t", 10)], [(1, "other", None, late)], [(1, "other", None, late + 60)], [(1, "other", None, FAR)]])
    receipts = feed("receipts", RECEIPT, [[("t", "card", 12)], [("end", "card", late)], [("t", "card", late + 60)], [("end", "card", FAR)]])
    paths = {s: f"{tmp_path}/{s}" for s in ("matched", "unmatched_pay", "unmatched_receipt")}
    _run(jobs.start_reconcile_transactions(pays, receipts, paths, f"{tmp_path}/ck", available_now=True))
    rows = [(r.status, r.order_id) for path in paths.values() for r in spark.read.parquet(path).where("tx_id = 't'").collect()]
    assert rows == [("matched", BIG)]


def test_visitors_of_an_hour_over_many_batches(spark, feed, tmp_path):
    stream = feed("views", BEHAVIOR, [[(k, 1, 1, "pv", 7200 + 60 * k)] for k in range(5)])
    _run(jobs.start_unique_visitors_bitmap(stream, f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
    assert [r.visitors for r in jobs.read_visitor_table(spark, f"{tmp_path}/out").collect()] == [5]


def test_late_view_counts_in_windows_that_are_open(spark, feed, tmp_path):
    batches = [[(1, 7, 1, "pv", 7200 + 2400)], [(1, 8, 1, "pv", 7200 + 2460)], [(1, 9, 1, "pv", 7200 + 600)], [(1, 1, 1, "pv", FAR)]]
    _run(jobs.start_hot_items_viewed(feed("views", BEHAVIOR, batches), f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True))
    ends = [r.e for r in spark.read.parquet(f"{tmp_path}/out").where("item_id = 9").select(F.unix_seconds("window_end").alias("e")).collect()]
    assert sorted(ends) == list(range(7200 + 2700, 7200 + 600 + 3600 + 1, 300))


def test_messages_of_a_lagging_partition_are_kept(spark, feed, tmp_path):
    schema = "kafka_partition int, kafka_offset long, value string, ts timestamp"
    batches = [[(0, 1, "x", 9000)], [(0, 2, "x", 9001)], [(1, 1, "x", 60), (0, 1, "x", 9000)], [(1, 2, "x", 61)]]
    messages = feed("messages", schema, batches).withColumnRenamed("ts", "kafka_ts")
    _run(jobs.start_decode_actions(messages, f"{tmp_path}/good", f"{tmp_path}/bad", f"{tmp_path}/ck", available_now=True))
    got = spark.read.parquet(f"{tmp_path}/bad").select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (0, 2), (1, 1), (1, 2)]
