"""The continuous jobs against the batch jobs.

Each test lands a table in a folder in its arrival order, sorted by time so
that no row is late, and then one far-future row.  Streams only close windows
and fire timers when event time moves on, so that last row closes everything
the table opened; results that belong to it are left out of the comparison.
The stream is run with an ``availableNow`` trigger and its output compared
with the batch job on the same table.
"""

from __future__ import annotations

import os
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.plans import ads, leaderboards, logins, marketing, orders, streams, traffic
from clickflow.sources.text import parse_access_lines
from clickflow.sources.tables import ARRIVAL, read_table
from clickflow.streaming import io, jobs
from tests.tables import SCHEMAS

FAR = "2100-01-01 00:00:00"


def _land(spark, src_dir: str, name: str, root: str, last_row: dict, *, files: int = 1, order=None, folder_name=None) -> tuple[str, object]:
    """Copy a table into ``root/name`` as ``files`` time-ordered files, then the far-future row."""
    table = read_table(spark, src_dir, name, arrival=True)
    table = (order(table) if order else table.orderBy("ts", ARRIVAL)).drop(ARRIVAL)
    rows = table.toPandas()
    folder = os.path.join(root, folder_name or name)
    os.makedirs(folder)
    schema = SCHEMAS[name]
    parts = [pa.Table.from_pandas(rows.iloc[idx], schema=schema, preserve_index=False) for idx in np.array_split(np.arange(len(rows)), files)]
    far = pd.DataFrame([last_row if "ts" not in schema.names else {**last_row, "ts": pd.Timestamp(FAR)}])
    parts.append(pa.Table.from_pandas(far, schema=schema, preserve_index=False))
    # the file source takes new files in modification-time order; make that order the intended one
    start = time.time() - 3600
    for k, part in enumerate(parts):
        path = os.path.join(folder, f"part{k:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (start + 10 * k, start + 10 * k))
    return folder, table.schema


def _stream(spark, folder: str, schema) -> DataFrame:
    return io.file_stream(spark, folder, schema, max_files_per_trigger=1)


def _run(query) -> None:
    assert query.awaitTermination(600)
    assert query.exception() is None


def _same(got: DataFrame, want: DataFrame) -> None:
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_viewed_items_leaderboard(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "behavior_log", root, {"user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv"})
    _run(jobs.start_hot_items_viewed(_stream(spark, folder, schema), f"{root}/out", f"{root}/ck", available_now=True))
    got = spark.read.parquet(f"{root}/out").where(F.year("window_start") < 2100)
    _same(got, leaderboards.hot_items_viewed(spark, sf_small))


def test_province_counts_from_panes(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "ad_clicks", root, {"user_id": 1, "ad_id": 1, "province": "p", "city": "c"})
    _run(jobs.start_ad_clicks_by_province(_stream(spark, folder, schema), f"{root}/out", f"{root}/ck", available_now=True))
    got = spark.read.parquet(f"{root}/out").where(~F.col("window_end").startswith("2100"))
    _same(got, ads.ad_clicks_by_province(spark, sf_small))


def test_exact_and_bitmap_visitors(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "behavior_log", root, {"user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv"}, files=3)
    _run(jobs.start_unique_visitors(_stream(spark, folder, schema), f"{root}/uv", f"{root}/ck1", available_now=True))
    got = spark.read.parquet(f"{root}/uv").where(F.year("window_start") < 2100)
    _same(got, traffic.unique_visitors(spark, sf_small))
    _run(jobs.start_unique_visitors_bitmap(_stream(spark, folder, schema), f"{root}/bm", f"{root}/ck2", available_now=True))
    table = jobs.read_visitor_table(spark, f"{root}/bm").where(F.year("window_start") < 2100)
    _same(table, traffic.unique_visitors_bitmap(spark, sf_small))


def test_login_detectors(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "login_log", root, {"user_id": -1, "ip": "x", "event_type": "success"})
    cases = [
        (jobs.consecutive_login_fails_stream_frame, logins.consecutive_login_fails, ["user_id", "first_fail_ts", "last_fail_ts"]),
        (jobs.login_fail_bursts_stream_frame, logins.login_fail_bursts, None),
        (jobs.login_fail_burst_heads_stream_frame, logins.login_fail_burst_heads, None),
    ]
    for i, (frame, batch, cols) in enumerate(cases):
        out = f"{root}/alerts{i}"
        _run(jobs.start_login_alerts(frame(_stream(spark, folder, schema)), out, f"{root}/ck{i}", available_now=True))
        got = spark.read.parquet(out)
        want = batch(spark, sf_small)
        _same(got.select(*(cols or want.columns)), want.select(*(cols or want.columns)))


def test_order_jobs(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "order_log", root, {"order_id": -1, "event_type": "cancel", "tx_id": None})
    _run(jobs.start_order_timeouts(_stream(spark, folder, schema), f"{root}/paid", f"{root}/timeout", f"{root}/ck1", available_now=True))
    got = spark.read.parquet(f"{root}/paid").unionByName(spark.read.parquet(f"{root}/timeout"))
    _same(got, orders.order_timeout_pattern(spark, sf_small))
    _run(jobs.start_order_payment_status(_stream(spark, folder, schema), f"{root}/status", f"{root}/ck2", available_now=True))
    _same(jobs.read_status_table(spark, f"{root}/status"), orders.order_payment_status(spark, sf_small))


def test_daily_click_cap(spark, sf_small, root):
    folder, schema = _land(spark, sf_small, "ad_clicks", root, {"user_id": -1, "ad_id": -1, "province": "p", "city": "c"})
    paths = {k: f"{root}/{k}" for k in ("pass", "warning", "blacklist")}
    _run(jobs.start_ad_clicks_capped(_stream(spark, folder, schema), paths["pass"], paths["warning"], paths["blacklist"], f"{root}/ck", available_now=True))
    passed = spark.read.parquet(paths["pass"]).where(F.col("user_id") >= 0)
    _same(passed, ads.ad_click_cap(spark, sf_small))
    listed = spark.read.parquet(paths["blacklist"]).select("user_id", "ad_id", "day", F.col("ts").alias("blocked_ts"), "click_count")
    _same(listed, ads.ad_blacklist(spark, sf_small))


def test_transaction_jobs(spark, sf_small, root):
    o_folder, o_schema = _land(spark, sf_small, "order_log", root, {"order_id": -1, "event_type": "cancel", "tx_id": None})
    r_folder, r_schema = _land(spark, sf_small, "receipt_log", root, {"tx_id": "~end", "pay_channel": "x"})
    _run(jobs.start_match_transactions(_stream(spark, o_folder, o_schema), _stream(spark, r_folder, r_schema), f"{root}/pairs", f"{root}/ck1", available_now=True))
    _same(spark.read.parquet(f"{root}/pairs"), orders.match_transactions(spark, sf_small))
    outputs = {s: f"{root}/{s}" for s in ("matched", "unmatched_pay", "unmatched_receipt")}
    _run(jobs.start_reconcile_transactions(_stream(spark, o_folder, o_schema), _stream(spark, r_folder, r_schema), outputs, f"{root}/ck2", available_now=True))
    got = None
    for path in outputs.values():
        part = spark.read.parquet(path).drop(io.BATCH)
        got = part if got is None else got.unionByName(part)
    _same(got.where(F.col("tx_id") != "~end"), orders.reconcile_transactions(spark, sf_small))


def test_resume_from_checkpoint(spark, sf_small, root):
    """A job stopped after part of the input resumes without losing or repeating rows."""
    folder, schema = _land(spark, sf_small, "login_log", root, {"user_id": -1, "ip": "x", "event_type": "success"}, files=2)
    held = os.path.join(root, "held")
    os.makedirs(held)
    for name in ("part001.parquet", "part002.parquet"):
        os.rename(os.path.join(folder, name), os.path.join(held, name))
    out, ck = f"{root}/alerts", f"{root}/ck"
    _run(jobs.start_login_alerts(jobs.login_fail_bursts_stream_frame(_stream(spark, folder, schema)), out, ck, available_now=True))
    for name in ("part001.parquet", "part002.parquet"):
        os.rename(os.path.join(held, name), os.path.join(folder, name))
    _run(jobs.start_login_alerts(jobs.login_fail_bursts_stream_frame(_stream(spark, folder, schema)), out, ck, available_now=True))
    _same(spark.read.parquet(out), logins.login_fail_bursts(spark, sf_small))


def test_other_windowed_jobs(spark, sf_small, root):
    m_folder, m_schema = _land(spark, sf_small, "marketing_events", root, {"user_id": "u", "behavior": "CLICK", "channel": "c"})
    _run(jobs.start_marketing_by_channel(_stream(spark, m_folder, m_schema), f"{root}/mk", f"{root}/ck1", available_now=True))
    got = spark.read.parquet(f"{root}/mk").where(~F.col("window_end").startswith("2100"))
    _same(got, marketing.marketing_by_channel(spark, sf_small))
    b_folder, b_schema = _land(spark, sf_small, "behavior_log", root, {"user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv"})
    _run(jobs.start_page_views(_stream(spark, b_folder, b_schema), f"{root}/pv", f"{root}/ck2", available_now=True))
    _same(spark.read.parquet(f"{root}/pv").where(F.year("window_start") < 2100), traffic.page_views(spark, sf_small))


def test_url_leaderboard(spark, sf_small, root):
    def by_time(lines):
        return parse_access_lines(lines, keep=[ARRIVAL]).orderBy(F.col("ts").asc_nulls_first(), ARRIVAL).select("line", ARRIVAL)

    last = {"line": "10.0.0.1 - - 01/01/2100:00:00:00 +0000 GET /end"}
    folder, schema = _land(spark, sf_small, "access_log", root, last, order=by_time)
    _run(jobs.start_hot_urls(_stream(spark, folder, schema), f"{root}/urls", f"{root}/ck", available_now=True))
    got = spark.read.parquet(f"{root}/urls").where(F.year("window_start") < 2100)
    _same(got, leaderboards.hot_urls(spark, sf_small))


def test_live_running_visitors(spark, sf_small, root):
    last = {"user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv"}
    folder, schema = _land(spark, sf_small, "behavior_log", root, last, files=3, folder_name="behavior_log.parquet")
    _run(jobs.start_unique_visitors_running(_stream(spark, folder, schema), f"{root}/run", f"{root}/seen", f"{root}/ck", available_now=True))
    _same(spark.read.parquet(f"{root}/run"), streams.unique_visitors_running_stream(spark, root))


def test_leaderboard_to_jdbc(spark, sf_small, root):
    """The purchase-count style JDBC sink, on an in-memory Derby database inside this process."""
    url = f"jdbc:derby:memory:board{abs(hash(root)) % 10**8};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    folder, schema = _land(spark, sf_small, "behavior_log", root, {"user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv"})
    counts = jobs.hot_items_viewed_stream_frame(_stream(spark, folder, schema))
    rank = jobs._ranked("item_id", "view_count", 3)

    def rows(batch):
        return rank(batch).select("item_id", F.col("view_count").alias("buy_count"), F.col("window_end").alias("create_date"))

    _run(io.start(counts, io.jdbc_batches(url, "board", props, rows), f"{root}/ck", available_now=True))
    got = spark.read.jdbc(url, "board", properties=props)
    # a retried batch would repeat its batch id; each id is kept once
    once = got.dropDuplicates().drop(io.BATCH).where(F.year("create_date") < 2100)
    want = leaderboards.hot_items_viewed(spark, sf_small).select("item_id", F.col("view_count").alias("buy_count"), F.col("window_end").alias("create_date"))
    _same(once, want)
