"""The continuous jobs: streaming DataFrames and the queries that run them.

Each ``*_stream_frame`` function turns streaming inputs into the streaming
DataFrame of one job; each ``start_*`` function runs it with a checkpoint
and a retry-safe sink from ``clickflow.streaming.io``.

* Windowed counts are Spark aggregations with a watermark.  Sliding windows
  are built from panes: a first aggregation counts per key and pane (one
  slide long), a second one rolls closed panes up into the windows that
  contain them via ``window(window_time(pane), size, slide)``.  A row then
  enters one pane instead of ``size / slide`` windows, which matters for the
  720 windows of a one-hour window sliding by 5 seconds.
* Leaderboards rank each micro-batch of closed windows with the batch
  ``top_n_per_window``: in append mode all keys of a window close together.
* Distinct visitors chain two aggregations: per (window, visitor), then per
  window.  The bitmap table drops repeated (hour, offset) pairs with state
  and keeps a running count per window as per-batch updates.
* Detectors run the per-key state machines of ``clickflow.streaming.machines``
  in event-time order; the transaction join is a stream-stream interval join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from clickflow.functions.events import event_is, is_login_fail, is_not_uninstall, is_purchase, is_view
from clickflow.functions.hashing import bitmap_offset
from clickflow.functions.timefmt import MICROS_PER_SECOND, bound_text, utc_day
from clickflow.operators.ranking import top_n_per_window
from clickflow.operators.positions import RANGES, merged_ranges, ranges_of, unread
from clickflow.operators.reconcile import pays_of
from clickflow.operators.arrival import CHUNK_ROWS
from clickflow.operators.running import running_total
from clickflow.operators.totals import ITEM_TOTALS, added_totals, item_totals
from clickflow.operators.visits import VISIT_PAUSE_S, merged_spans, request_spans, visits
from clickflow.operators.windows import with_tumbling_window
from clickflow.session import in_utc
from clickflow.sources.messages import POSITION, decode_values, good_actions, quarantined
from clickflow.sources.tables import ARRIVAL
from clickflow.sources.text import bad_rows, good_rows, parse_access_lines
from clickflow.streaming import io
from clickflow.streaming.machines import AdjacentFails, AnchoredBursts, CreateThenPay, DailyCap, FirstPayAndReceipt, PaymentStatus
from clickflow.streaming.ordered import run_in_order

HOUR_S = 3600
#: Events of an order later than this after its first one don't change its status.
ORDER_AGE_S = 24 * 3600


def _interval(seconds: float) -> str:
    return f"{int(round(seconds * MICROS_PER_SECOND))} microseconds"


def _us_to_ts(*names: str) -> list:
    return [F.timestamp_micros(F.col(n)).alias(n.removesuffix("_us") + "_ts") for n in names]


# Windowed counts -----------------------------------------------------------


def sliding_counts_stream(
    events: DataFrame, ts: str, size_s: int, slide_s: int, keys: Sequence[str], out: str, delay_s: float, *, by_pane: bool = False
) -> DataFrame:
    """Counts per key and window ``[start, start + size)`` starting every ``slide_s``.

    Emits each window once, after the watermark passes its end. Until then a late row counts in it. With ``by_pane``,
    rows are counted once per slide and the counts then spread over the windows. That suits windows with hundreds of
    slides, but a late row whose slide has closed is lost there, also from windows that are still open.
    """
    marked, sliding = events.withWatermark(ts, _interval(delay_s)), (f"{size_s} seconds", f"{slide_s} seconds")
    if by_pane:
        panes = marked.groupBy(F.window(ts, f"{slide_s} seconds").alias("pane"), *keys).agg(F.count(F.lit(1)).alias("_n"))
        windows = panes.groupBy(F.window(F.window_time("pane"), *sliding).alias("window"), *keys).agg(F.sum("_n").alias("_n"))
    else:
        windows = marked.groupBy(F.window(ts, *sliding).alias("window"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    return windows.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, F.col("_n").alias(out)
    )


def _ranked(key: str, count: str, n: int):
    def rank(batch: DataFrame) -> DataFrame:
        return top_n_per_window(batch, key, count, n).select(
            "window_start", "window_end", F.col("rank").cast("int").alias("rank"), key, count
        )

    return rank


def hot_items_viewed_stream_frame(behavior: DataFrame, delay_s: float = 0) -> DataFrame:
    views = behavior.where(is_view("behavior")).select("item_id", "ts")
    return sliding_counts_stream(views, "ts", HOUR_S, 300, ["item_id"], "view_count", delay_s)


@in_utc
def start_hot_items_viewed(behavior: DataFrame, out: str, checkpoint: str, *, n: int = 3, delay_s: float = 0, **trigger) -> StreamingQuery:
    """Append each closed window's top ``n`` viewed items to ``out``."""
    counts = hot_items_viewed_stream_frame(behavior, delay_s)
    return io.start(counts, io.append_batches(out, _ranked("item_id", "view_count", n)), checkpoint, **trigger)


def _decoded_once(checkpoint: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that hands ``write`` each message decoded, at its first delivery only.

    The positions read so far are ranges in the ``positions`` folder of the checkpoint, so what a batch reads and
    writes of them doesn't grow with the number of messages.  Neither a copy that comes days later nor a partition
    that lags behind the others is mistaken.  A retried batch starts from the ranges of the batch before it.
    """
    folder = f"{checkpoint}/positions"

    def run(batch: DataFrame, batch_id: int) -> None:
        read = io.read_batch(batch.sparkSession, folder, batch_id - 1, RANGES)
        decoded = decode_values(unread(batch.dropDuplicates(POSITION), read), keep=["kafka_ts"]).persist()
        try:
            write(decoded, batch_id)
            merged_ranges(read.unionByName(ranges_of(decoded))).write.mode("overwrite").parquet(io.batch_folder(folder, batch_id))
        finally:
            decoded.unpersist()

    return run


def _write_quarantine(decoded: DataFrame, path: str, batch_id: int) -> None:
    quarantined(decoded).write.mode("overwrite").parquet(io.batch_folder(path, batch_id))


#: Columns of the decoded user-action table written by ``start_decode_actions``.
ACTION_SCHEMA = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", IntegerType()),
        StructField("behavior", StringType()),
        StructField("ts", TimestampType()),
        StructField("kafka_ts", TimestampType()),
    ]
)


@in_utc
def start_decode_actions(messages: DataFrame, actions: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Decode topic messages once per position into ``actions``; undecodable ones go to ``quarantine``.

    Decoding is its own query, so that several jobs can read ``actions``.
    """

    def write(decoded: DataFrame, batch_id: int) -> None:
        good = decoded.where(~F.col("bad")).select(*[f.name for f in ACTION_SCHEMA.fields])
        good.write.mode("overwrite").parquet(io.batch_folder(actions, batch_id))
        _write_quarantine(decoded, quarantine, batch_id)

    return io.start(messages, _decoded_once(checkpoint, write), checkpoint, **trigger)


@in_utc
def start_item_totals(messages: DataFrame, totals: str, quarantine: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep all-time views and purchases per item from topic messages; undecodable ones go to ``quarantine``.

    Each batch adds its new messages to the totals of the batch before and writes the whole table, one row per item.
    Read it with ``read_item_totals``.  Only the last two batches are needed; expire older ones by the storage's rules.
    """

    def write(decoded: DataFrame, batch_id: int) -> None:
        before = io.read_batch(decoded.sparkSession, totals, batch_id - 1, ITEM_TOTALS)
        now = added_totals(before.unionByName(item_totals(good_actions(decoded))))
        now.write.mode("overwrite").parquet(io.batch_folder(totals, batch_id))
        _write_quarantine(decoded, quarantine, batch_id)

    return io.start(messages, _decoded_once(checkpoint, write), checkpoint, **trigger)


def read_item_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The totals of all messages that ``start_item_totals`` has read."""
    return io.read_newest(spark, totals, ITEM_TOTALS)


@in_utc
def start_hot_items_bought(actions: DataFrame, out: str, checkpoint: str, *, n: int = 3, delay_s: float = 10, **trigger) -> StreamingQuery:
    """Purchase leaderboard per closed window from a stream of decoded actions (``ACTION_SCHEMA``)."""
    buys = actions.where(is_purchase("behavior")).select("item_id", "ts")
    counts = sliding_counts_stream(buys, "ts", HOUR_S, 300, ["item_id"], "buy_count", delay_s)
    return io.start(counts, io.append_batches(out, _ranked("item_id", "buy_count", n)), checkpoint, **trigger)


@in_utc
def start_hot_urls(lines: DataFrame, out: str, checkpoint: str, *, n: int = 5, delay_s: float = 0.04, **trigger) -> StreamingQuery:
    """Top ``n`` URLs per one-minute window sliding by 5 seconds, from access lines."""
    requests = parse_access_lines(lines).where(~F.col("bad")).select("url", "ts")
    counts = sliding_counts_stream(requests, "ts", 60, 5, ["url"], "view_count", delay_s)
    return io.start(counts, io.append_batches(out, _ranked("url", "view_count", n)), checkpoint, **trigger)


def _text_bounds(batch: DataFrame) -> DataFrame:
    rest = [c for c in batch.columns if c not in ("window_start", "window_end")]
    return batch.select(bound_text("window_start").alias("window_start"), bound_text("window_end").alias("window_end"), *rest)


@in_utc
def start_marketing_by_channel(events: DataFrame, out: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    kept = events.where(is_not_uninstall("behavior")).select("channel", "behavior", "ts")
    counts = sliding_counts_stream(kept, "ts", HOUR_S, 10, ["channel", "behavior"], "event_count", delay_s, by_pane=True)
    return io.start(counts, io.append_batches(out, _text_bounds), checkpoint, **trigger)


@in_utc
def start_marketing_total(events: DataFrame, out: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    kept = events.where(is_not_uninstall("behavior")).select("ts")
    counts = sliding_counts_stream(kept, "ts", HOUR_S, 10, [], "event_count", delay_s, by_pane=True).select(
        "window_start", "window_end", F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior"), "event_count"
    )
    return io.start(counts, io.append_batches(out, _text_bounds), checkpoint, **trigger)


@in_utc
def start_ad_clicks_by_province(clicks: DataFrame, out: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    counts = sliding_counts_stream(clicks.select("province", "ts"), "ts", HOUR_S, 5, ["province"], "click_count", delay_s, by_pane=True)
    return io.start(counts, io.append_batches(out, _text_bounds), checkpoint, **trigger)


@in_utc
def start_page_views(behavior: DataFrame, out: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    views = behavior.where(is_view("behavior")).select("ts")
    counts = sliding_counts_stream(views, "ts", 5, 5, [], "page_views", delay_s)
    return io.start(counts, io.append_batches(out), checkpoint, **trigger)


# Distinct visitors ---------------------------------------------------------


def unique_visitors_stream_frame(behavior: DataFrame, value: Column | None = None, delay_s: float = 0) -> DataFrame:
    """Distinct visitors per closed hour: per (hour, visitor) first, then per hour."""
    views = behavior.where(is_view("behavior")).withWatermark("ts", _interval(delay_s))
    visitor = value if value is not None else F.col("user_id")
    per_visitor = views.groupBy(F.window("ts", f"{HOUR_S} seconds").alias("hour"), visitor.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_hour = per_visitor.groupBy(F.window(F.window_time("hour"), f"{HOUR_S} seconds").alias("window")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    return per_hour.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "visitors")


@in_utc
def start_unique_visitors(behavior: DataFrame, out: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    """Append each closed hour's exact visitor count to ``out``."""
    return io.start(unique_visitors_stream_frame(behavior, None, delay_s), io.append_batches(out), checkpoint, **trigger)


def first_seen_offsets_stream(behavior: DataFrame, delay_s: float = 0) -> DataFrame:
    """Each (hour, bitmap offset) once, at its first view; state ends with the hour."""
    views = behavior.where(is_view("behavior")).withWatermark("ts", _interval(delay_s))
    hours = views.select(F.window("ts", f"{HOUR_S} seconds").alias("hour"), bitmap_offset("user_id").alias("offset"))
    return hours.dropDuplicates(["hour", "offset"]).select(F.col("hour.start").alias("window_start"), "offset")


def _upsert_running_counts(path: str):
    """Add each batch's new offsets to the stored count of their hour; one row per hour and batch.

    The stored count is read from batches before this one only, so a retried
    batch rewrites the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("_new"))
        if batch_id > 0 and _exists(spark, path):
            earlier = spark.read.parquet(path).where(F.col(io.BATCH) < batch_id)
            stored = earlier.groupBy("window_start").agg(F.max_by("visitors", io.BATCH).alias("_stored"))
            fresh = fresh.join(stored, "window_start", "left")
        else:
            fresh = fresh.withColumn("_stored", F.lit(None).cast("long"))
        rows = fresh.select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {HOUR_S} SECONDS")).alias("window_end"),
            (F.coalesce("_stored", F.lit(0)) + F.col("_new")).alias("visitors"),
        )
        rows.write.mode("overwrite").parquet(io.batch_folder(path, batch_id))

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


@in_utc
def start_unique_visitors_bitmap(behavior: DataFrame, table: str, checkpoint: str, *, delay_s: float = 0, **trigger) -> StreamingQuery:
    """Keep ``table`` (keyed by window end) at the bitmap visitor count of every hour so far.

    Read it with ``read_visitor_table``.
    """
    return io.start(first_seen_offsets_stream(behavior, delay_s), _upsert_running_counts(table), checkpoint, **trigger)


def read_visitor_table(spark: SparkSession, table: str) -> DataFrame:
    latest = io.read_latest(spark, table, ["window_start"])
    return latest.select("window_start", "window_end", "visitors")


def _running_visitors_writer(out: str, seen: str):
    """Per micro-batch: each view with its hour's bitmap visitor count so far, in arrival order.

    ``seen`` keeps the (hour, offset) pairs first seen by each batch.  A batch
    reads only the pairs of earlier batches for its own hours, so a retried
    batch recomputes the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = with_tumbling_window(batch, "ts", HOUR_S).select(
            "window_start", "window_end", "ts", "user_id", bitmap_offset("user_id").alias("offset"),
            F.struct(F.col("_file").alias("file"), F.col("_row").alias("row")).alias(ARRIVAL),
        )
        hours = views.select("window_start").distinct()
        if batch_id > 0 and _exists(spark, seen):
            prior = spark.read.parquet(seen).where(F.col(io.BATCH) < batch_id).join(hours, "window_start", "left_semi")
            prior = prior.select("window_start", "offset")
        else:
            prior = spark.createDataFrame([], "window_start timestamp, offset long")
        base = prior.groupBy("window_start").agg(F.count(F.lit(1)).alias("_base"))
        firsts = (
            views.groupBy("window_start", "offset").agg(F.min(ARRIVAL).alias(ARRIVAL))
            .join(prior, ["window_start", "offset"], "left_anti")
            .withColumn("_new", F.lit(1))
        )
        flagged = views.join(firsts, ["window_start", "offset", ARRIVAL], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
        chunk = F.struct(F.col(ARRIVAL + ".file"), F.floor(F.col(ARRIVAL + ".row") / F.lit(CHUNK_ROWS)))
        running = running_total(flagged, ["window_start"], [ARRIVAL], "_new", "_so_far", chunk)
        result = running.join(base, "window_start", "left").select(
            "window_start", "window_end", "ts", "user_id",
            (F.col("_so_far") + F.coalesce("_base", F.lit(0))).alias("visitors_so_far"),
        )
        result.write.mode("overwrite").parquet(io.batch_folder(out, batch_id))
        firsts.select("window_start", "offset").write.mode("overwrite").parquet(io.batch_folder(seen, batch_id))

    return write


@in_utc
def start_unique_visitors_running(behavior: DataFrame, out: str, seen: str, checkpoint: str, **trigger) -> StreamingQuery:
    """After every page view, emit its hour's bitmap visitor count so far.

    Counts follow arrival order: a view counts the distinct offsets among
    its hour's views that arrived up to it, in this or earlier batches.
    """
    views = behavior.where(is_view("behavior")).select("user_id", "ts", "_file", "_row")
    return io.start(views, _running_visitors_writer(out, seen), checkpoint, **trigger)


# Detectors -----------------------------------------------------------------


def _login_events(logins: DataFrame) -> DataFrame:
    """Logins with a ``fail`` flag.  Every event is kept, since every event moves event time on."""
    return logins.withColumn("fail", is_login_fail("event_type"))


_LOGIN_FIELDS = ["ip", "event_type", "fail"]


def consecutive_login_fails_stream_frame(logins: DataFrame, within_s: float | None = 2, delay_s: float = 3) -> DataFrame:
    within = None if within_s is None else int(within_s * MICROS_PER_SECOND)
    pairs = run_in_order(_login_events(logins), ["user_id"], AdjacentFails(within), _LOGIN_FIELDS, delay_s=delay_s)
    return pairs.select("user_id", *_us_to_ts("first_fail_us", "last_fail_us"), "first_ip", "last_ip")


def login_fail_pattern_stream_frame(logins: DataFrame, within_s: float = 2, delay_s: float = 3) -> DataFrame:
    """A fail whose very next event is a fail within ``within_s``, with both ips."""
    return consecutive_login_fails_stream_frame(logins, within_s, delay_s)


def login_fail_bursts_stream_frame(logins: DataFrame, within_s: float = 2, delay_s: float = 3) -> DataFrame:
    machine = AnchoredBursts(int(within_s * MICROS_PER_SECOND), interrupted_by_others=True)
    bursts = run_in_order(_login_events(logins), ["user_id"], machine, _LOGIN_FIELDS, delay_s=delay_s)
    return bursts.select("user_id", *_us_to_ts("first_fail_us", "last_fail_us"), "fail_count")


def login_fail_burst_heads_stream_frame(logins: DataFrame, within_s: float = 2, delay_s: float = 3) -> DataFrame:
    machine = AnchoredBursts(int(within_s * MICROS_PER_SECOND), interrupted_by_others=False)
    bursts = run_in_order(_login_events(logins), ["user_id"], machine, _LOGIN_FIELDS, delay_s=delay_s)
    return bursts.select("user_id", F.col("head_ip").alias("ip"), F.col("head_event_type").alias("event_type"), F.timestamp_micros("first_fail_us").alias("ts"))


@in_utc
def start_login_alerts(frame: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append the warnings of one of the login detectors to an alerts table."""
    return io.start(frame, io.append_batches(out), checkpoint, **trigger)


def _order_events(orders: DataFrame) -> DataFrame:
    """Order events with ``kind`` create, pay or other; others only move event time on."""
    kind = F.when(event_is("event_type", "create"), F.lit("create")).when(event_is("event_type", "pay"), F.lit("pay"))
    return orders.withColumn("kind", F.coalesce(kind, F.lit("other")))


def order_timeout_pattern_stream_frame(orders: DataFrame, limit_s: float = 15, delay_s: float = 0) -> DataFrame:
    matched = run_in_order(
        _order_events(orders), ["order_id"], CreateThenPay(int(limit_s * MICROS_PER_SECOND)), ["kind"], delay_s=delay_s
    )
    return matched.select("order_id", F.timestamp_micros("create_us").alias("create_ts"), "status", F.timestamp_micros("pay_us").alias("pay_ts"))


@in_utc
def start_order_timeouts(orders: DataFrame, paid_out: str, timeout_out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Route paid and timed-out creates to two outputs."""
    frame = order_timeout_pattern_stream_frame(orders)
    return io.start(frame, io.route_batches({"paid": paid_out, "timeout": timeout_out}, "status"), checkpoint, **trigger)


def order_payment_status_stream_frame(
    orders: DataFrame, timeout_s: float = 15 * 60, age_s: float = ORDER_AGE_S, delay_s: float = 0
) -> DataFrame:
    """Status changes of orders; events more than ``age_s`` after an order's first one are ignored."""
    kinds = _order_events(orders)
    machine = PaymentStatus(int(timeout_s * MICROS_PER_SECOND), int(age_s * MICROS_PER_SECOND))
    changes = run_in_order(kinds, ["order_id"], machine, ["kind"], delay_s=delay_s, output_mode="update")
    return changes.select("order_id", "status", *_us_to_ts("create_us", "pay_us"), "revision")


def _newest_revision(batch: DataFrame) -> DataFrame:
    newest = batch.groupBy("order_id").agg(F.max_by(F.struct("status", "create_ts", "pay_ts"), "revision").alias("_s"))
    return newest.select("order_id", "_s.status", "_s.create_ts", "_s.pay_ts")


@in_utc
def start_order_payment_status(orders: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge each order's newest status into ``table``; read it with ``read_status_table``."""
    frame = order_payment_status_stream_frame(orders)
    return io.start(frame, io.append_batches(table, _newest_revision), checkpoint, output_mode="update", **trigger)


def read_status_table(spark: SparkSession, table: str) -> DataFrame:
    return io.read_latest(spark, table, ["order_id"])


def capped_clicks_stream_frame(clicks: DataFrame, cap: int = 100, delay_s: float = 0) -> DataFrame:
    """Passed clicks, warnings at click ``cap + 1`` and day-end blacklist rows, with a ``kind`` column."""
    dated = clicks.withColumn("day", F.unix_date(utc_day("ts")).cast("long"))
    out = run_in_order(dated, ["user_id", "ad_id", "day"], DailyCap(cap), ["province", "city"], delay_s=delay_s)
    return out.select(
        "kind", "user_id", "ad_id", F.date_from_unix_date("day").alias("day"), "province", "city",
        F.timestamp_micros("click_us").alias("ts"), "click_count",
    )


@in_utc
def start_ad_clicks_capped(
    clicks: DataFrame, passed: str, warnings: str, blacklist: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Split capped clicks into passed clicks, warnings as they occur and the closed-day blacklist.

    Province counts over the passed clicks come from a second stream over
    ``passed`` (``start_ad_clicks_by_province``), the usual way to chain a
    windowed aggregation after a custom stateful step.
    """
    routes = {"pass": passed, "warning": warnings, "blacklist": blacklist}

    def shape(rows: DataFrame) -> DataFrame:
        return rows.drop("kind")

    return io.start(capped_clicks_stream_frame(clicks), io.route_batches(routes, "kind", shape), checkpoint, **trigger)


def match_transactions_stream_frame(orders: DataFrame, receipts: DataFrame, tolerance_s: float = 5, pay_delay_s: float = 0, receipt_delay_s: float = 3) -> DataFrame:
    """Stream-stream interval join; the watermarks bound the state of both sides."""
    p = pays_of(orders).withWatermark("ts", _interval(pay_delay_s)).select("order_id", "tx_id", F.col("ts").alias("pay_ts"))
    r = receipts.withWatermark("ts", _interval(receipt_delay_s)).select(
        F.col("tx_id").alias("r_tx_id"), F.col("ts").alias("receipt_ts"), "pay_channel"
    )
    tol = F.expr(f"INTERVAL {int(tolerance_s * MICROS_PER_SECOND)} MICROSECONDS")
    cond = (p["tx_id"] == r["r_tx_id"]) & (r["receipt_ts"] >= p["pay_ts"] - tol) & (r["receipt_ts"] <= p["pay_ts"] + tol)
    return p.join(r, cond, "inner").select("order_id", "tx_id", "pay_ts", "receipt_ts", "pay_channel")


@in_utc
def start_match_transactions(orders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    return io.start(match_transactions_stream_frame(orders, receipts), io.append_batches(out), checkpoint, **trigger)


def reconcile_stream_frame(
    orders: DataFrame, receipts: DataFrame, tolerance_s: float = 5, delay_s: float = 3
) -> DataFrame:
    """First pay and first receipt per tx_id from one stream of both, tagged by side."""
    pays = pays_of(orders).select(
        "tx_id", "ts", F.lit("pay").alias("side"), "order_id", F.lit(None).cast("string").alias("pay_channel"), "_file", "_row"
    )
    got = receipts.select(
        "tx_id", "ts", F.lit("receipt").alias("side"), F.lit(None).cast("long").alias("order_id"), "pay_channel", "_file", "_row"
    )
    machine = FirstPayAndReceipt(int(tolerance_s * MICROS_PER_SECOND))
    out = run_in_order(pays.unionByName(got), ["tx_id"], machine, ["side", "order_id", "pay_channel"], delay_s=delay_s)
    return out.select("tx_id", "status", "order_id", *_us_to_ts("pay_us", "receipt_us"), "pay_channel")


@in_utc
def start_reconcile_transactions(
    orders: DataFrame, receipts: DataFrame, outputs: dict[str, str], checkpoint: str, **trigger
) -> StreamingQuery:
    """Route matched, unmatched_pay and unmatched_receipt rows to their own outputs."""
    return io.start(reconcile_stream_frame(orders, receipts), io.route_batches(outputs, "status"), checkpoint, **trigger)


# Visits --------------------------------------------------------------------


@in_utc
def start_client_visits(lines: DataFrame, spans: str, bad_lines: str, checkpoint: str, *, pause_s: int = VISIT_PAUSE_S, **trigger) -> StreamingQuery:
    """Keep the requests of each client reduced to spans in ``spans``; unparseable lines go to ``bad_lines``.

    No line is too late: spans can be merged in any order, so ``read_client_visits`` always gives the visits of all
    lines read so far.  A retried batch replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(batch)
        request_spans(good_rows(parsed), pause_s).write.mode("overwrite").parquet(io.batch_folder(spans, batch_id))
        bad_rows(parsed).write.mode("overwrite").parquet(io.batch_folder(bad_lines, batch_id))

    return io.start(lines, write, checkpoint, **trigger)


def read_client_visits(spark: SparkSession, spans: str, *, pause_s: int = VISIT_PAUSE_S) -> DataFrame:
    """The visits of all lines that ``start_client_visits`` has read."""
    return visits(merged_spans(spark.read.parquet(spans)), pause_s)
