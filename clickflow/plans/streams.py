"""Final results of the streaming jobs, computed over a whole table.

A stream reads a table in arrival order.  With a disorder allowance ``D``, a
row whose time is earlier than ``M(r) - D`` (``M(r)``: the largest time among
rows that arrived before it) is late.  Stateful pattern and join jobs drop
late rows; windowed counts take a row only into the windows that end after
``M(r) - D``, i.e. the windows still open when it arrives.  Once the input is
exhausted every window and timer closes, so the final output of the stream
equals the batch job over the admitted rows.  These functions compute exactly
that, for checking a deployment and for backfills; the continuous jobs
themselves are in ``clickflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_not_uninstall, is_purchase, is_view
from clickflow.functions.timefmt import bound_text
from clickflow.operators.ads import CLICK_CAP, blacklist, passed_clicks
from clickflow.operators.arrival import drop_late, with_min_window_end
from clickflow.operators.orders import first_pay_after_create, payment_status
from clickflow.operators.ranking import top_n_per_sliding_window
from clickflow.operators.reconcile import interval_match, pays_of, reconcile
from clickflow.operators.totals import item_totals
from clickflow.operators.visitors import arrival_running_bitmap_visitors, window_distinct, with_bitmap_offset
from clickflow.operators.windows import sliding_counts, with_tumbling_window
from clickflow.plans import ads as ad_jobs
from clickflow.plans import logins as login_jobs
from clickflow.plans import orders as order_jobs
from clickflow.plans.ads import AD_SLIDE_S, AD_WINDOW_S, province_counts_of
from clickflow.plans.leaderboards import ITEM_SLIDE_S, ITEM_TOP_N, ITEM_WINDOW_S, URL_SLIDE_S, URL_TOP_N, URL_WINDOW_S
from clickflow.plans.marketing import MARKETING_SLIDE_S, MARKETING_WINDOW_S, TOTAL_BEHAVIOR, TOTAL_CHANNEL
from clickflow.plans.orders import MATCH_TOLERANCE_S, PATTERN_LIMIT_S, PAYMENT_TIMEOUT_S
from clickflow.plans.traffic import PAGE_VIEW_WINDOW_S, VISITOR_WINDOW_S
from clickflow.session import use_utc
from clickflow.sources.messages import decode_actions, good_actions
from clickflow.sources.tables import ARRIVAL, read_table
from clickflow.sources.text import good_rows, parse_access_lines

#: Disorder allowances of the streaming jobs, in seconds.
ORDERED = 0
PURCHASE_DELAY_S = 10
URL_DELAY_S = 0.04
LOGIN_DELAY_S = 3
RECEIPT_DELAY_S = 3
#: An order's events this long after its first event are ignored by the
#: continuous status table, which bounds its state.
ORDER_RETENTION_S = 24 * 3600

MIN_END = "_min_end_us"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name, arrival=True)


def _ranked(counts: DataFrame, key: str, count: str, n: int) -> DataFrame:
    return top_n_per_sliding_window(counts, key, count, n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), key, count
    )


def hot_items_viewed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "behavior_log"), ORDERED)
    views = rows.where(is_view("behavior"))
    counts = sliding_counts(views, "ts", ITEM_WINDOW_S, ITEM_SLIDE_S, ["item_id"], "view_count", min_end=MIN_END)
    return _ranked(counts, "item_id", "view_count", ITEM_TOP_N)


def hot_items_bought_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = good_actions(decode_actions(_table(spark, data_dir, "action_messages")))
    rows = with_min_window_end(actions, PURCHASE_DELAY_S)
    buys = rows.where(is_purchase("behavior"))
    counts = sliding_counts(buys, "ts", ITEM_WINDOW_S, ITEM_SLIDE_S, ["item_id"], "buy_count", min_end=MIN_END)
    return _ranked(counts, "item_id", "buy_count", ITEM_TOP_N)


def hot_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = good_rows(parse_access_lines(_table(spark, data_dir, "access_log"), keep=[ARRIVAL]))
    rows = with_min_window_end(requests, URL_DELAY_S)
    counts = sliding_counts(rows, "ts", URL_WINDOW_S, URL_SLIDE_S, ["url"], "view_count", min_end=MIN_END)
    return _ranked(counts, "url", "view_count", URL_TOP_N)


def item_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time views, purchases and latest action per item; every message counts once and none is too late."""
    use_utc(spark)
    return item_totals(good_actions(decode_actions(read_table(spark, data_dir, "action_messages"))))


def _text_bounds(counts: DataFrame, *cols) -> DataFrame:
    return counts.select(bound_text("window_start").alias("window_start"), bound_text("window_end").alias("window_end"), *cols)


def marketing_by_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "marketing_events"), ORDERED)
    kept = rows.where(is_not_uninstall("behavior"))
    counts = sliding_counts(
        kept, "ts", MARKETING_WINDOW_S, MARKETING_SLIDE_S, ["channel", "behavior"], "event_count", min_end=MIN_END
    )
    return _text_bounds(counts, "channel", "behavior", "event_count")


def marketing_total_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "marketing_events"), ORDERED)
    kept = rows.where(is_not_uninstall("behavior"))
    counts = sliding_counts(kept, "ts", MARKETING_WINDOW_S, MARKETING_SLIDE_S, [], "event_count", min_end=MIN_END)
    return _text_bounds(counts, F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior"), "event_count")


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "ad_clicks"), ORDERED)
    counts = sliding_counts(rows, "ts", AD_WINDOW_S, AD_SLIDE_S, ["province"], "click_count", min_end=MIN_END)
    return _text_bounds(counts, "province", "click_count")


def _capped_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_late(_table(spark, data_dir, "ad_clicks"), ORDERED)


def ad_clicks_capped_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_counts_of(passed_clicks(_capped_clicks(spark, data_dir), CLICK_CAP))


def ad_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blacklist side output of the capped click stream: ad_blacklist over the clicks that are not late."""
    return blacklist(_capped_clicks(spark, data_dir), CLICK_CAP)


def page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "behavior_log"), ORDERED)
    views = rows.where(is_view("behavior"))
    counts = sliding_counts(views, "ts", PAGE_VIEW_WINDOW_S, PAGE_VIEW_WINDOW_S, [], "page_views", min_end=MIN_END)
    return counts


def _admitted_hourly_views(spark: SparkSession, data_dir: str, *, keep_arrival: bool = False) -> DataFrame:
    rows = with_min_window_end(_table(spark, data_dir, "behavior_log"), ORDERED)
    views = with_tumbling_window(rows.where(is_view("behavior")), "ts", VISITOR_WINDOW_S)
    admitted = F.col(MIN_END).isNull() | (F.unix_micros("window_end") > F.col(MIN_END))
    return views.where(admitted).select("user_id", "ts", *([ARRIVAL] if keep_arrival else []))


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_distinct(_admitted_hourly_views(spark, data_dir), "ts", VISITOR_WINDOW_S, "user_id", "visitors")


def unique_visitors_bitmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    views = with_bitmap_offset(_admitted_hourly_views(spark, data_dir))
    return window_distinct(views, "ts", VISITOR_WINDOW_S, "offset", "visitors")


def unique_visitors_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every admitted view, its hour's bitmap visitor count over the views that arrived so far."""
    views = _admitted_hourly_views(spark, data_dir, keep_arrival=True)
    return arrival_running_bitmap_visitors(views, VISITOR_WINDOW_S)


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_late(_table(spark, data_dir, "login_log"), LOGIN_DELAY_S)


def login_fail_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_jobs.fail_bursts_of(_logins(spark, data_dir))


def login_fail_burst_heads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_jobs.fail_burst_heads_of(_logins(spark, data_dir))


def consecutive_login_fails_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_jobs.consecutive_fails_of(_logins(spark, data_dir))


def login_fail_pattern_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return login_jobs.fail_pattern_of(_logins(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_late(_table(spark, data_dir, "order_log"), ORDERED)


def order_timeout_pattern_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = first_pay_after_create(_orders(spark, data_dir), PATTERN_LIMIT_S)
    return matched.select("order_id", F.col("ts").alias("create_ts"), "status", "pay_ts")


def order_payment_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = _orders(spark, data_dir)
    first = accepted.groupBy("order_id").agg(F.min("ts").alias("_first_ts"))
    retained = accepted.join(first, "order_id").where(
        F.unix_micros("ts") - F.unix_micros("_first_ts") <= F.lit(ORDER_RETENTION_S * 1_000_000)
    )
    return payment_status(retained.drop("_first_ts"), PAYMENT_TIMEOUT_S)


def _pays_and_receipts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pays = pays_of(_orders(spark, data_dir))
    receipts = drop_late(_table(spark, data_dir, "receipt_log"), RECEIPT_DELAY_S)
    return pays, receipts


def match_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    pays, receipts = _pays_and_receipts(spark, data_dir)
    return interval_match(pays, receipts, MATCH_TOLERANCE_S)


def reconcile_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    pays, receipts = _pays_and_receipts(spark, data_dir)
    return reconcile(pays, receipts, MATCH_TOLERANCE_S)


# DuckDB statements computing the same results; the tests compare with them.
# Arrival order is the row position in the file; mb is M(r) in epoch µs.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _with_mb(source: str) -> str:
    return f"""(SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
       FROM (SELECT *, row_number() OVER () AS seq FROM {source}))"""


def _late_dropped(source: str, delay_us: int) -> str:
    return f"(SELECT * EXCLUDE (mb) FROM {_with_mb(source)} WHERE mb IS NULL OR epoch_us(ts) >= mb - {delay_us})"


HOT_ITEMS_VIEWED_STREAM_SQL = f"""
WITH v AS (SELECT item_id, epoch_us(ts) AS us, mb FROM {_with_mb('behavior_log')} WHERE trim(behavior, {_TRIM}) = 'pv'),
w AS (SELECT item_id, (us - us % 300000000) - k * 300000000 AS ws, mb FROM v, range(0, 12) t(k)),
c AS (SELECT ws, item_id, count(*) AS view_count FROM w WHERE mb IS NULL OR ws + 3600000000 > mb GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY view_count DESC, item_id) AS rank FROM c)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, view_count FROM r WHERE rank <= 3
"""

PAGE_VIEWS_STREAM_SQL = f"""
WITH v AS (SELECT epoch_us(ts) - epoch_us(ts) % 5000000 AS ws, mb FROM {_with_mb('behavior_log')}
           WHERE trim(behavior, {_TRIM}) = 'pv')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, count(*) AS page_views
FROM v WHERE mb IS NULL OR ws + 5000000 > mb GROUP BY ws
"""

UNIQUE_VISITORS_STREAM_SQL = f"""
WITH v AS (SELECT user_id, epoch_us(ts) - epoch_us(ts) % 3600000000 AS ws, mb FROM {_with_mb('behavior_log')}
           WHERE trim(behavior, {_TRIM}) = 'pv')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end, count(DISTINCT user_id) AS visitors
FROM v WHERE mb IS NULL OR ws + 3600000000 > mb GROUP BY ws
"""

AD_CLICKS_BY_PROVINCE_STREAM_SQL = f"""
WITH v AS (SELECT province, epoch_us(ts) AS us, mb FROM {_with_mb('ad_clicks')}),
w AS (SELECT province, (us - us % 5000000) - k * 5000000 AS ws, mb FROM v, range(0, 720) t(k))
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       province, count(*) AS click_count
FROM w WHERE mb IS NULL OR ws + 3600000000 > mb GROUP BY ws, province
"""

MARKETING_TOTAL_STREAM_SQL = f"""
WITH v AS (SELECT epoch_us(ts) AS us, mb FROM {_with_mb('marketing_events')} WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT (us - us % 10000000) - k * 10000000 AS ws, mb FROM v, range(0, 360) t(k))
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS event_count
FROM w WHERE mb IS NULL OR ws + 3600000000 > mb GROUP BY ws
"""

CONSECUTIVE_LOGIN_FAILS_STREAM_SQL = f"""
WITH e AS (SELECT *, coalesce(trim(event_type, {_TRIM}) = 'fail', false) AS f FROM {_late_dropped('login_log', 3000000)}),
p AS (SELECT user_id, ts, f, lag(ts) OVER w AS pts, coalesce(lag(f) OVER w, false) AS pf FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pts AS first_fail_ts, ts AS last_fail_ts FROM p WHERE f AND pf AND epoch_us(ts) - epoch_us(pts) < 2000000
"""

ORDER_PAYMENT_STATUS_STREAM_SQL = f"""
WITH a AS (SELECT * FROM {_late_dropped('order_log', 0)}),
k AS (SELECT a.* FROM a JOIN (SELECT order_id, min(ts) AS t0 FROM a GROUP BY order_id) f USING (order_id)
      WHERE epoch_us(a.ts) - epoch_us(f.t0) <= 86400000000),
x AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts, min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
      FROM k WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id,
  CASE WHEN pay_ts IS NULL THEN 'timeout'
       WHEN create_ts IS NULL OR create_ts > pay_ts THEN 'paid_without_create'
       WHEN epoch_us(pay_ts) - epoch_us(create_ts) < 900000000 THEN 'paid'
       ELSE 'paid_late' END AS status, create_ts, pay_ts
FROM x
"""

MATCH_TRANSACTIONS_STREAM_SQL = f"""
SELECT p.order_id, p.tx_id, p.ts AS pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM {_late_dropped('order_log', 0)} p JOIN {_late_dropped('receipt_log', 3000000)} r ON p.tx_id = r.tx_id
 AND epoch_us(r.ts) BETWEEN epoch_us(p.ts) - 5000000 AND epoch_us(p.ts) + 5000000
WHERE p.event_type = 'pay' AND p.tx_id IS NOT NULL AND p.tx_id <> ''
"""


# The stream results over whole tables equal the batch statements over the rows the streams keep: the
# table (numbered in table order) is swapped for its late-dropped form, which keeps that numbering.
def _over_kept(sql: str, numbered_table: str, kept: str) -> str:
    if numbered_table not in sql:
        raise ValueError(f"statement does not read {numbered_table}")
    return sql.replace(numbered_table, kept)


_LOGINS = "(SELECT *, row_number() OVER () AS seq FROM login_log)"
_KEPT_LOGINS = _late_dropped("login_log", 3000000)
LOGIN_FAIL_BURSTS_STREAM_SQL = _over_kept(login_jobs.LOGIN_FAIL_BURSTS_SQL, _LOGINS, _KEPT_LOGINS)
LOGIN_FAIL_BURST_HEADS_STREAM_SQL = _over_kept(login_jobs.LOGIN_FAIL_BURST_HEADS_SQL, _LOGINS, _KEPT_LOGINS)
LOGIN_FAIL_PATTERN_STREAM_SQL = _over_kept(login_jobs.LOGIN_FAIL_PATTERN_SQL, _LOGINS, _KEPT_LOGINS)

_ORDERS = "(SELECT *, row_number() OVER () AS seq FROM order_log)"
_RECEIPTS = "(SELECT *, row_number() OVER () AS seq FROM receipt_log)"
ORDER_TIMEOUT_PATTERN_STREAM_SQL = _over_kept(order_jobs.ORDER_TIMEOUT_PATTERN_SQL, _ORDERS, _late_dropped("order_log", 0))
RECONCILE_TRANSACTIONS_STREAM_SQL = _over_kept(
    _over_kept(order_jobs.RECONCILE_TRANSACTIONS_SQL, _ORDERS, _late_dropped("order_log", 0)),
    _RECEIPTS,
    _late_dropped("receipt_log", 3000000),
)

_CLICKS = "row_number() OVER () AS seq FROM ad_clicks"
_KEPT_CLICKS = "seq FROM " + _late_dropped("ad_clicks", 0)
AD_BLACKLIST_STREAM_SQL = _over_kept(ad_jobs.AD_BLACKLIST_SQL, _CLICKS, _KEPT_CLICKS)
AD_CLICKS_CAPPED_STREAM_SQL = _over_kept(ad_jobs.AD_CLICKS_CAPPED_BY_PROVINCE_SQL, _CLICKS, _KEPT_CLICKS)
