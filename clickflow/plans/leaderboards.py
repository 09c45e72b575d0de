"""Sliding-window leaderboards of viewed items and requested URLs.

Items: views (``pv`` after trimming) are counted per item in 60-minute
windows that start every 5 minutes; the top 3 items of every window are kept.
URLs: parsed access-log requests are counted per url in 1-minute windows that
start every 5 seconds; the top 5 are kept.  Ranks start at 1, higher counts
first, equal counts to the smaller key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_view
from clickflow.operators.ranking import leaderboard_report, top_n_per_sliding_window
from clickflow.operators.windows import sliding_counts
from clickflow.session import use_utc
from clickflow.sources.tables import read_table
from clickflow.sources.text import good_rows, parse_access_lines

ITEM_WINDOW_S = 3600
ITEM_SLIDE_S = 300
ITEM_TOP_N = 3
URL_WINDOW_S = 60
URL_SLIDE_S = 5
URL_TOP_N = 5


def item_view_counts_of(behavior: DataFrame, size_s: int = ITEM_WINDOW_S, slide_s: int = ITEM_SLIDE_S) -> DataFrame:
    """View count per item and sliding window."""
    views = behavior.where(is_view("behavior")).select("item_id", "ts")
    return sliding_counts(views, "ts", size_s, slide_s, ["item_id"], "view_count")


def hot_items_of(behavior: DataFrame, n: int = ITEM_TOP_N, size_s: int = ITEM_WINDOW_S, slide_s: int = ITEM_SLIDE_S) -> DataFrame:
    counts = item_view_counts_of(behavior, size_s, slide_s)
    return top_n_per_sliding_window(counts, "item_id", "view_count", n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "item_id", "view_count"
    )


def url_view_counts_of(requests: DataFrame, size_s: int = URL_WINDOW_S, slide_s: int = URL_SLIDE_S) -> DataFrame:
    """Request count per url and sliding window; every request counts."""
    return sliding_counts(requests.select("url", "ts"), "ts", size_s, slide_s, ["url"], "view_count")


def hot_urls_of(requests: DataFrame, n: int = URL_TOP_N, size_s: int = URL_WINDOW_S, slide_s: int = URL_SLIDE_S) -> DataFrame:
    counts = url_view_counts_of(requests, size_s, slide_s)
    return top_n_per_sliding_window(counts, "url", "view_count", n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "view_count"
    )


def requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_rows(parse_access_lines(read_table(spark, data_dir, "access_log")))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return item_view_counts_of(read_table(spark, data_dir, "behavior_log"))


def hot_items_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 viewed items per 60-minute window sliding by 5 minutes."""
    use_utc(spark)
    return hot_items_of(read_table(spark, data_dir, "behavior_log"))


def hot_items_viewed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewed-items leaderboard as one text block per window."""
    use_utc(spark)
    ranked = hot_items_of(read_table(spark, data_dir, "behavior_log"))
    return leaderboard_report(ranked, "item_id", "view_count", "item_id", "views")


def url_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return url_view_counts_of(requests_of(spark, data_dir))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs per 1-minute window sliding by 5 seconds."""
    use_utc(spark)
    return hot_urls_of(requests_of(spark, data_dir))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ranked = hot_urls_of(requests_of(spark, data_dir))
    return leaderboard_report(ranked, "url", "view_count", "url", "views")


# DuckDB statements computing the same results over the tables registered as
# views under their own names; the tests compare the jobs with them.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

ITEM_VIEW_COUNTS_SQL = f"""
WITH v AS (
  SELECT item_id, epoch_us(ts) AS us FROM behavior_log
  WHERE trim(behavior, {_TRIM}) = 'pv'
), w AS (
  SELECT item_id, (us - us % 300000000) - k * 300000000 AS ws FROM v, range(0, 12) t(k)
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       item_id, count(*) AS view_count
FROM w GROUP BY ws, item_id
"""

HOT_ITEMS_VIEWED_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, item_id) AS rank FROM c
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM r WHERE rank <= 3
"""

HOT_ITEMS_VIEWED_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_VIEWED_SQL})
SELECT window_start, window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('rank=' || rank || ' item_id=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank) AS report
FROM r GROUP BY window_start, window_end
"""

_REQUESTS_SQL = f"""
  SELECT parts[7] AS url, ts FROM (
    SELECT string_split(trim(line, {_TRIM}), ' ') AS parts,
           try_strptime(string_split(trim(line, {_TRIM}), ' ')[4], '%d/%m/%Y:%H:%M:%S') AS ts
    FROM access_log)
  WHERE len(parts) >= 7 AND ts IS NOT NULL
"""

URL_VIEW_COUNTS_SQL = f"""
WITH v AS (SELECT url, epoch_us(ts) AS us FROM ({_REQUESTS_SQL})),
w AS (SELECT url, (us - us % 5000000) - k * 5000000 AS ws FROM v, range(0, 12) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       url, count(*) AS view_count
FROM w GROUP BY ws, url
"""

HOT_URLS_SQL = f"""
WITH c AS ({URL_VIEW_COUNTS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, url) AS rank FROM c
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM r WHERE rank <= 5
"""

HOT_URLS_REPORT_SQL = f"""
WITH r AS ({HOT_URLS_SQL})
SELECT window_start, window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('rank=' || rank || ' url=' || url || ' views=' || view_count, chr(10) ORDER BY rank) AS report
FROM r GROUP BY window_start, window_end
"""
