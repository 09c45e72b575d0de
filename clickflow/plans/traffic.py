"""Traffic counts from the behaviour log: page views and unique visitors.

A page view is a row whose behaviour is ``pv`` after trimming (case-sensitive).
Page views are counted per 5-second tumbling window; visitors per 1-hour
tumbling window, exactly, approximately in fixed memory, or as the number of
distinct 29-bit bitmap offsets of the user ids, which can only undercount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_view
from clickflow.operators.visitors import running_bitmap_visitors, window_distinct, with_bitmap_offset
from clickflow.operators.windows import tumbling_counts, with_tumbling_window
from clickflow.session import use_utc
from clickflow.sources.tables import read_table

PAGE_VIEW_WINDOW_S = 5
VISITOR_WINDOW_S = 3600
#: Relative standard deviation of the fixed-memory visitor estimate.
APPROX_RSD = 0.01


def views_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "behavior_log").where(is_view("behavior")).select("user_id", "ts")


def page_views_of(views: DataFrame, size_s: int = PAGE_VIEW_WINDOW_S) -> DataFrame:
    return tumbling_counts(views, "ts", size_s, (), "page_views")


def unique_visitors_of(views: DataFrame, size_s: int = VISITOR_WINDOW_S) -> DataFrame:
    return window_distinct(views, "ts", size_s, "user_id", "visitors")


def bitmap_visitors_of(views: DataFrame, size_s: int = VISITOR_WINDOW_S) -> DataFrame:
    return window_distinct(with_bitmap_offset(views), "ts", size_s, "offset", "visitors")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per 5-second tumbling window."""
    return page_views_of(views_of(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewing users per hour."""
    return unique_visitors_of(views_of(spark, data_dir))


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 29-bit bitmap offsets of viewing users per hour."""
    return bitmap_visitors_of(views_of(spark, data_dir))


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every view, the hour's bitmap visitor count up to its time."""
    return running_bitmap_visitors(views_of(spark, data_dir), VISITOR_WINDOW_S)


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of viewing users per hour (fixed memory per window)."""
    windowed = with_tumbling_window(views_of(spark, data_dir), "ts", VISITOR_WINDOW_S)
    return windowed.groupBy("window_start", "window_end").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("visitors_estimate")
    )


def traffic_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views, exact visitors and views per visitor."""
    windowed = with_tumbling_window(views_of(spark, data_dir), "ts", VISITOR_WINDOW_S)
    return (
        windowed.groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("visitors"))
        .withColumn("views_per_visitor", F.col("page_views") / F.col("visitors"))
    )


def unique_visitors_bitmap_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, exact visitors, bitmap visitors and the difference."""
    windowed = with_tumbling_window(with_bitmap_offset(views_of(spark, data_dir)), "ts", VISITOR_WINDOW_S)
    return (
        windowed.groupBy("window_start", "window_end")
        .agg(F.count_distinct("user_id").alias("exact_visitors"), F.count_distinct("offset").alias("bitmap_visitors"))
        .withColumn("undercount", F.col("exact_visitors") - F.col("bitmap_visitors"))
    )


# DuckDB statements computing the same results; the tests compare with them.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_VIEWS = f"SELECT user_id, ts, epoch_us(ts) AS us FROM behavior_log WHERE trim(behavior, {_TRIM}) = 'pv'"
_OFFSET = "list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT)), lambda h, c: (h * 61 + c) % 536870912)"

PAGE_VIEWS_SQL = f"""
SELECT make_timestamp(us - us % 5000000) AS window_start, make_timestamp(us - us % 5000000 + 5000000) AS window_end,
       count(*) AS page_views
FROM ({_VIEWS}) GROUP BY us - us % 5000000
"""

UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp(us - us % 3600000000) AS window_start, make_timestamp(us - us % 3600000000 + 3600000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM ({_VIEWS}) GROUP BY us - us % 3600000000
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT make_timestamp(us - us % 3600000000) AS window_start, make_timestamp(us - us % 3600000000 + 3600000000) AS window_end,
       count(DISTINCT {_OFFSET}) AS visitors
FROM ({_VIEWS}) GROUP BY us - us % 3600000000
"""

UNIQUE_VISITORS_RUNNING_SQL = f"""
WITH v AS (SELECT user_id, ts, us - us % 3600000000 AS ws, {_OFFSET} AS h FROM ({_VIEWS})),
f AS (SELECT ws, h, min(ts) AS first_ts FROM v GROUP BY ws, h)
SELECT make_timestamp(v.ws) AS window_start, make_timestamp(v.ws + 3600000000) AS window_end, v.ts, v.user_id,
       (SELECT count(*) FROM f WHERE f.ws = v.ws AND f.first_ts <= v.ts) AS visitors_so_far
FROM v
"""

TRAFFIC_HOURLY_SUMMARY_SQL = f"""
SELECT make_timestamp(us - us % 3600000000) AS window_start, make_timestamp(us - us % 3600000000 + 3600000000) AS window_end,
       count(*) AS page_views, count(DISTINCT user_id) AS visitors,
       count(*) / count(DISTINCT user_id) AS views_per_visitor
FROM ({_VIEWS}) GROUP BY us - us % 3600000000
"""

UNIQUE_VISITORS_BITMAP_UNDERCOUNT_SQL = f"""
SELECT make_timestamp(us - us % 3600000000) AS window_start, make_timestamp(us - us % 3600000000 + 3600000000) AS window_end,
       count(DISTINCT user_id) AS exact_visitors, count(DISTINCT {_OFFSET}) AS bitmap_visitors,
       count(DISTINCT user_id) - count(DISTINCT {_OFFSET}) AS undercount
FROM ({_VIEWS}) GROUP BY us - us % 3600000000
"""
