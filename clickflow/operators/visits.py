"""Visits: requests of one client without a longer pause between them.

Requests are first reduced to *spans*: one row per client and stretch of time as long as the allowed pause.  Requests
of a span are always one visit, and spans can be merged in any order, so late requests need no other care and a client
with a large share of all requests is reduced before the shuffle.  Only the few spans of a client are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timefmt import MICROS_PER_SECOND

#: A longer pause between two requests of a client begins a new visit.
VISIT_PAUSE_S = 1800


def request_spans(requests: DataFrame, pause_s: int) -> DataFrame:
    """(ip, span, first, last, requests): requests (ip, ts, url) reduced to stretches of ``pause_s`` seconds."""
    us = F.unix_micros("ts")
    return requests.groupBy("ip", F.floor(us / F.lit(pause_s * MICROS_PER_SECOND)).alias("span")).agg(
        F.min(F.struct(us.alias("us"), "url")).alias("first"),
        # the latest time first; of equal times the first url
        F.min(F.struct((-us).alias("us"), "url")).alias("last"),
        F.count(F.lit(1)).alias("requests"),
    )


def merged_spans(spans: DataFrame) -> DataFrame:
    """Spans of several batches as those of one."""
    return spans.groupBy("ip", "span").agg(F.min("first").alias("first"), F.min("last").alias("last"), F.sum("requests").alias("requests"))


def visits(spans: DataFrame, pause_s: int) -> DataFrame:
    """Visits from merged spans; a pause of more than ``pause_s`` seconds ends a visit."""
    order = Window.partitionBy("ip").orderBy("span")
    pause = F.col("first.us") + F.lag("last.us").over(order)
    new = F.coalesce(pause > F.lit(pause_s * MICROS_PER_SECOND), F.lit(True))
    numbered = spans.withColumn("_new", new.cast("long")).withColumn("_visit", F.sum("_new").over(order))
    grouped = numbered.groupBy("ip", "_visit").agg(F.min("first").alias("first"), F.min("last").alias("last"), F.sum("requests").alias("requests"))
    return grouped.select(
        "ip",
        F.timestamp_micros("first.us").alias("visit_start"),
        F.timestamp_micros(-F.col("last.us")).alias("visit_end"),
        "requests",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
    )
