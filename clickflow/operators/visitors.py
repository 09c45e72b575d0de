"""Distinct-visitor counts per window: exact, bitmap offsets, running and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.hashing import bitmap_offset
from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.operators.arrival import CHUNK_ROWS
from clickflow.operators.running import running_total
from clickflow.operators.windows import with_tumbling_window
from clickflow.sources.tables import ARRIVAL

MINUTE_S = 60


def window_distinct(views: DataFrame, ts: str, size_s: int, value: str, out: str) -> DataFrame:
    """Distinct ``value`` per tumbling window.

    Spark plans this as two aggregations, first by ``(window, value)`` with
    map-side partial aggregation and then a count per window, so a hot user
    never lands whole in one task.
    """
    windowed = with_tumbling_window(views.select(ts, value), ts, size_s)
    return windowed.groupBy("window_start", "window_end").agg(F.count_distinct(value).alias(out))


def with_bitmap_offset(views: DataFrame, user: str = "user_id", out: str = "offset") -> DataFrame:
    return views.withColumn(out, bitmap_offset(user))


def running_bitmap_visitors(views: DataFrame, size_s: int, *, bucket_s: int = MINUTE_S) -> DataFrame:
    """For every view, the distinct bitmap offsets of its window seen up to its time.

    Offsets are first reduced to the time they first appear in each window
    (partial aggregation, so a hot user is pre-reduced on the map side), then
    counted per ``(window, ts)`` and summed in time order with
    ``running_total``, a minute at a time.  The views are joined back on
    ``(window, ts)``; AQE splits a skewed second if one holds many views.
    """
    windowed = with_tumbling_window(with_bitmap_offset(views.select("user_id", "ts")), "ts", size_s)
    first_seen = windowed.groupBy("window_start", "offset").agg(F.min("ts").alias("ts"))
    new_per_ts = first_seen.groupBy("window_start", "ts").agg(F.count(F.lit(1)).alias("_new"))
    times = windowed.select("window_start", "ts").distinct()
    counted = times.join(new_per_ts, ["window_start", "ts"], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    running = running_total(
        counted, ["window_start"], ["ts"], "_new", "visitors_so_far", F.floor(F.unix_micros("ts") / F.lit(bucket_s * MICROS_PER_SECOND))
    ).select("window_start", "ts", "visitors_so_far")
    return windowed.join(running, ["window_start", "ts"]).select(
        "window_start", "window_end", "ts", "user_id", "visitors_so_far"
    )


def arrival_running_bitmap_visitors(views: DataFrame, size_s: int, *, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For every view, the distinct bitmap offsets of its window among views that arrived up to it.

    This is what a per-event trigger emits on a stream: the count after each
    view in arrival order.  The first arrival of each (window, offset) is
    found by a partially aggregated ``min`` and flagged by a join on the
    unique ``(window, offset, arrival)``; the flags are summed in arrival
    order with ``running_total`` over arrival chunks.
    """
    windowed = with_tumbling_window(with_bitmap_offset(views.select("user_id", "ts", ARRIVAL)), "ts", size_s)
    firsts = windowed.groupBy("window_start", "offset").agg(F.min(ARRIVAL).alias(ARRIVAL)).withColumn("_new", F.lit(1))
    flagged = windowed.join(firsts, ["window_start", "offset", ARRIVAL], "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    chunk = F.struct(F.col(ARRIVAL + ".file"), F.floor(F.col(ARRIVAL + ".row") / F.lit(chunk_rows)))
    running = running_total(flagged, ["window_start"], [ARRIVAL], "_new", "visitors_so_far", chunk)
    return running.select("window_start", "window_end", "ts", "user_id", "visitors_so_far")
