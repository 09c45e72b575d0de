"""Visitors of any period, estimated from one small summary for each hour.

A summary is a HyperLogLog sketch of fixed size (about 16 KB).  Summaries of several hours can be merged, and a user
who returns in many of them counts once, so no period needs the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sinks.versions import publish, read_published

#: Logarithm of the number of registers; the standard error is about 0.8 %.
SKETCH_BITS = 14


def hourly_visitors(views: DataFrame) -> DataFrame:
    """(hour, visitors): the summary of the users of each UTC hour."""
    return views.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("visitors"))


def replace_hours(views: DataFrame, path: str) -> DataFrame:
    """Put the summaries of the hours of ``views`` in place of the saved ones of these hours; returns the saved table.

    ``views`` must hold all views of its hours.  Other hours stay as they are, so a run can be repeated.
    """
    fresh = hourly_visitors(views)
    kept = read_published(views.sparkSession, path).join(fresh.select("hour"), "hour", "left_anti")
    return publish(kept.unionByName(fresh), path)


def visitors_of_periods(hours: DataFrame, days: Sequence[int]) -> DataFrame:
    """For each UTC day with a summary, the estimated users of the last ``days`` days, that day included."""
    daily = hours.groupBy(F.to_date("hour").alias("of")).agg(F.hll_union_agg("visitors").alias("visitors"))
    reached = daily.select("visitors", F.posexplode(F.sequence("of", F.date_add("of", max(days) - 1))).alias("ago", "day"))
    merged = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("visitors")))).cast("double").alias(f"visitors_{n}d") for n in days]
    return reached.groupBy("day").agg(F.min("ago").alias("_least"), *merged).where("_least = 0").drop("_least")
