"""The daily per-user, per-ad click cap and its blacklist.

Clicks are grouped by ``(user_id, ad_id, UTC day)`` and ordered by time, equal
times by arrival.  The first ``cap`` clicks of a group pass; the rest are
dropped as click fraud, and a group that exceeds the cap gives one blacklist
warning at its ``cap + 1``-th click.

The ranking uses ``row_number() <= k``, which Spark executes as a partial
``WindowGroupLimit`` on the map side followed by a final limit after the
shuffle.  A hot group (one bot clicking one ad all day) therefore reaches the
ranking task as at most ``k`` rows per map task instead of all of its clicks.
Dropped clicks are found by comparing each click with its group's ``cap``-th
click, a join against one row per over-cap group, so no task ever sorts a
whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timefmt import utc_day
from clickflow.sources.tables import ARRIVAL

CLICK_CAP = 100
GROUP = ["user_id", "ad_id", "day"]


def with_day(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("day", utc_day("ts"))


def _ranked_first(clicks: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.col("ts").asc(), F.col(ARRIVAL).asc())
    return clicks.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)


def passed_clicks(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """The clicks that pass the cap; needs ``ts`` and ``arrival``; adds ``day``."""
    return _ranked_first(with_day(clicks), cap).drop("_rank")


def blacklist(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """One row per group over the cap: user_id, ad_id, day, blocked_ts, click_count."""
    dated = with_day(clicks)
    totals = dated.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("click_count")).where(F.col("click_count") > cap)
    blocked = _ranked_first(dated, cap + 1).where(F.col("_rank") == cap + 1).select(*GROUP, F.col("ts").alias("blocked_ts"))
    return blocked.join(totals, GROUP).select("user_id", "ad_id", "day", "blocked_ts", "click_count")


def dropped_clicks(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """The clicks beyond the cap of their group; adds ``day``."""
    dated = with_day(clicks)
    threshold = _ranked_first(dated, cap).where(F.col("_rank") == cap).select(
        *GROUP, F.col("ts").alias("_cap_ts"), F.col(ARRIVAL).alias("_cap_arrival")
    )
    beyond = (F.col("ts") > F.col("_cap_ts")) | (
        (F.col("ts") == F.col("_cap_ts")) & (F.col(ARRIVAL) > F.col("_cap_arrival"))
    )
    return dated.join(threshold, GROUP).where(beyond).drop("_cap_ts", "_cap_arrival")
