"""App-marketing event counts per sliding hour.

Every event except exactly ``UNINSTALL`` counts (lower-case ``uninstall`` and
null behaviour are kept).  Windows are one hour long and start every 10
seconds, so an event lies in 360 windows; counts are built from 10-second
panes.  Window bounds are rendered as ``YYYY-MM-DD HH:MM:SS.0`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_not_uninstall
from clickflow.functions.timefmt import bound_text
from clickflow.operators.windows import sliding_counts
from clickflow.session import use_utc
from clickflow.sources.tables import read_table

MARKETING_WINDOW_S = 3600
MARKETING_SLIDE_S = 10
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"


def _text_bounds(counts: DataFrame, *cols: str) -> DataFrame:
    return counts.select(
        bound_text("window_start").alias("window_start"), bound_text("window_end").alias("window_end"), *cols
    )


def marketing_by_channel_of(events: DataFrame, size_s: int = MARKETING_WINDOW_S, slide_s: int = MARKETING_SLIDE_S) -> DataFrame:
    kept = events.where(is_not_uninstall("behavior")).select("channel", "behavior", "ts")
    counts = sliding_counts(kept, "ts", size_s, slide_s, ["channel", "behavior"], "event_count")
    return _text_bounds(counts, "channel", "behavior", "event_count")


def marketing_total_of(events: DataFrame, size_s: int = MARKETING_WINDOW_S, slide_s: int = MARKETING_SLIDE_S) -> DataFrame:
    kept = events.where(is_not_uninstall("behavior")).select("ts")
    counts = sliding_counts(kept, "ts", size_s, slide_s, [], "event_count")
    return _text_bounds(
        counts, F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior"), "event_count"
    )


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behaviour in every sliding hour, uninstalls excluded."""
    use_utc(spark)
    return marketing_by_channel_of(read_table(spark, data_dir, "marketing_events"))


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All non-uninstall events per sliding hour, labelled as the total."""
    use_utc(spark)
    return marketing_total_of(read_table(spark, data_dir, "marketing_events"))


# DuckDB statements computing the same results; the tests compare with them.
_SLIDES = """
  SELECT {keys} (us - us % 10000000) - k * 10000000 AS ws
  FROM (SELECT {keys} epoch_us(ts) AS us FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'), range(0, 360) t(k)
"""

MARKETING_BY_CHANNEL_SQL = f"""
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       channel, behavior, count(*) AS event_count
FROM ({_SLIDES.format(keys="channel, behavior,")}) GROUP BY ws, channel, behavior
"""

MARKETING_TOTAL_SQL = f"""
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       'app marketing' AS channel, 'total' AS behavior, count(*) AS event_count
FROM ({_SLIDES.format(keys="")}) GROUP BY ws
"""
