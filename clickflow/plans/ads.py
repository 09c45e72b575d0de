"""Ad-click statistics: clicks per province per sliding hour, the daily click
cap with its blacklist, and the cap's daily impact per province.

Windows are one hour long and start every 5 seconds, so a click lies in 720
windows; counts are built from 5-second panes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.timefmt import bound_text
from clickflow.operators.ads import CLICK_CAP, blacklist, dropped_clicks, passed_clicks, with_day
from clickflow.operators.windows import sliding_counts
from clickflow.session import use_utc
from clickflow.sources.tables import read_table

AD_WINDOW_S = 3600
AD_SLIDE_S = 5
CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts"]


def clicks_of(spark: SparkSession, data_dir: str, *, arrival: bool = False) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ad_clicks", arrival=arrival)


def province_counts_of(clicks: DataFrame, size_s: int = AD_WINDOW_S, slide_s: int = AD_SLIDE_S) -> DataFrame:
    counts = sliding_counts(clicks.select("province", "ts"), "ts", size_s, slide_s, ["province"], "click_count")
    return counts.select(
        bound_text("window_start").alias("window_start"),
        bound_text("window_end").alias("window_end"),
        "province",
        "click_count",
    )


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province in every hour sliding by 5 seconds."""
    return province_counts_of(clicks_of(spark, data_dir))


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks that pass the cap of 100 per user, ad and UTC day."""
    return passed_clicks(clicks_of(spark, data_dir, arrival=True), CLICK_CAP).select(*CLICK_COLUMNS)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per user, ad and UTC day with more than 100 clicks."""
    return blacklist(clicks_of(spark, data_dir, arrival=True), CLICK_CAP)


def ad_clicks_capped_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts per sliding hour over the clicks that pass the cap."""
    return province_counts_of(passed_clicks(clicks_of(spark, data_dir, arrival=True), CLICK_CAP))


def ad_clicks_capped_outputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The capped province counts and the blacklist side output."""
    clicks = clicks_of(spark, data_dir, arrival=True)
    return province_counts_of(passed_clicks(clicks, CLICK_CAP)), blacklist(clicks, CLICK_CAP)


def ad_cap_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and province: clicks, passed, dropped and blacklisted pairs."""
    clicks = clicks_of(spark, data_dir, arrival=True)
    totals = with_day(clicks).groupBy("day", "province").agg(F.count(F.lit(1)).alias("clicks"))
    dropped = (
        dropped_clicks(clicks, CLICK_CAP)
        .groupBy("day", "province")
        .agg(
            F.count(F.lit(1)).alias("dropped_clicks"),
            F.count_distinct("user_id", "ad_id").alias("blacklisted_pairs"),
        )
    )
    # the province key may be null, so join null-safely
    joined = totals.alias("t").join(
        dropped.alias("d"),
        (F.col("t.day") == F.col("d.day")) & F.col("t.province").eqNullSafe(F.col("d.province")),
        "left",
    )
    dropped_n = F.coalesce(F.col("d.dropped_clicks"), F.lit(0)).cast("long")
    return joined.select(
        F.col("t.day").alias("day"),
        F.col("t.province").alias("province"),
        F.col("t.clicks").alias("clicks"),
        (F.col("t.clicks") - dropped_n).alias("passed_clicks"),
        dropped_n.alias("dropped_clicks"),
        F.coalesce(F.col("d.blacklisted_pairs"), F.lit(0)).cast("long").alias("blacklisted_pairs"),
    )


# DuckDB statements computing the same results; the tests compare with them.
# Arrival order is the row position in the file.
_RANKED = """
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts, seq) AS rk,
         count(*) OVER (PARTITION BY user_id, ad_id, day) AS n
  FROM (SELECT *, CAST(epoch(ts) // 86400 AS BIGINT) AS dn, CAST(to_timestamp(epoch(ts) // 86400 * 86400) AS DATE) AS day,
               row_number() OVER () AS seq FROM ad_clicks)
"""

_PROVINCE_SLIDES = """
SELECT strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(ws + 3600000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       province, count(*) AS click_count
FROM (SELECT province, (us - us % 5000000) - k * 5000000 AS ws
      FROM (SELECT province, epoch_us(ts) AS us FROM ({src})), range(0, 720) t(k))
GROUP BY ws, province
"""

AD_CLICKS_BY_PROVINCE_SQL = _PROVINCE_SLIDES.format(src="SELECT * FROM ad_clicks")

AD_CLICK_CAP_SQL = f"SELECT user_id, ad_id, province, city, ts FROM ({_RANKED}) WHERE rk <= 100"

AD_BLACKLIST_SQL = f"SELECT user_id, ad_id, day, ts AS blocked_ts, n AS click_count FROM ({_RANKED}) WHERE rk = 101"

AD_CLICKS_CAPPED_BY_PROVINCE_SQL = _PROVINCE_SLIDES.format(src=AD_CLICK_CAP_SQL)

AD_CAP_IMPACT_DAILY_SQL = f"""
SELECT day, province, count(*) AS clicks, count(*) FILTER (WHERE rk <= 100) AS passed_clicks,
       count(*) FILTER (WHERE rk > 100) AS dropped_clicks,
       count(DISTINCT CASE WHEN rk > 100 THEN (user_id, ad_id) END) AS blacklisted_pairs
FROM ({_RANKED}) GROUP BY day, province
"""
