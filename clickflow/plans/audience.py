"""Who visits, what they buy together, and which ads lead to purchases.

* ``active_visitors``: estimated daily, weekly and monthly visitors, from saved hourly summaries.
* ``ad_purchase_attribution``: clicks per ad, and the purchases that followed them.
* ``also_bought``: for each bought item, the three that most of its buyers also bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_purchase, is_view
from clickflow.operators.baskets import also_bought_items
from clickflow.operators.sequence import fill_forward
from clickflow.operators.sketches import hourly_visitors, visitors_of_periods
from clickflow.plans import ads
from clickflow.session import use_utc
from clickflow.sinks.versions import publish
from clickflow.sources.tables import read_table

#: Days of the periods that active visitors are counted for.
PERIODS = (1, 7, 30)
ALSO_BOUGHT_N = 3


def active_visitors(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Estimated visitors of each day with a view, and of the 7 and 30 days that end with it.

    The hourly summaries are saved at ``path`` (by default in the session's warehouse) in place of earlier ones, and
    all figures come from there.  To add or correct single hours later, use ``sketches.replace_hours``.
    """
    use_utc(spark)
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir')}/hourly_visitors"
    views = read_table(spark, data_dir, "behavior_log").where(is_view("behavior"))
    return visitors_of_periods(publish(hourly_visitors(views), path), PERIODS)


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and clickers per ad, and the purchases and buyers credited to it.

    A purchase is credited to the buyer's last ad click up to its time, however long before; of several ads at that
    time, to the smallest id.  Purchases without such a click form the row without an ad.
    """
    clicks = ads.ad_click_cap(spark, data_dir)
    buys = read_table(spark, data_dir, "behavior_log").where(is_purchase("behavior"))
    # One row per user and time, so that a purchase sees the clicks of its own time.
    moments = clicks.select("user_id", "ts", "ad_id", F.lit(0).alias("bought")).unionByName(
        buys.select("user_id", "ts", F.lit(None).cast("long").alias("ad_id"), F.lit(1).alias("bought"))
    )
    moments = moments.groupBy("user_id", "ts").agg(F.min("ad_id").alias("clicked"), F.sum("bought").alias("bought"))
    credited = fill_forward(moments, ["user_id"], ["ts"], "clicked", "ad_id").where("bought > 0")
    none = F.lit(0).cast("long")
    per_ad = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("clickers"))
    sold = credited.groupBy("ad_id").agg(F.sum("bought").alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    rows = per_ad.withColumns({"purchases": none, "buyers": none}).unionByName(sold.withColumns({"clicks": none, "clickers": none}))
    return rows.groupBy("ad_id").agg(*(F.sum(c).alias(c) for c in ("clicks", "clickers", "purchases", "buyers")))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three other items that the largest numbers of an item's buyers also bought."""
    buys = read_table(spark, data_dir, "behavior_log").where(is_purchase("behavior"))
    return also_bought_items(buys, ALSO_BOUGHT_N).select("item_id", F.col("rank").cast("int").alias("rank"), "also_item_id", "shared_buyers")


# DuckDB statements computing the same results; the tests compare with them.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

#: Exact numbers; the job estimates them.
ACTIVE_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_log WHERE trim(behavior, {_TRIM}) = 'pv')
SELECT d.day, count(DISTINCT user_id) FILTER (WHERE v.day = d.day)::DOUBLE AS visitors_1d,
       count(DISTINCT user_id) FILTER (WHERE v.day > d.day - 7)::DOUBLE AS visitors_7d, count(DISTINCT user_id)::DOUBLE AS visitors_30d
FROM (SELECT DISTINCT day FROM v) d JOIN v ON v.day <= d.day AND v.day > d.day - 30 GROUP BY d.day
"""

AD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH c AS ({ads.AD_CLICK_CAP_SQL}),
m AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM c GROUP BY ALL),
b AS (SELECT user_id, ts FROM behavior_log WHERE contains(behavior, 'buy')),
p AS (SELECT m.ad_id, count(*) AS purchases, count(DISTINCT b.user_id) AS buyers
      FROM b ASOF LEFT JOIN m ON b.user_id = m.user_id AND b.ts >= m.ts GROUP BY m.ad_id),
a AS (SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers FROM c GROUP BY ad_id)
SELECT coalesce(a.ad_id, p.ad_id) AS ad_id, coalesce(clicks, 0) AS clicks, coalesce(clickers, 0) AS clickers,
       coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM a FULL JOIN p ON a.ad_id = p.ad_id
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE contains(behavior, 'buy')),
s AS (SELECT x.item_id, y.item_id AS also_item_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY shared_buyers DESC, also_item_id) AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, also_item_id, shared_buyers FROM r WHERE rank <= 3
"""
