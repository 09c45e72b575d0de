"""What visitors, buyers and devices did one after another.

* ``client_visits``: requests grouped into visits, with pauses of up to 30 minutes.
* ``item_conversion``: viewers of an item who put it in the cart or bought it afterwards.
* ``install_funnel_by_channel``: devices that clicked, downloaded, installed and uninstalled, in that order.
* ``account_risk_daily``: alerts per user and day, with the logins and purchases that followed.
* ``visitor_retention``: visitors of each first day who came back on later days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.events import is_purchase, is_view, strip
from clickflow.operators.visits import VISIT_PAUSE_S, request_spans, visits
from clickflow.plans import ads, logins
from clickflow.plans.feeds import PARSE_ACCESS_LOG_SQL, parse_access_log
from clickflow.session import use_utc
from clickflow.sources.tables import ARRIVAL, read_table


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client address, whatever the order in which the lines arrived."""
    return visits(request_spans(parse_access_log(spark, data_dir), VISIT_PAUSE_S), VISIT_PAUSE_S)


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per item, and those who carted or bought it at or after their first view.

    Each user's actions on an item are reduced to three times before the shuffle, so viral items and busy users cost
    no more than others.
    """
    log = read_table(spark, data_dir, "behavior_log")
    time = lambda pick, condition: pick(F.when(condition, F.col("ts")))
    users = log.groupBy("item_id", "user_id").agg(
        time(F.min, is_view("behavior")).alias("viewed"),
        time(F.max, strip("behavior") == F.lit("cart")).alias("carted"),
        time(F.max, is_purchase("behavior")).alias("bought"),
    )
    after = lambda step: F.count_if(F.col(step) >= F.col("viewed"))
    items = users.where("viewed IS NOT NULL").groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), after("carted").alias("cart_users"), after("bought").alias("buyers"))
    return items.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def ordered_steps(events: DataFrame, key: str, step: str, steps: list[str]) -> DataFrame:
    """Add a column per step: the time of the key's first such event at or after its previous step, or null.

    All steps are looked up in one partitioning by the key, so the events are shuffled once for any number of steps.
    """
    own = Window.partitionBy(key)
    after: Column = F.lit(True)
    for name in steps:
        events = events.withColumn(name.lower(), F.min(F.when((F.col(step) == name) & after, F.col("ts"))).over(own))
        after = F.col("ts") >= F.col(name.lower())
    return events


def install_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per channel of their first click, and how many of them reached each further step."""
    steps = ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"]
    events = read_table(spark, data_dir, "marketing_events", arrival=True).where(F.col("behavior").isin(steps))
    click = F.when(F.col("behavior") == "CLICK", F.struct("ts", ARRIVAL, "channel"))
    devices = ordered_steps(events, "user_id", "behavior", steps).groupBy("user_id").agg(F.min(click).alias("first"), *(F.first(s.lower()).alias(s.lower()) for s in steps))
    names = ["clicked", "downloaded", "installed", "uninstalled"]
    return (
        devices.where("click IS NOT NULL")
        .groupBy(F.col("first.channel").alias("channel"))
        .agg(*(F.count(s.lower()).alias(n) for s, n in zip(steps, names, strict=True)))
    )


def account_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login warnings and blocked ads per user and UTC day, with later logins and purchases of that day."""
    warnings = logins.login_fail_bursts(spark, data_dir).select("user_id", F.col("first_fail_ts").alias("ts"), F.lit(1).alias("login"), F.lit(0).alias("ad"))
    blocked = ads.ad_blacklist(spark, data_dir).select("user_id", F.col("blocked_ts").alias("ts"), F.lit(0).alias("login"), F.lit(1).alias("ad"))
    day = F.to_date("ts").alias("day")
    alerts = warnings.unionByName(blocked).groupBy("user_id", day).agg(F.min("ts").alias("first_alert_ts"), F.sum("login").alias("login_warnings"), F.sum("ad").alias("blocked_ads"))
    good = read_table(spark, data_dir, "login_log").where(strip("event_type") == F.lit("success"))
    buys = read_table(spark, data_dir, "behavior_log").where(is_purchase("behavior"))
    out = alerts
    for rows, name in ((good, "logins_after"), (buys, "purchases_after")):
        # Reduced to one row per second, so that a user with very many events adds few rows to the join.
        rows = rows.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("ts"))
        later = alerts.select("user_id", "day", "first_alert_ts").join(rows, ["user_id", "day"]).where("ts > first_alert_ts")
        out = out.join(later.groupBy("user_id", "day").agg(F.sum("n").alias(name)), ["user_id", "day"], "left").fillna(0, [name])
    return out.select("user_id", "day", "first_alert_ts", "login_warnings", "blocked_ads", "logins_after", "purchases_after")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per first day and number of days since, and their share of all visitors of that first day."""
    use_utc(spark)
    days = read_table(spark, data_dir, "behavior_log").where(is_view("behavior")).select("user_id", F.to_date("ts").alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("new_visitors", new).withColumn("share", F.col("visitors") / F.col("new_visitors"))


# DuckDB statements computing the same results; the tests compare with them.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CLIENT_VISITS_SQL = f"""
WITH r AS (SELECT ip, ts, url FROM ({PARSE_ACCESS_LOG_SQL})),
s AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) <= 1800000000 THEN 0 ELSE 1 END AS new FROM r),
v AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY ts) AS n FROM s)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests,
       arg_min(url, (epoch_us(ts), url)) AS entry_url, arg_min(url, (-epoch_us(ts), url)) AS exit_url
FROM v GROUP BY ip, n
"""

ITEM_CONVERSION_SQL = f"""
WITH u AS (
  SELECT item_id, user_id, min(ts) FILTER (WHERE trim(behavior, {_TRIM}) = 'pv') AS v,
         max(ts) FILTER (WHERE trim(behavior, {_TRIM}) = 'cart') AS c, max(ts) FILTER (WHERE contains(behavior, 'buy')) AS b
  FROM behavior_log GROUP BY item_id, user_id)
SELECT item_id, count(*) AS viewers, count(*) FILTER (WHERE c >= v) AS cart_users, count(*) FILTER (WHERE b >= v) AS buyers,
       count(*) FILTER (WHERE b >= v) / count(*) AS conversion
FROM u WHERE v IS NOT NULL GROUP BY item_id
"""

_NEXT_STEP = "(SELECT min(m.ts) FROM m WHERE m.user_id = p.user_id AND m.behavior = '{step}' AND m.ts >= p.{after})"

INSTALL_FUNNEL_BY_CHANNEL_SQL = f"""
WITH m AS (SELECT *, row_number() OVER () AS seq FROM marketing_events),
c AS (SELECT user_id, min(ts) AS t1, arg_min_null(channel, (ts, seq)) AS channel FROM m WHERE behavior = 'CLICK' GROUP BY user_id),
d AS (SELECT *, {_NEXT_STEP.format(step="DOWNLOAD", after="t1")} AS t2 FROM c p),
i AS (SELECT *, {_NEXT_STEP.format(step="INSTALL", after="t2")} AS t3 FROM d p),
u AS (SELECT *, {_NEXT_STEP.format(step="UNINSTALL", after="t3")} AS t4 FROM i p)
SELECT channel, count(t1) AS clicked, count(t2) AS downloaded, count(t3) AS installed, count(t4) AS uninstalled FROM u GROUP BY channel
"""

ACCOUNT_RISK_DAILY_SQL = f"""
WITH a AS (
  SELECT user_id, CAST(ts AS DATE) AS day, min(ts) AS first_alert_ts, sum(l)::BIGINT AS login_warnings, sum(b)::BIGINT AS blocked_ads
  FROM (SELECT user_id, first_fail_ts AS ts, 1 AS l, 0 AS b FROM ({logins.LOGIN_FAIL_BURSTS_SQL})
        UNION ALL SELECT user_id, blocked_ts, 0, 1 FROM ({ads.AD_BLACKLIST_SQL}))
  GROUP BY user_id, CAST(ts AS DATE))
SELECT *, (SELECT count(*) FROM login_log g WHERE g.user_id = a.user_id AND trim(g.event_type, {_TRIM}) = 'success'
             AND CAST(g.ts AS DATE) = a.day AND g.ts > a.first_alert_ts) AS logins_after,
       (SELECT count(*) FROM behavior_log g WHERE g.user_id = a.user_id AND contains(g.behavior, 'buy')
             AND CAST(g.ts AS DATE) = a.day AND g.ts > a.first_alert_ts) AS purchases_after
FROM a
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM behavior_log WHERE trim(behavior, {_TRIM}) = 'pv'),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, date_diff('day', first_day, day) AS days_later, count(*) AS visitors FROM f GROUP BY ALL),
n AS (SELECT first_day, visitors AS new_visitors FROM c WHERE days_later = 0)
SELECT first_day, days_later, visitors, new_visitors, visitors / new_visitors AS share FROM c JOIN n USING (first_day)
"""
