"""How late the events of each log arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.timefmt import MICROS_PER_SECOND
from clickflow.operators.arrival import MAX_BEFORE, with_max_before
from clickflow.plans.feeds import PARSE_ACCESS_LOG_SQL
from clickflow.plans.streams import LOGIN_DELAY_S, ORDERED, PURCHASE_DELAY_S, RECEIPT_DELAY_S, URL_DELAY_S
from clickflow.session import use_utc
from clickflow.sources.messages import decode_actions, good_actions
from clickflow.sources.tables import ARRIVAL, read_table
from clickflow.sources.text import good_rows, parse_access_lines

#: How far events of each log may lag behind the latest one before the continuous jobs treat them as late.
ALLOWED_S = {
    "behavior_log": ORDERED,
    "action_messages": PURCHASE_DELAY_S,
    "access_log": URL_DELAY_S,
    "login_log": LOGIN_DELAY_S,
    "marketing_events": ORDERED,
    "ad_clicks": ORDERED,
    "order_log": ORDERED,
    "receipt_log": RECEIPT_DELAY_S,
}


def late_events(events: DataFrame, allowed_s: float) -> DataFrame:
    """(day, events, late_events, max_delay_s) of events with ts and arrival; see ``late_event_audit``."""
    delay = F.col(MAX_BEFORE) - F.unix_micros("ts")
    rows = with_max_before(events.select("ts", ARRIVAL)).select(F.to_date("ts").alias("day"), F.greatest(delay, F.lit(0)).alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > int(allowed_s * MICROS_PER_SECOND)).alias("late_events"),
        (F.coalesce(F.max("delay"), F.lit(0)) / MICROS_PER_SECOND).alias("max_delay_s"),
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and UTC day: its events, those that came later than allowed, and the longest delay.

    An event's delay is how far it lies behind the latest event that arrived before it. Lines and messages that
    can't be read are left out, and a redelivered message counts where it came first.
    """
    use_utc(spark)
    readers = {"action_messages": lambda t: good_actions(decode_actions(t)), "access_log": lambda t: good_rows(parse_access_lines(t, keep=[ARRIVAL]))}
    parts = []
    for name, allowed in ALLOWED_S.items():
        table = read_table(spark, data_dir, name, arrival=True)
        events = readers[name](table) if name in readers else table
        parts.append(late_events(events, allowed).select(F.lit(name).alias("source"), "day", "events", "late_events", "max_delay_s"))
    return reduce(DataFrame.unionByName, parts)


def _audit_sql(name: str, rows: str) -> str:
    return f"""
SELECT '{name}' AS source, CAST(ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE m - epoch_us(ts) > {int(ALLOWED_S[name] * MICROS_PER_SECOND)}) AS late_events,
       greatest(coalesce(max(m - epoch_us(ts)), 0), 0) / 1000000 AS max_delay_s
FROM (SELECT ts, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM (SELECT ts, row_number() OVER () AS seq FROM {rows}))
GROUP BY day"""


# DuckDB statement computing the same result for all logs but the message topic, whose decoding it can't express.
LATE_EVENT_AUDIT_SQL = "\nUNION ALL".join(_audit_sql(name, f"({PARSE_ACCESS_LOG_SQL})" if name == "access_log" else name) for name in ALLOWED_S if name != "action_messages")
