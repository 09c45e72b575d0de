"""Failed-login detection.

A fail is a login whose event type is ``fail`` after trimming; ``FAIL``,
``locked``, ``success`` and null are not.  A user's events are ordered by
time, equal times by arrival, and repeated rows are separate events.

* ``consecutive_login_fails``: a fail directly after a fail less than 2 s
  earlier (pairs overlap); the ``_unbounded`` form drops the time bound.
* ``login_fail_pattern``: the same pairs with both ips, as a two-step
  fail-then-next-fail pattern.
* ``login_fail_bursts``: 2-second bursts anchored at their first fail that no
  other login interrupts, with at least two fails.
* ``login_fail_burst_heads``: bursts over fails only; the opening event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_login_fail
from clickflow.operators.patterns import adjacent_pairs, anchored_bursts
from clickflow.session import use_utc
from clickflow.sources.tables import read_table

WITHIN_S = 2


def logins_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "login_log", arrival=True)


def consecutive_fails_of(logins: DataFrame, within_s: float | None = WITHIN_S) -> DataFrame:
    pairs = adjacent_pairs(logins, "user_id", is_login_fail("event_type"), within_s)
    return pairs.select("user_id", F.col("prev_ts").alias("first_fail_ts"), F.col("ts").alias("last_fail_ts"))


def fail_pattern_of(logins: DataFrame, within_s: float | None = WITHIN_S) -> DataFrame:
    pairs = adjacent_pairs(logins, "user_id", is_login_fail("event_type"), within_s, carry=["ip"])
    return pairs.select(
        "user_id",
        F.col("prev_ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        F.col("prev_ip").alias("first_ip"),
        F.col("ip").alias("last_ip"),
    )


def fail_bursts_of(logins: DataFrame, within_s: float = WITHIN_S) -> DataFrame:
    bursts = anchored_bursts(logins, "user_id", is_login_fail("event_type"), within_s, interrupted_by_others=True)
    return bursts.select("user_id", F.col("first_ts").alias("first_fail_ts"), F.col("last_ts").alias("last_fail_ts"), "fail_count")


def fail_burst_heads_of(logins: DataFrame, within_s: float = WITHIN_S) -> DataFrame:
    bursts = anchored_bursts(logins, "user_id", is_login_fail("event_type"), within_s, interrupted_by_others=False)
    return bursts.select("user_id", "ip", "event_type", "ts")


def consecutive_login_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fail directly after another fail less than 2 seconds earlier."""
    return consecutive_fails_of(logins_of(spark, data_dir))


def consecutive_login_fails_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fail directly after another fail, however far apart."""
    return consecutive_fails_of(logins_of(spark, data_dir), None)


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail whose very next event is a fail within 2 seconds, with both ips."""
    return fail_pattern_of(logins_of(spark, data_dir))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uninterrupted 2-second bursts of two or more fails."""
    return fail_bursts_of(logins_of(spark, data_dir))


def login_fail_burst_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening fail of every 2-second burst of two or more fails."""
    return fail_burst_heads_of(logins_of(spark, data_dir))


# DuckDB statements computing the same results; the tests compare with them.
# Arrival order is the row position in the file.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_SEQ = f"""
  SELECT user_id, ip, event_type, ts, seq, coalesce(trim(event_type, {_TRIM}) = 'fail', false) AS f,
         lag(ts) OVER w AS pts, lag(ip) OVER w AS pip,
         coalesce(lag(coalesce(trim(event_type, {_TRIM}) = 'fail', false)) OVER w, false) AS pf
  FROM (SELECT *, row_number() OVER () AS seq FROM login_log)
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
"""

CONSECUTIVE_LOGIN_FAILS_SQL = f"""
SELECT user_id, pts AS first_fail_ts, ts AS last_fail_ts FROM ({_SEQ})
WHERE f AND pf AND epoch_us(ts) - epoch_us(pts) < 2000000
"""

CONSECUTIVE_LOGIN_FAILS_UNBOUNDED_SQL = f"""
SELECT user_id, pts AS first_fail_ts, ts AS last_fail_ts FROM ({_SEQ}) WHERE f AND pf
"""

LOGIN_FAIL_PATTERN_SQL = f"""
SELECT user_id, pts AS first_fail_ts, ts AS last_fail_ts, pip AS first_ip, ip AS last_ip FROM ({_SEQ})
WHERE f AND pf AND epoch_us(ts) - epoch_us(pts) < 2000000
"""

# Bursts by a recursive walk over each user's events in order.
_BURST_WALK = """
WITH RECURSIVE ev AS (
  SELECT user_id, ip, event_type, ts, epoch_us(ts) AS us, f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n
  FROM ({seq}) {member_filter}
),
walk(user_id, n, t0, head_n, cnt, last_us, done_t0, done_head, done_cnt, done_last) AS (
  SELECT user_id, n, CASE WHEN f THEN us END, CASE WHEN f THEN n END, CASE WHEN f THEN 1 ELSE 0 END,
         CASE WHEN f THEN us END, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM ev WHERE n = 1
  UNION ALL
  SELECT e.user_id, e.n,
    CASE WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND e.f THEN w.t0
         WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND NOT e.f THEN NULL
         WHEN e.f THEN e.us ELSE NULL END,
    CASE WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND e.f THEN w.head_n
         WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND NOT e.f THEN NULL
         WHEN e.f THEN e.n ELSE NULL END,
    CASE WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND e.f THEN w.cnt + 1
         WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND NOT e.f THEN 0
         WHEN e.f THEN 1 ELSE 0 END,
    CASE WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND e.f THEN e.us
         WHEN w.t0 IS NOT NULL AND e.us <= w.t0 + 2000000 AND NOT e.f THEN NULL
         WHEN e.f THEN e.us ELSE NULL END,
    CASE WHEN w.t0 IS NOT NULL AND e.us > w.t0 + 2000000 THEN w.t0 END,
    CASE WHEN w.t0 IS NOT NULL AND e.us > w.t0 + 2000000 THEN w.head_n END,
    CASE WHEN w.t0 IS NOT NULL AND e.us > w.t0 + 2000000 THEN w.cnt END,
    CASE WHEN w.t0 IS NOT NULL AND e.us > w.t0 + 2000000 THEN w.last_us END
  FROM walk w JOIN ev e ON e.user_id = w.user_id AND e.n = w.n + 1
),
closed AS (
  SELECT user_id, done_t0 AS t0, done_head AS head_n, done_cnt AS cnt, done_last AS last_us FROM walk WHERE done_t0 IS NOT NULL
  UNION ALL
  SELECT w.user_id, w.t0, w.head_n, w.cnt, w.last_us FROM walk w
  JOIN (SELECT user_id, max(n) AS n FROM ev GROUP BY user_id) m ON m.user_id = w.user_id AND m.n = w.n
  WHERE w.t0 IS NOT NULL
)
"""

LOGIN_FAIL_BURSTS_SQL = _BURST_WALK.format(seq=_SEQ, member_filter="") + """
SELECT user_id, make_timestamp(t0) AS first_fail_ts, make_timestamp(last_us) AS last_fail_ts, cnt AS fail_count
FROM closed WHERE cnt >= 2
"""

LOGIN_FAIL_BURST_HEADS_SQL = _BURST_WALK.format(seq=_SEQ, member_filter="WHERE f") + """
SELECT e.user_id, e.ip, e.event_type, e.ts FROM closed c JOIN ev e ON e.user_id = c.user_id AND e.n = c.head_n
WHERE c.cnt >= 2
"""
