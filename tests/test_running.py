"""Bucketed running totals and the running visitor counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.operators.running import running_total
from clickflow.plans import streams, traffic
from clickflow.sources.tables import ARRIVAL
from tests.tables import ORIGIN, at, secs, write_tables


def test_running_total_equals_one_window(spark):
    rows = [(p, i, (i * 7919) % 13 - 4) for p in ("a", "b", None) for i in range(200)]
    df = spark.createDataFrame(rows, "p string, i long, v long")
    got = running_total(df, ["p"], ["i"], "v", "total", F.floor(F.col("i") / 17))
    want = df.withColumn(
        "total", F.sum("v").over(Window.partitionBy("p").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_visitors_cross_minute_buckets(spark, sf_mid):
    got = traffic.unique_visitors_running(spark, sf_mid)
    views = traffic.views_of(spark, sf_mid)
    assert got.count() == views.count()
    peak = got.groupBy("window_start").agg(F.max("visitors_so_far").alias("visitors"))
    final = traffic.unique_visitors_bitmap(spark, sf_mid).select("window_start", "visitors")
    assert peak.exceptAll(final).count() == 0 and final.exceptAll(peak).count() == 0


def test_arrival_running_visitors_brute_force(spark, tmp_path):
    # Made-up views: repeats, a user returning out of time order, a late view
    # for an hour that has closed, and a non-view row.  Users 1 to 5 have
    # distinct bitmap offsets, so counting users counts offsets.
    rows = [
        (1, 10, 1, "pv", at(100)),
        (2, 10, 1, "pv", at(50)),
        (1, 11, 1, "pv", at(40)),
        (3, 12, 1, " pv", at(3600 + 5)),
        (4, 12, 1, "pv", at(30)),
        (3, 12, 1, "buy", at(3600 + 6)),
        (5, 12, 1, "pv", at(3600 + 7)),
        (3, 13, 1, "pv", at(3600 + 1)),
        (3, 13, 1, "pv", at(3600 + 1)),
    ]
    folder = write_tables(tmp_path, behavior_log=rows)
    got = streams.unique_visitors_running_stream(spark, folder).orderBy("ts", "user_id").collect()
    # Arrival order with the late view (user 4, hour already closed) left out.
    seen: dict = {}
    expected = []
    admitted_max = None
    for user, _item, _cat, behavior, ts in rows:
        late_hour = admitted_max is not None and ts.floor("h") + pd.Timedelta(hours=1) <= admitted_max
        admitted_max = ts if admitted_max is None else max(admitted_max, ts)
        if behavior.strip() != "pv" or late_hour:
            continue
        hour = ts.floor("h")
        seen.setdefault(hour, set()).add(user)
        expected.append((ts, user, len(seen[hour])))
    assert sorted((secs(r.ts), r.user_id, r.visitors_so_far) for r in got) == sorted(
        ((ts - ORIGIN).total_seconds(), u, n) for ts, u, n in expected
    )
    assert ARRIVAL not in streams.unique_visitors_running_stream(spark, folder).columns
