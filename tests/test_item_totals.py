"""Item totals kept by a continuous job, and the ranges by which it knows messages again."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickflow.operators.positions import merged_ranges, ranges_of, unread
from clickflow.plans import feeds, streams
from clickflow.streaming import io, jobs


def _same(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_ranges_cover_exactly_the_offsets(spark):
    pick = random.Random(3)
    offsets = {(p, pick.randrange(60) + (1 << 20) - 30) for p in (0, 1) for _ in range(70)}
    frame = spark.createDataFrame([*offsets, *offsets], "kafka_partition int, kafka_offset long")
    parts = [ranges_of(frame.where(f"kafka_offset % 3 = {k}")) for k in range(3)]
    ranges = merged_ranges(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    rows = [tuple(r) for r in ranges.select("kafka_partition", "first", "last").collect()]
    assert sorted(rows) == sorted(tuple(r) for r in ranges_of(frame).select("kafka_partition", "first", "last").collect())
    assert sorted((p, at) for p, a, b in rows for at in range(a, b + 1)) == sorted(offsets)
    assert not any((p, b + 1) in offsets for p, _, b in rows)
    beyond = spark.createDataFrame([(0, 5), (2, 1 << 20)], frame.schema)
    assert {tuple(r) for r in unread(frame.union(beyond), ranges).collect()} == {(0, 5), (2, 1 << 20)}


def test_a_million_messages_are_one_range(spark):
    messages = spark.range(3_000_000).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
    assert [(r["first"], r["last"]) for r in ranges_of(messages).collect()] == [(0, 2_999_999)]


def test_totals_count_every_message_once(spark, odd_dir, tmp_path):
    messages = spark.read.parquet(f"{odd_dir}/action_messages.parquet")
    landing, totals, bad, checkpoint = (str(tmp_path / n) for n in ("landing", "totals", "bad", "checkpoint"))
    # The job stops after the first part. The second one delivers a fifth of the first part's messages again.
    parts = messages.where("kafka_offset % 2 = 0"), messages.where("kafka_offset % 2 = 1 OR kafka_offset % 5 = 0")
    for part in parts:
        part.orderBy(F.xxhash64("kafka_offset")).repartition(3).write.mode("append").parquet(landing)
        query = jobs.start_item_totals(io.file_stream(spark, landing, messages.schema, max_files_per_trigger=1), totals, bad, checkpoint, available_now=True)
        assert query.awaitTermination(300) and query.exception() is None
    want = streams.item_totals_stream(spark, odd_dir)
    _same(jobs.read_item_totals(spark, totals), want)
    _same(spark.read.parquet(bad), feeds.quarantined_user_actions(spark, odd_dir))
    good = feeds.decode_user_actions(spark, odd_dir)
    assert want.agg(F.sum("purchases")).first()[0] == good.where("contains(behavior, 'buy')").count()
    assert want.count() == good.select("item_id").distinct().count()
