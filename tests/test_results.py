"""Saved result tables and the continuous visits, read back after repeated and disordered runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickflow.plans import journeys, results
from clickflow.sinks.versions import publish, read_published
from clickflow.sources.text import good_rows, parse_access_lines
from clickflow.streaming import io, jobs
from tests.tables import at, write_tables


def test_published_tables_are_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n long, kind string")
    publish(rows, path, partition_by=["kind"])
    publish(rows.where("n = 2"), path, partition_by=["kind"])
    assert [tuple(r) for r in read_published(spark, path).collect()] == [(2, "b")]
    publish(rows.where("n > 5"), path, partition_by=["kind"])
    assert read_published(spark, path).count() == 0 and read_published(spark, path).columns == ["n", "kind"]


def test_a_failed_run_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert read_published(spark, path).count() == 3


def test_result_tables_can_be_published_again(spark, sf_small, odd_dir, tmp_path):
    folder = str(tmp_path)
    results.publish_result_tables(spark, odd_dir, folder).count()
    first = {tuple(r) for r in results.publish_result_tables(spark, sf_small, folder).collect()}
    again = results.publish_result_tables(spark, sf_small, folder)
    assert {tuple(r) for r in again.collect()} == first
    for name in {r[0] for r in first}:
        assert read_published(spark, f"{folder}/{name}").count() == sum(r[2] for r in first if r[0] == name)
    assert {r[0] for r in first} >= {"purchase_counts", "visitor_counts", "paid", "timeout", "matched", "unmatched_pay", "unmatched_receipt"}
    counts = read_published(spark, f"{folder}/purchase_counts")
    assert counts.columns == ["item_id", "buy_count", "create_date"]
    assert read_published(spark, f"{folder}/{results.UNDECODABLE}").columns == ["kafka_partition", "kafka_offset", "value"]


def test_late_lines_correct_the_visits(spark, sf_small, tmp_path):
    lines = [r["line"] for r in spark.read.parquet(f"{sf_small}/access_log.parquet").collect()]
    random.Random(1).shuffle(lines)
    landing, spans, bad, checkpoint = (str(tmp_path / n) for n in ("landing", "spans", "bad", "checkpoint"))
    # The job stops after the first half and goes on from its checkpoint.
    for half in (lines[::2], lines[1::2]):
        spark.createDataFrame([(x,) for x in half], "line string").repartition(3).write.mode("append").text(landing)
        query = jobs.start_client_visits(io.line_stream(spark, landing, max_files_per_trigger=1), spans, bad, checkpoint, available_now=True)
        assert query.awaitTermination(300)
        assert query.exception() is None
    want = journeys.client_visits(spark, sf_small)
    got = jobs.read_client_visits(spark, spans).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    parsed = parse_access_lines(spark.read.parquet(f"{sf_small}/access_log.parquet"))
    assert got.agg(F.sum("requests")).first()[0] == good_rows(parsed).count()
    assert spark.read.parquet(bad).count() == parsed.where("bad").count()


def test_steps_of_the_funnel_count_in_order(spark, tmp_path):
    events = [
        ("a", "DOWNLOAD", "x", at(0)),
        ("a", "CLICK", None, at(5)),
        ("a", "CLICK", "y", at(5)),
        ("a", "INSTALL", "x", at(6)),
        ("a", "DOWNLOAD", "z", at(7)),
        ("b", "CLICK", "x", at(1)),
        ("b", "DOWNLOAD", "x", at(1)),
        ("b", "INSTALL", "x", at(1)),
        ("b", "UNINSTALL", "x", at(0)),
        ("c", "INSTALL", "x", at(0)),
        ("d", "click", "x", at(0)),
    ]
    folder = write_tables(tmp_path, marketing_events=events)
    got = {tuple(r) for r in journeys.install_funnel_by_channel(spark, folder).collect()}
    assert got == {(None, 1, 1, 0, 0), ("x", 1, 1, 1, 0)}


def test_the_funnel_shuffles_its_events_once(spark, sf_small):
    plan = journeys.install_funnel_by_channel(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1 and plan.count("Exchange hashpartitioning(") == 2
