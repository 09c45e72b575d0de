"""Every writer is read back, also after a repeated run; topic records keep their positions."""

from __future__ import annotations

import json

from clickflow.plans import feeds
from clickflow.sinks import export, tables
from clickflow.sinks.versions import read_published
from clickflow.streaming import io
from tests.tables import at, write_tables


def time(seconds):
    return at(seconds).to_pydatetime()


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_partitions_in_new_rows_are_replaced_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    save = lambda rows: tables.replace_partitions(spark.createDataFrame(rows, "day long, n long"), path, ["day"])
    save([(1, 10), (1, 11), (2, 20)])
    save([(1, 12)])
    save([(1, 12)])
    assert rows_of(spark.read.parquet(path).select("day", "n")) == [(1, 12), (2, 20)]


def test_rows_are_routed_by_quality_and_status(spark, tmp_path):
    parsed = spark.createDataFrame([(1, True), (2, False), (3, False)], "n long, bad boolean")
    statuses = spark.createDataFrame([(1, "paid"), (2, "timeout")], "n long, status string")
    for _ in range(2):
        tables.write_split(parsed, str(tmp_path / "split"))
        tables.write_by_status(statuses, str(tmp_path / "status"))
    assert rows_of(spark.read.parquet(str(tmp_path / "split/quality=good"))) == [(2,), (3,)]
    assert rows_of(spark.read.parquet(str(tmp_path / "split/quality=bad"))) == [(1,)]
    assert rows_of(spark.read.parquet(str(tmp_path / "status/status=timeout"))) == [(2,)]


def test_a_retried_batch_replaces_its_own_rows(spark, tmp_path):
    kept, other = str(tmp_path / "kept"), str(tmp_path / "other")
    batch = lambda *rows: spark.createDataFrame(rows, "n long, kind string")
    write = io.route_batches({"kept": kept, "other": other}, "kind")
    write(batch((1, "kept"), (2, "other")), 0)
    write(batch((3, "kept")), 1)
    write(batch((4, "kept"), (2, "other")), 0)
    assert rows_of(spark.read.parquet(kept).select("n", "batch")) == [(3, 1), (4, 0)]
    assert rows_of(spark.read.parquet(other).select("n", "batch")) == [(2, 0)]


def test_exported_lines_and_messages_are_read_back(spark, tmp_path):
    folder = write_tables(tmp_path, behavior_log=[(1, 2, 3, "pv", at(0)), (4, 5, None, "buy", at(1))])
    for _ in range(2):
        export.write_lines(feeds.export_behavior_csv(spark, folder), str(tmp_path / "lines"))
        export.write_topic_folder(feeds.export_actions_json(spark, folder), str(tmp_path / "topic"))
    lines = rows_of(spark.read.text(str(tmp_path / "lines")))
    assert [line[: line.rindex(",")] for (line,) in lines] == ["1,2,3,pv", "4,5,,buy"]
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert dict(topic.dtypes) == {"key": "binary", "value": "binary"} and topic.where("key IS NOT NULL").isEmpty()
    assert sorted(json.loads(bytes(r["value"]))["itemId"] for r in topic.collect()) == [2, 5]


def test_saved_purchase_leaderboards_hold_only_the_last_run(spark, tmp_path):
    path = str(tmp_path / "table")
    ranked = spark.createDataFrame([(time(0), time(3600), 1, 5, 9), (time(300), time(3900), 1, 6, 4)], "window_start timestamp, window_end timestamp, rank int, item_id long, buy_count long")
    tables.save_purchase_counts(ranked, path)
    tables.save_purchase_counts(ranked.where("item_id = 6"), path)
    assert [(r["item_id"], r["buy_count"]) for r in read_published(spark, path).collect()] == [(6, 4)]
