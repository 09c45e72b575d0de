"""Inputs that must not stop or mislead a job: text after a message, times out of range, text files as a stream."""

from __future__ import annotations

import datetime
from clickflow.sources.text import ingest_behavior_lines
from clickflow.streaming import io, jobs

GOOD = '{"userId":1,"itemId":2,"categoryId":3,"behavior":"pv","timestamp":%d}'


def test_csv_times_out_of_range_are_bad_lines(spark):
    lines = spark.createDataFrame([("1,2,3,pv,1511658000",), ("1,2,3,pv,99999999999999999",), ("1,2,3,pv,-9223372036854775808",)], "line string")
    assert [r["bad"] for r in ingest_behavior_lines(lines).collect()] == [False, True, True]


def test_text_files_stream_in_any_session_time_zone(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_text("1.2.3.4 - - 06/05/2024:10:05:03 +0000 GET /a\n1.2.3.4 - - 06/05/2024:12:05:03 +0000 GET /b\n")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = str(tmp_path / "out")
        jobs.start_hot_urls(io.line_stream(spark, str(tmp_path / "in")), out, str(tmp_path / "ck"), available_now=True).awaitTermination(120)
        first = spark.read.parquet(out).selectExpr("min(window_end) AS first").first()["first"]
        assert str(first).startswith("2024-05-06 10:05:05")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
