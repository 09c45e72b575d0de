"""Exporting behaviour rows in the feeder formats: CSV lines and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def behavior_csv_lines(behavior: DataFrame) -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_seconds``; nulls as empty fields, no quoting."""
    line = F.concat_ws(
        ",",
        _text(F.col("user_id")),
        _text(F.col("item_id")),
        _text(F.col("category_id")),
        _text(F.col("behavior")),
        _text(F.unix_seconds("ts")),
    )
    return behavior.select(line.alias("line"))


def action_messages_json(behavior: DataFrame) -> DataFrame:
    """``{"userId":..,"itemId":..,"categoryId":..,"behavior":..,"timestamp":ms}`` per row.

    Keys in that order, no spaces, nulls written as ``null``.
    """
    doc = F.struct(
        F.col("user_id").alias("userId"),
        F.col("item_id").alias("itemId"),
        F.col("category_id").alias("categoryId"),
        F.col("behavior").alias("behavior"),
        F.unix_millis("ts").alias("timestamp"),
    )
    return behavior.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """A folder of text files, one line per row."""
    lines.select("line").write.mode("overwrite").text(path)


def write_topic_folder(messages: DataFrame, path: str) -> None:
    """Keyless messages in the Kafka sink layout (``key``, ``value``) as a folder."""
    messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")).write.mode(
        "overwrite"
    ).parquet(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyless messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
