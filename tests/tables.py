"""Small hand-built tables written as Parquet, so that row order is arrival order."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

#: A window-aligned origin: 2024-05-06 00:00:00 UTC.
ORIGIN = pd.Timestamp("2024-05-06 00:00:00", tz="UTC")

SCHEMAS = {
    "behavior_log": pa.schema(
        [("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()), ("behavior", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]
    ),
    "login_log": pa.schema([("user_id", pa.int64()), ("ip", pa.string()), ("event_type", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]),
    "ad_clicks": pa.schema(
        [("user_id", pa.int64()), ("ad_id", pa.int64()), ("province", pa.string()), ("city", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]
    ),
    "order_log": pa.schema([("order_id", pa.int64()), ("event_type", pa.string()), ("tx_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]),
    "receipt_log": pa.schema([("tx_id", pa.string()), ("pay_channel", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]),
    "access_log": pa.schema([("line", pa.string())]),
    "action_messages": pa.schema(
        [("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()), ("kafka_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())]
    ),
    "marketing_events": pa.schema([("user_id", pa.string()), ("behavior", pa.string()), ("channel", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))]),
}


def at(seconds: float) -> pd.Timestamp:
    return ORIGIN + pd.Timedelta(seconds=seconds)


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write each list of row tuples as ``<name>.parquet`` below ``folder``."""
    folder = str(folder)
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        cols = list(zip(*rows, strict=True)) if rows else [[] for _ in schema.names]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema, strict=True)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def secs(ts) -> float:
    """Seconds of a collected timestamp after the origin."""
    return (pd.Timestamp(ts).tz_localize("UTC") if pd.Timestamp(ts).tzinfo is None else pd.Timestamp(ts)).timestamp() - ORIGIN.timestamp()
