"""Readers: Parquet tables, headerless text logs and topic messages."""

from clickflow.sources.tables import ARRIVAL, read_table, with_arrival

__all__ = ["ARRIVAL", "read_table", "with_arrival"]
