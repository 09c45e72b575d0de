"""Time expressions: epoch conversions, UTC days and rendered window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch; independent of the session time zone."""
    return F.unix_micros(col_of(ts))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a ``date``."""
    secs = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def bound_text(ts: Column | str) -> Column:
    """Render a window bound as ``YYYY-MM-DD HH:MM:SS.0`` (needs a UTC session)."""
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss.S")
