"""Parsing headerless text logs into typed rows.

Every parser keeps bad lines apart instead of dropping them: it returns one
row per input line with the typed fields, the raw ``line`` and a boolean
``bad`` flag.  ``good_rows`` and ``bad_rows`` split that result; writing it
once with ``partitionBy("bad")`` keeps both in a single pass over the input.
Fields are bound by position, trimmed of surrounding white space, and numbers
are read with ``try_cast`` so that a malformed field flags the line rather
than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.events import strip

#: Layout of the access log: ``IP - USER dd/MM/yyyy:HH:mm:ss ZONE METHOD URL``.
ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
ACCESS_MIN_FIELDS = 7


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("bad")).drop("bad", "line")


def bad_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad")).select("line")


def parse_access_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse web access lines.

    A line is trimmed, then split on single spaces.  Field 0 is the ip, 2 the
    user name, 3 the UTC time, 5 the method and 6 the url; the zone (field 4)
    is ignored because the clock field is already UTC.  Lines with fewer than
    7 fields or an unparseable or impossible time are bad.  Columns named in
    ``keep`` pass through unchanged.
    """
    text = strip(F.col(line_col))
    parts = F.split(text, " ")
    ts = F.try_to_timestamp(F.get(parts, 3), F.lit(ACCESS_TIME_FORMAT))
    enough = F.size(parts) >= ACCESS_MIN_FIELDS
    bad = ~enough | ts.isNull()
    return lines.select(
        F.when(~bad, F.get(parts, 0)).alias("ip"),
        F.when(~bad, F.get(parts, 2)).alias("user_name"),
        F.when(~bad, ts).alias("ts"),
        F.when(~bad, F.get(parts, 5)).alias("method"),
        F.when(~bad, F.get(parts, 6)).alias("url"),
        F.col(line_col).alias("line"),
        bad.alias("bad"),
        *keep,
    )


def _int_field(field: Column, type_name: str) -> Column:
    """An integer field: digits with an optional sign, trimmed; else null."""
    return F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast(type_name))


#: The largest epoch second that a timestamp holds.
MAX_EPOCH_S = 9_223_372_036_854


def parse_csv_lines(
    lines: DataFrame,
    fields: Sequence[tuple[str, str, bool]],
    line_col: str = "line",
) -> DataFrame:
    """Parse headerless comma-separated lines with a fixed field list.

    ``fields`` holds ``(name, kind, required)`` in wire order, where kind is
    ``string``, ``int``, ``bigint`` or ``epoch_s`` (whole seconds, read as a
    UTC timestamp).  Every field is trimmed.  A line is bad when its field
    count differs, or when a required or numeric field is empty or not an
    integer.  Text fields keep the empty string as it is.
    """
    parts = F.split(F.col(line_col), ",", -1)
    cols: list[Column] = []
    checks: list[Column] = [F.size(parts) == F.lit(len(fields))]
    for i, (name, kind, required) in enumerate(fields):
        raw = strip(F.get(parts, i))
        if kind == "string":
            value = F.coalesce(raw, F.lit(""))
            if required:
                checks.append(F.coalesce(raw != F.lit(""), F.lit(False)))
        elif kind in ("int", "bigint"):
            value = _int_field(raw, kind)
            checks.append(value.isNotNull())
        elif kind == "epoch_s":
            secs = _int_field(raw, "bigint")
            held = secs.between(-MAX_EPOCH_S, MAX_EPOCH_S)
            checks.append(held)
            value = F.timestamp_seconds(F.when(held, secs))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
        cols.append(value)
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(
        *[F.when(ok, v).alias(name) for v, (name, _, _) in zip(cols, fields, strict=True)],
        F.col(line_col).alias("line"),
        (~ok).alias("bad"),
    )


#: Wire layouts of the headerless CSV logs: (name, kind, required).
BEHAVIOR_FIELDS = (
    ("user_id", "bigint", True),
    ("item_id", "bigint", True),
    ("category_id", "int", True),
    ("behavior", "string", False),
    ("ts", "epoch_s", True),
)
AD_CLICK_FIELDS = (
    ("user_id", "bigint", True),
    ("ad_id", "bigint", True),
    ("province", "string", False),
    ("city", "string", False),
    ("ts", "epoch_s", True),
)
LOGIN_FIELDS = (
    ("user_id", "bigint", True),
    ("ip", "string", False),
    ("event_type", "string", False),
    ("ts", "epoch_s", True),
)
ORDER_FIELDS = (
    ("order_id", "bigint", True),
    ("event_type", "string", False),
    ("tx_id", "string", False),
    ("ts", "epoch_s", True),
)
RECEIPT_FIELDS = (
    ("tx_id", "string", False),
    ("pay_channel", "string", False),
    ("ts", "epoch_s", True),
)


def ingest_behavior_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Behaviour CSV: user_id, item_id, category_id, behavior, epoch seconds."""
    return parse_csv_lines(lines, BEHAVIOR_FIELDS, line_col)


def ingest_ad_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ad-click CSV: user_id, ad_id, province, city, epoch seconds."""
    return parse_csv_lines(lines, AD_CLICK_FIELDS, line_col)


def ingest_login_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Login CSV: user_id, ip, event_type, epoch seconds."""
    return parse_csv_lines(lines, LOGIN_FIELDS, line_col)


def ingest_order_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Order CSV: order_id, event_type, tx_id (empty on creates), epoch seconds."""
    return parse_csv_lines(lines, ORDER_FIELDS, line_col)


def ingest_receipt_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Receipt CSV: tx_id, pay_channel, epoch seconds."""
    return parse_csv_lines(lines, RECEIPT_FIELDS, line_col)


def read_lines(spark, path: str) -> DataFrame:
    """A folder or file of text lines as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
