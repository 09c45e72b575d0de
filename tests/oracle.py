"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "behavior_log",
    "action_messages",
    "access_log",
    "login_log",
    "marketing_events",
    "ad_clicks",
    "order_log",
    "receipt_log",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _scalar(v):
    """Dates as epoch microseconds, so that date and timestamp columns compare."""
    if isinstance(v, datetime.datetime):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, datetime.date):
        return int(pd.Timestamp(v).value // 1000)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            out[c] = out[c].astype("object")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(9).astype("object")
        else:
            out[c] = s.map(_scalar).astype("object")
    out = out.where(out.notna(), None)
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    norm = _normalise(df)
    rows = [tuple(r) for r in norm.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def assert_same(spark_df, sql: str, data_dir: str, *, approx: bool = False) -> int:
    expected = duck(data_dir).execute(sql).df()
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs duckdb {len(e)}"
    for a, b in zip(g, e, strict=True):
        if approx:
            for x, y in zip(a, b, strict=True):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
                else:
                    assert x == y, (a, b)
        else:
            assert a == b, (a, b)
    return len(g)
