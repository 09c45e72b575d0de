"""Session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds, UTC days and rendered times are defined in UTC, and Spark
    renders and truncates timestamps in the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def in_utc(start: Callable) -> Callable:
    """Makes a function of a DataFrame pin its session to UTC first."""

    @wraps(start)
    def run(frame: DataFrame, *args, **options):
        use_utc(frame.sparkSession)
        return start(frame, *args, **options)

    return run
