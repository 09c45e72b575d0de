"""Tables that are replaced in one step.

Each run writes a new version below ``path/versions`` and then adds one row to ``path/log``.  Readers take the
version that was logged last, so they see the old rows until the new ones are complete, rows and partitions of
earlier runs never mix with them, and a run that fails halfway changes nothing.  Earlier versions stay; expire them
by the storage's own rules.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = "version string, published_at long, columns string"


def publish(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` by the rows of ``df``; returns the table as saved."""
    version = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(f"{path}/versions/{version}")
    entry = [(version, time.time_ns(), df.schema.json())]
    df.sparkSession.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return _version(df.sparkSession, path, version, df.schema)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    last = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").orderBy(F.desc("published_at"), "version").first()
    return _version(spark, path, last["version"], StructType.fromJson(json.loads(last["columns"])))


def _version(spark: SparkSession, path: str, version: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/versions/{version}").select(*schema.names)
