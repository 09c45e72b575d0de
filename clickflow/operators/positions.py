"""Message positions that have been read, kept as ranges.

Offsets of a topic partition are read nearly in order, so a few ranges describe any number of them.  A message that
is delivered again, however much later, is recognised by its range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "kafka_partition int, first long, last long"

#: Offsets whose runs are found together; longer runs are joined afterwards.
BLOCK = 1 << 20


def ranges_of(messages: DataFrame) -> DataFrame:
    """The ranges (``RANGES``) of consecutive offsets among the messages."""
    offsets = messages.select("kafka_partition", F.col("kafka_offset").alias("at"), F.floor(F.col("kafka_offset") / BLOCK).alias("block")).distinct()
    # Consecutive offsets differ from their place in the block by the same number.
    place = F.row_number().over(Window.partitionBy("kafka_partition", "block").orderBy("at"))
    runs = offsets.withColumn("run", F.col("at") - place).groupBy("kafka_partition", "block", "run")
    return merged_ranges(runs.agg(F.min("at").alias("first"), F.max("at").alias("last")))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The fewest ranges that cover the same offsets: those that overlap or touch are joined."""
    own = Window.partitionBy("kafka_partition").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("new", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = starts.withColumn("n", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("kafka_partition", "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n")


def unread(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose positions are in none of the ranges."""
    read = ranges.withColumnRenamed("kafka_partition", "_partition")
    inside = (F.col("kafka_partition") == F.col("_partition")) & F.col("kafka_offset").between(F.col("first"), F.col("last"))
    return messages.join(read, inside, "left_anti")
