"""Mixing the sources of a corpus to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.frames import durable, small
from clickflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Buckets of a histogram are 2 to this power; the levels refine one bucket of the level before.
LEVEL_BITS = 10
LEVELS = 3


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Choose how often each document enters a mix in which the sources share the corpus by weight.

    The sources, in code point order with null last, take the weights in turn. Their targets add up to the
    words of all documents; no target exceeds `max_repeats` times its source, and what a source can't take
    is shared again by weight. A source enters whole as often as its target allows, and for the rest come the
    documents whose hash lies below a threshold. That threshold is read from histograms: words by source and
    hash bucket give the bucket where the budget ends, and only that bucket is counted again, more finely.

    Adds to the columns of `documents`: size (words), source_size, target, taken (words the mix takes,
    repeats counted) and copies; columns with these names are replaced. Null and empty texts have size 0.
    Rows equal in doc_id and text are chosen together. An empty table gives an empty result.
    """
    hashed = documents.select(
        "*",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("__size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * LEVEL_BITS).alias("__hash"),
    )
    sizes = durable(hashed.select(F.col("source").alias("__source"), "__size", "__hash"))
    targets = durable(source_targets(sizes, weights, max_repeats))
    n_sources = targets.count()
    cuts = reduce(lambda cut, level: _refined(sizes, small(cut, n_sources), level), range(LEVELS), targets)
    cuts = durable(cuts)
    below = F.col("__hash") < F.col("__cut")
    at_cut = (F.col("__hash") == F.col("__cut")) & F.col("__with_cut")
    copies = F.col("__whole") + (below | at_cut).cast("int")
    added = {
        "size": F.col("__size"),
        "source_size": F.col("__source_size"),
        "target": F.col("__target"),
        "taken": F.col("__size") * F.col("__copies"),
        "copies": F.col("__copies"),
    }
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in added]
    joined = hashed.join(small(cuts, n_sources), F.col("source").eqNullSafe(F.col("__source")))
    return joined.withColumn("__copies", copies).select(*kept, *(c.alias(name) for name, c in added.items()))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its words, its target, how often it enters whole and the words still to choose."""
    in_order = Window.orderBy(F.col("__source").asc_nulls_last())
    by_need = Window.orderBy("__full_at", F.col("__source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("__turn") % len(weights) + 1)
    level = (F.sum("__source_size").over(everything) - F.col("__most_before")) / F.col("__weight_left")
    return (
        sizes.groupBy("__source")
        .agg(F.sum("__size").alias("__source_size"))
        .withColumn("__turn", F.row_number().over(in_order) - 1)
        .withColumn("__weight", weight)
        .withColumn("__most", F.col("__source_size") * float(max_repeats))
        .withColumn("__full_at", F.col("__most") / F.col("__weight"))
        .withColumn("__most_before", F.sum("__most").over(by_need) - F.col("__most"))
        .withColumn("__weight_left", F.sum("__weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("__level", level)
        # Sources that their share fills come first. The first that stays below its limit has the highest level left.
        .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__full_at"), F.col("__level"))).over(everything))
        .withColumn("__target", F.least("__most", F.coalesce(F.col("__level") * F.col("__weight"), F.col("__most"))))
        .withColumn("__whole", F.coalesce(F.floor(F.try_divide("__target", "__source_size") + 1e-9), F.lit(0)).cast("int"))
        .select(
            "__source",
            "__source_size",
            "__target",
            "__whole",
            F.greatest(F.lit(0.0), F.col("__target") - F.col("__whole") * F.col("__source_size")).alias("__rest"),
            F.lit(0).cast("long").alias("__cut"),
            F.lit(False).alias("__with_cut"),
        )
    )


def _refined(sizes: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Count the bucket that each source's threshold lies in by its sub-buckets, and move the threshold to one of them."""
    below = (LEVELS - 1 - level) * LEVEL_BITS
    cut = cuts.withColumnRenamed("__source", "__cut_source")
    same_bucket = F.shiftrightunsigned("__hash", below + LEVEL_BITS) == F.shiftrightunsigned("__cut", below + LEVEL_BITS)
    buckets = (
        sizes.join(cut, F.col("__source").eqNullSafe(F.col("__cut_source")) & same_bucket)
        .groupBy("__source", F.shiftleft(F.shiftrightunsigned("__hash", below), below).alias("__bucket"))
        .agg(F.sum("__size").alias("__words"), F.first("__rest").alias("__budget"))
    )
    upto = Window.partitionBy("__source").orderBy("__bucket")
    ends = (
        buckets.withColumn("__upto", F.sum("__words").over(upto))
        .where(F.col("__upto") > F.col("__budget"))
        .groupBy("__source")
        .agg(F.min(F.struct("__bucket", "__upto", "__words")).alias("__end"))
        .withColumnRenamed("__source", "__end_source")
    )
    left = F.col("__rest") - (F.col("__end.__upto") - F.col("__end.__words"))
    return cuts.join(ends, F.col("__source").eqNullSafe(F.col("__end_source")), "left").select(
        "__source",
        "__source_size",
        "__target",
        "__whole",
        F.coalesce(left, F.lit(0.0)).alias("__rest"),
        F.coalesce("__end.__bucket", "__cut").alias("__cut"),
        # The documents at the last threshold enter if that brings the source nearer to its target.
        F.coalesce(F.col("__end.__words") <= 2 * left, F.lit(False)).alias("__with_cut"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
