"""From raw documents to a training mix: known languages, no near copies, no repeated or benchmark passages, weighted sources.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`, or call `run`.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.decontamination import without_benchmark_passages
from clickflow.llm.frames import checkpoint_folder
from clickflow.llm.language import in_known_languages
from clickflow.llm.mixing import mix_sources
from clickflow.llm.near_copies import one_of_each_group
from clickflow.llm.repeated_passages import without_repeated_passages
from clickflow.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified."""
    return in_known_languages(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return without_repeated_passages(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, with the number of copies that enter it."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("known_languages", known_languages),
    ("no_near_copies", no_near_copies),
    ("no_repeated_passages", no_repeated_passages),
    ("no_benchmark_passages", no_benchmark_passages),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads the table that the one before has written.

    The tables lie in a new folder below the cluster's checkpoint folder.
    """
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
