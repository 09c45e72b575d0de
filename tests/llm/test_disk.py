"""What stored frames leave on the disk and how many tasks read them."""

import time
from pathlib import Path

from clickflow.llm.components import connected_components
from clickflow.llm.frames import ROWS_PER_TASK, counted, durable


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for d in disk.localDirsString() for f in Path(d).rglob("shuffle_*")}


def new_files_after(spark, before):
    """Spark deletes the files in the background."""
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return left


def test_a_stored_frame_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    sums = spark.range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    stored = durable(sums)
    assert not new_files_after(spark, before)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, sums.collect())) == [(k, 100) for k in range(10)]
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_few_rows_lie_in_few_partitions(spark):
    frame, rows = counted(spark.range(100).repartition(8))
    assert (rows, frame.rdd.getNumPartitions()) == (100, 1)
    frame, rows = counted(spark.range(2 * ROWS_PER_TASK).repartition(8))
    assert (rows, frame.rdd.getNumPartitions()) == (2 * ROWS_PER_TASK, 3)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(1000, 1100)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (5, 4), (4, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(1000, 1100)], 7), 4: 4, 5: 4}
