"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import counted, shuffles_released, small


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is either the centre of its links or has only one, to a centre."""
    with shuffles_released(links.sparkSession):
        ends = links.selectExpr("stack(2, a, 1, b, 0) AS (node, points)").groupBy("node").agg(F.sum("points").alias("points"), F.min("points").alias("least"))
        return ends.where("points > 1 OR (points = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): component is the smallest node that links reach.

    Each round points every node and its neighbours at the smallest of them, in two steps that keep the number
    of links from growing; after about log(n) rounds all nodes of a component point at one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, rows = counted(links)
    while not _are_stars(links):
        both = links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(small(least, 2 * rows), F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        own = larger.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
        smaller = larger.join(small(own, 2 * rows), F.col("a") == F.col("of")).selectExpr("stack(2, b, least, a, least) AS (a, b)")
        links, rows = counted(smaller.where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
