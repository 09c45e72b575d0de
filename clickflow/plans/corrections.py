"""Repair of the continuous item leaderboards, which leave out rows that came after a window had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.plans import feeds, leaderboards, streams
from clickflow.sinks.versions import publish

ENTRY = ["window_end", "item_id"]


def changed_entries(old: DataFrame, new: DataFrame, count: str) -> DataFrame:
    """Entries that only one of two leaderboards has, or whose rank or count differs; null where a side lacks one."""
    sides = [board.select(*ENTRY, F.col("rank").alias(f"{side}_rank"), F.col(count).alias(f"{side}_count")) for side, board in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    merged = both.groupBy(*ENTRY).agg(*(F.max(c).alias(c) for c in ("old_rank", "old_count", "new_rank", "new_count")))
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_count").eqNullSafe(F.col("new_count"))
    return merged.where(~same)


def corrected(board: DataFrame, changes: DataFrame, count: str) -> DataFrame:
    """The leaderboard with the new entries of ``changes`` in place of the old ones.  Applying them again changes nothing."""
    size = F.expr(f"INTERVAL {leaderboards.ITEM_WINDOW_S} SECONDS")
    entries = changes.where("new_rank IS NOT NULL").select(
        (F.col("window_end") - size).alias("window_start"), *ENTRY, F.col("new_rank").alias("rank"), F.col("new_count").alias(count)
    )
    return board.join(changes.select(*ENTRY), ENTRY, "left_anti").select(*board.columns).unionByName(entries)


def leaderboard_corrections(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every entry of the viewed and bought leaderboards that late rows left wrong, with its old and new rank and count.

    Below ``folder`` (by default in the session's warehouse) each board is saved as the continuous job leaves it
    (``<board>/continuous``), with its corrections (``<board>/changes``) and repaired (``<board>/corrected``).
    """
    folder = folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/leaderboards"
    boards = {
        "viewed": (streams.hot_items_viewed_stream, leaderboards.hot_items_viewed, "view_count"),
        "bought": (streams.hot_items_bought_stream, feeds.hot_items_bought, "buy_count"),
    }
    found = []
    for name, (continuous, full, count) in boards.items():
        saved = publish(continuous(spark, data_dir), f"{folder}/{name}/continuous")
        changes = publish(changed_entries(saved, full(spark, data_dir), count), f"{folder}/{name}/changes")
        publish(corrected(saved, changes, count), f"{folder}/{name}/corrected")
        found.append(changes.select(F.lit(name).alias("board"), *ENTRY, "old_rank", "old_count", "new_rank", "new_count"))
    return found[0].unionByName(found[1])


# DuckDB statement computing the changes of the viewed board; the tests compare with it.
VIEWED_CORRECTIONS_SQL = f"""
WITH o AS ({streams.HOT_ITEMS_VIEWED_STREAM_SQL}), n AS ({leaderboards.HOT_ITEMS_VIEWED_SQL})
SELECT 'viewed' AS board, coalesce(o.window_end, n.window_end) AS window_end, coalesce(o.item_id, n.item_id) AS item_id,
       o.rank AS old_rank, o.view_count AS old_count, n.rank AS new_rank, n.view_count AS new_count
FROM o FULL JOIN n ON o.window_end = n.window_end AND o.item_id = n.item_id
WHERE o.rank IS DISTINCT FROM n.rank OR o.view_count IS DISTINCT FROM n.view_count
"""
