"""Ingest and export jobs for the shop's feeds.

* ``decode_user_actions``: topic messages to typed behaviour rows, once per
  delivered offset, bad messages quarantined.
* ``quarantined_user_actions``: the quarantine itself: one row per message
  position that does not decode, with its raw value.
* ``parse_access_log``: raw access lines to typed requests.
* ``export_actions_json`` / ``export_behavior_csv``: behaviour rows in the
  feeder formats, for a topic or a text folder.
* ``hot_items_bought``: top 3 purchased items per sliding hour from the
  topic, saved as a purchase-count table keyed by window end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.events import is_purchase
from clickflow.operators.ranking import top_n_per_sliding_window
from clickflow.operators.windows import sliding_counts
from clickflow.session import use_utc
from clickflow.sinks.export import action_messages_json, behavior_csv_lines
from clickflow.sinks.tables import save_purchase_counts
from clickflow.sources.messages import decode_actions, good_actions, quarantined
from clickflow.sources.tables import read_table
from clickflow.sources.text import good_rows, parse_access_lines

PURCHASE_WINDOW_S = 3600
PURCHASE_SLIDE_S = 300
PURCHASE_TOP_N = 3


def decode_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, one per well-formed message position."""
    use_utc(spark)
    return good_actions(decode_actions(read_table(spark, data_dir, "action_messages")))


def quarantined_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message positions that do not decode, with their raw value, for inspection and replay."""
    use_utc(spark)
    return quarantined(decode_actions(read_table(spark, data_dir, "action_messages")))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows from raw access lines; bad lines left out."""
    use_utc(spark)
    return good_rows(parse_access_lines(read_table(spark, data_dir, "access_log")))


def export_actions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows as keyless JSON user-action messages."""
    use_utc(spark)
    return action_messages_json(read_table(spark, data_dir, "behavior_log"))


def export_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows as headerless five-field CSV lines."""
    use_utc(spark)
    return behavior_csv_lines(read_table(spark, data_dir, "behavior_log"))


def hot_items_bought_of(actions: DataFrame, n: int = PURCHASE_TOP_N) -> DataFrame:
    buys = actions.where(is_purchase("behavior")).select("item_id", "ts")
    counts = sliding_counts(buys, "ts", PURCHASE_WINDOW_S, PURCHASE_SLIDE_S, ["item_id"], "buy_count")
    return top_n_per_sliding_window(counts, "item_id", "buy_count", n).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "item_id", "buy_count"
    )


def hot_items_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 purchased items per 60-minute window sliding by 5 minutes."""
    return hot_items_bought_of(decode_user_actions(spark, data_dir))


def run_hot_items_bought(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Compute the purchase leaderboard, save it in place of the earlier one and return it as saved."""
    return save_purchase_counts(hot_items_bought(spark, data_dir), table_path)


# DuckDB statements computing the same results; the tests compare with them.
_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

PARSE_ACCESS_LOG_SQL = f"""
SELECT parts[1] AS ip, parts[3] AS user_name, ts, parts[6] AS method, parts[7] AS url FROM (
  SELECT string_split(trim(line, {_TRIM}), ' ') AS parts,
         try_strptime(string_split(trim(line, {_TRIM}), ' ')[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM access_log)
WHERE len(parts) >= 7 AND ts IS NOT NULL
"""

EXPORT_BEHAVIOR_CSV_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '') || ',' ||
       coalesce(CAST(category_id AS VARCHAR), '') || ',' || coalesce(behavior, '') || ',' ||
       CAST(epoch(ts)::BIGINT AS VARCHAR) AS line
FROM behavior_log
"""
