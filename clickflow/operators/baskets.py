"""Items that the same users bought.

Counting shared buyers by pairing all items of each user costs the square of a basket, which one reseller with a
million items makes impossible.  Only baskets of up to ``DIRECT`` items are paired directly.  Items in larger ones
are grouped by the exact set of large buyers that they share: a reseller's million items that no other large buyer
has are one group.  Groups are paired instead of items, and only the smallest item ids of a group can reach a ranking
by these buyers alone.  The counts are exact either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.ranking import top_n_per_window

#: Items up to which the pairs of a basket are counted directly.
DIRECT = 100


def also_bought_items(purchases: DataFrame, n: int, direct: int = DIRECT) -> DataFrame:
    """(item_id, also_item_id, shared_buyers, rank): the ``n`` items that most buyers of an item also bought.

    ``purchases`` has user_id and item_id; repeated rows and nulls change nothing.  Equal numbers go to the smaller item id.
    """
    # With its null tests stated, all branches below read the purchases alike, so Spark shuffles them once.
    bought = purchases.select("user_id", "item_id").where("user_id IS NOT NULL AND item_id IS NOT NULL").distinct()
    large = bought.groupBy("user_id").count().where(F.col("count") > direct).select("user_id")
    baskets = bought.join(large, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    pairs = baskets.select(F.explode("items").alias("item_id"), "items").select("item_id", F.explode("items").alias("also_item_id"))
    small_buyers = pairs.where("item_id <> also_item_id").groupBy("item_id", "also_item_id").agg(F.count(F.lit(1)).alias("shared"))

    in_large = bought.join(large, "user_id", "left_semi")
    # Two hashes and the number of buyers stand for the set of buyers, so that no set is collected.
    buyers = F.struct(F.bit_xor(F.xxhash64("user_id")), F.bit_xor(F.xxhash64("user_id", F.lit(1))), F.count(F.lit(1)))
    groups = in_large.groupBy("item_id").agg(buyers.alias("group"))
    members = in_large.join(groups, "item_id").select("group", "user_id").distinct()
    others = members.withColumnRenamed("group", "other")
    overlaps = members.join(others, "user_id").groupBy("group", "other").agg(F.count(F.lit(1)).alias("large_shared"))

    # An item may be in its own group's list, so one more is kept.
    least = Window.partitionBy("group").orderBy("item_id")
    first = groups.withColumn("_place", F.row_number().over(least)).where(F.col("_place") <= n + 1)
    first = first.select(F.col("group").alias("other"), F.col("item_id").alias("also_item_id"))
    best = top_n_per_window(overlaps.join(first, "other"), "also_item_id", "large_shared", n + 1, "group")
    by_large = groups.join(best, "group").where("item_id <> also_item_id").select("item_id", "also_item_id", F.col("large_shared").alias("shared_buyers"))

    of_other = groups.select(F.col("item_id").alias("also_item_id"), F.col("group").alias("other"))
    both = small_buyers.join(groups, "item_id", "left").join(of_other, "also_item_id", "left").join(overlaps, ["group", "other"], "left")
    total = both.select("item_id", "also_item_id", (F.col("shared") + F.coalesce("large_shared", F.lit(0))).alias("shared_buyers"))
    # A pair found both ways has its full number in `total`, which is the larger one.
    counts = total.unionByName(by_large).groupBy("item_id", "also_item_id").agg(F.max("shared_buyers").alias("shared_buyers"))
    return top_n_per_window(counts, "also_item_id", "shared_buyers", n, "item_id")
