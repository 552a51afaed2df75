"""Counting how many groups two items share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one group that a task pairs with each other, at most.
GROUP_BLOCK = 2_000


def shared_groups(members: DataFrame, group: str, item: str, block: int = GROUP_BLOCK) -> DataFrame:
    """``item``, ``other`` and ``shared``, in how many groups both are, for all
    items that share one, in both directions.

    ``members`` has an item in a group once or more often, which makes no
    difference; null groups and items take no part.  A group with more than
    ``block`` items is cut into parts, and every two parts meet in a task of
    their own.
    """
    rows = members.select(F.col(group).alias("_g"), F.col(item).alias("_i")).where("_g is not null and _i is not null").distinct()
    # A window also holds a group with many items in one task, but these are few beside the group's pairs.
    sized = rows.withColumn("_items", F.count(F.lit(1)).over(Window.partitionBy("_g"))).where("_items > 1")  # one item has no pair
    rows = sized.select("_g", "_i", F.ceil(F.col("_items") / block).cast("int").alias("_n"))
    rows = rows.withColumn("_own", F.pmod(F.xxhash64("_i"), F.col("_n")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    # The smaller item of a pair comes from the first table; each pair is counted once.
    first = rows.select("_g", "_i", F.col("_own").alias("_a"), others.alias("_b"))
    second = rows.select("_g", F.col("_i").alias("_j"), others.alias("_a"), F.col("_own").alias("_b"))
    counts = first.join(second, ["_g", "_a", "_b"]).where("_i < _j").groupBy("_i", "_j").agg(F.count(F.lit(1)).alias("_c"))
    both = F.inline(F.array(*[F.struct(F.col(a).alias(item), F.col(b).alias("other")) for a, b in (("_i", "_j"), ("_j", "_i"))]))
    return counts.select(F.col("_c").alias("shared"), both).select(item, "other", "shared")
