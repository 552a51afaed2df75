"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.frames import saved


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node ``u`` to the smallest node around it."""
    least = links.groupBy("u").agg(F.min("v").alias("__v")).select(F.col("u").alias("__u"), F.least("u", "__v").alias("m"))
    near = links.join(least, F.col("u") == F.col("__u"))
    if only_larger:
        near = near.where("v > u")
        return near.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    own = least.select(F.col("__u").alias("u"), F.col("m").alias("v"))
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(own).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, of all linked nodes.

    ``links`` holds pairs of numbers in columns ``a`` and ``b``.  Every round
    links larger neighbours, then smaller ones, to the smallest node around
    them, until each component is a star.  The rounds grow with the logarithm
    of the table, and no round holds more links than there were.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = saved(_to_smallest(_to_smallest(both, True), False), "links")
