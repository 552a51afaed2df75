"""What comparable homes cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.operators.ordered import running_total
from featloom.session import read_table


def positive(column: str) -> Column:
    """A finite number above 0, else null."""
    value = F.col(column)
    return F.when((value > 0) & (value < float("inf")), value)


def comparables(listings: DataFrame, within: int = 10) -> DataFrame:
    """Each listing with its unit price, the number of comparable listings,
    the median of their unit prices and the ratio of both.

    Comparable are other listings of the city whose areas, in whole square
    metres, differ by at most ``within``.  All listings of a city and area have
    the same ones but for themselves, so three prices around the middle of that
    common list give each of them its median: no listing meets its comparables.
    """
    place = ["city_code", "size"]
    homes = listings.select("house_id", "city_code", F.floor(positive("area")).cast("double").alias("size"),
                            ratio(positive("total_price"), positive("area")).alias("unit_price"))
    prices = homes.where("city_code is not null and size is not null and unit_price is not null").groupBy(*place, "unit_price").agg(F.count(F.lit(1)).alias("_k"))
    sizes = F.transform(F.sequence(F.lit(-within), F.lit(within)), lambda apart: F.col("size") + apart)
    near = prices.select("city_code", F.explode(sizes).alias("size"), "unit_price", "_k")
    near = near.join(homes.select(*place).distinct(), place, "left_semi").groupBy(*place, "unit_price").agg(F.sum("_k").alias("_k"))

    ranked = running_total(near, place, [F.col("unit_price")], F.col("_k"), "_upto").join(near.groupBy(*place).agg(F.sum("_k").alias("_n")), place)
    middle = F.floor(F.col("_n") / 2)
    names = ["_low", "_mid", "_high"]  # the prices of rank middle, middle + 1 and middle + 2
    found = [F.max(F.when((F.col("_upto") - F.col("_k") < middle + i) & (middle + i <= F.col("_upto")), F.col("unit_price"))).alias(n)
             for i, n in enumerate(names)]
    around = ranked.groupBy(*place, "_n").agg(*found)

    own, low, mid, high = map(F.col, ["unit_price", *names])
    odd = F.col("_n") % 2 == 1
    # Without the listing's own price, those above it move down by one rank.
    lower, upper = F.when(own <= low, mid).otherwise(low), F.when(own <= mid, high).otherwise(mid)
    median = F.when(own.isNull(), F.when(odd, mid).otherwise((low + mid) / 2)).when(F.col("_n") > 1, F.when(odd, (lower + upper) / 2).otherwise(lower))
    others = F.coalesce(F.col("_n") - own.isNotNull().cast("int"), F.lit(0)).cast("long")
    return homes.join(around, place, "left").select("house_id", "unit_price", others.alias("comparables"), median.alias("typical_price")).withColumn(
        "ratio", ratio("unit_price", "typical_price"))


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing beside the median unit price of comparable homes."""
    return comparables(read_table(spark, data_dir, "listings"))
