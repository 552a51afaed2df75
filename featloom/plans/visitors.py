"""How many different users open a house within a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.session import read_table


def visitors(log: DataFrame, days: int = 7) -> DataFrame:
    """house_id, day and visitors: the different users who clicked the house on
    that day or one of the ``days`` - 1 before, where there are any.

    A user counts from a visit on until ``days`` later or their next visit,
    whichever is first.  So each visit adds one and takes one away again, and
    running totals over the days of a house give the numbers; no user is
    copied to every day they count for.
    """
    clicks = log.where((F.col("log_type") == "click") & F.col("uid").isNotNull() & F.col("house_id").isNotNull() & F.col("create_time").isNotNull())
    visits = clicks.groupBy("house_id", "uid").agg(F.sort_array(F.collect_set(F.to_date("create_time"))).alias("_on"))
    each = visits.select("house_id", "_on", F.posexplode("_on").alias("_i", "_from"))
    until = F.least(F.date_add("_from", days), F.get("_on", F.col("_i") + 1))  # skips null after the last visit
    changes = F.inline(F.array(F.struct(F.col("_from").alias("day"), F.lit(1).alias("_n")), F.struct(until.alias("day"), F.lit(-1).alias("_n"))))
    daily = each.select("house_id", changes).groupBy("house_id", "day").agg(F.sum("_n").alias("_n"))

    # From here on, a house has at most one row for each day of the log.
    order = Window.partitionBy("house_id").orderBy("day")
    periods = daily.select("house_id", "day", F.sum("_n").over(order).alias("visitors"), F.lead("day").over(order).alias("_next")).where("visitors > 0")
    last = clicks.agg(F.to_date(F.max("create_time"))).first()[0]
    filled = periods.select("house_id", F.explode(F.sequence("day", F.date_sub("_next", 1))).alias("day"), "visitors")
    return filled.where(F.col("day") <= F.lit(last))


def weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different users per house over the last seven days, for every day."""
    return visitors(read_table(spark, data_dir, "house_events"))
