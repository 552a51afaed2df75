"""Training rows from the event log with features as they were known at each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.operators.asof import join_as_of
from featloom.plans.parse import event_counts, user_fields
from featloom.session import read_table
from featloom.streaming.feeds import parse_messages

CTR_DAYS = 7


def house_ctr_by_day(log: DataFrame, days: int = CTR_DAYS) -> DataFrame:
    """house_id, day and ctr: clicks over clicks and exposures that arrived in
    the ``days`` days before ``day``.

    Each day's totals count for the days after it, so the log is reduced to one
    row per house and day before anything is copied.
    """
    counted = event_counts(log.where(F.col("house_id").isNotNull()), "event_id", "house_id", "pt").distinct()
    daily = counted.groupBy("house_id", F.to_date("pt", "yyyyMMdd").alias("arrived")).agg(
        F.sum(F.when(F.col("log_type") == "click", F.col("value"))).alias("clicks"), F.sum("value").alias("all"))
    later = F.explode(F.sequence(F.date_add("arrived", 1), F.date_add("arrived", days)))
    return daily.select("house_id", later.alias("day"), "clicks", "all").groupBy("house_id", "day").agg(
        ratio(F.coalesce(F.sum("clicks"), F.lit(0)).cast("double"), F.sum("all").cast("double")).alias("ctr"))


def features_at_events(log: DataFrame, prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per click and exposure of ``log`` with what was known when it happened.

    ``label`` is 1 for clicks and 0 for exposures.  ``price`` is the house's
    latest price among the messages received by then, ``age`` the user's age in
    the latest snapshot of an earlier day, and ``ctr_7d`` the house's
    click-through rate over the rows that arrived in the seven days before.
    Nothing that became known later has any influence, so a model trained on
    these rows sees what it will see when it is used.
    """
    log = log.where(F.col("log_type").isin("click", "exposure"))
    rows = log.select("event_id", "uid", "house_id", (F.col("log_type") == "click").cast("int").alias("label"),
                      F.col("create_time").alias("at")).distinct()

    messages = parse_messages(prices, "price").where(F.col("counts") & F.col("price").isNotNull())
    priced = join_as_of(rows, messages.withColumn("at", F.col("msg_time")), "house_id", "at", F.struct("ts", "msg_offset", "price"), "_price")

    ages = user_fields(snapshots, "pt").where(F.col("age").isNotNull()).select("uid", F.to_date("pt", "yyyyMMdd").alias("day"), "age")
    aged = join_as_of(priced.withColumn("day", F.to_date("at")), ages.distinct(), "uid", "day", F.struct("day", "age"), "_age", inclusive=False)

    return aged.join(house_ctr_by_day(log), ["house_id", "day"], "left").select(
        "event_id", "uid", "house_id", "label", F.col("_price.price").alias("price"), F.col("_age.age").alias("age"), F.col("ctr").alias("ctr_7d"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log's clicks and exposures with features as of each event."""
    return features_at_events(*(read_table(spark, data_dir, t) for t in ("house_events", "price_msgs", "user_snapshots")))
