"""Building recommendation lists and measuring what comes of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.functions.json import json_fields
from featloom.operators.pairs import shared_groups
from featloom.session import read_table


def related(log: DataFrame, most: int = 10) -> DataFrame:
    """For every house the ``most`` other houses clicked in the same sessions
    most often: house_id, rank (from 1), related_id and sessions.

    A session counts once for two houses, however often they were clicked in
    it; ties go to the smaller id.
    """
    clicks = log.where(F.col("log_type") == "click")
    order = Window.partitionBy("house_id").orderBy(F.desc("shared"), "other")
    ranked = shared_groups(clicks, "session_id", "house_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("house_id", "rank", F.col("other").alias("related_id"), F.col("shared").alias("sessions"))


def related_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten houses most often clicked in the same sessions as each house."""
    return related(read_table(spark, data_dir, "house_events"))


def outcomes(log: DataFrame) -> DataFrame:
    """What a user did within a day of each recommendation list.

    Per list: event_id, source_id (the house it was made for), shown (its
    distinct houses), clicked (those of them that the user clicked after it, at
    most 24 hours later) and best_pos, the first place in the list, from 0, that
    holds a clicked house.

    Clicks are reduced to the first and the last of each user, house and day.
    A click within 24 hours is either later on the same day, which the last one
    tells, or on the next day, which the first one tells; so lists and clicks
    meet on equal keys, one row for each.
    """
    parsed = log.where(F.col("log_type") == "recommend").select(
        "event_id", "uid", F.col("create_time").alias("at"), json_fields("data", {"fq": "string", "docs": "array<string>"}).alias("_j"))
    lists = parsed.where(F.col("_j.docs").isNotNull()).select(
        "event_id", "uid", "at", F.col("_j.fq").alias("source_id"), F.col("_j.docs").alias("docs")).distinct()

    clicks = log.where((F.col("log_type") == "click") & F.col("uid").isNotNull() & F.col("house_id").isNotNull())
    daily = clicks.groupBy("uid", "house_id", F.to_date("create_time").alias("day")).agg(
        F.min("create_time").alias("first"), F.max("create_time").alias("last"))

    places = lists.where(F.col("uid").isNotNull()).select("event_id", "uid", "at", F.posexplode("docs").alias("pos", "house_id"))
    days = F.explode(F.array(F.to_date("at"), F.date_add(F.to_date("at"), 1)))
    clicked = (F.col("day") == F.to_date("at")) & (F.col("last") > F.col("at")) | (
        F.col("day") > F.to_date("at")) & (F.col("first") <= F.col("at") + F.expr("interval 24 hours"))
    found = places.select("*", days.alias("day")).join(daily, ["uid", "house_id", "day"]).where(clicked).groupBy("event_id").agg(
        F.count_distinct("house_id").cast("int").alias("clicked"), F.min("pos").cast("int").alias("best_pos"))
    return lists.join(found, "event_id", "left").select(
        "event_id", "uid", "source_id", F.size(F.array_distinct(F.array_compact("docs"))).alias("shown"),
        F.coalesce("clicked", F.lit(0)).alias("clicked"), "best_pos")


def recommendation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users clicked of the houses recommended to them."""
    return outcomes(read_table(spark, data_dir, "house_events"))


def recommended(log: DataFrame, listings: DataFrame, most: int = 10) -> DataFrame:
    """For every user up to ``most`` houses on sale that they have not clicked:
    uid, rank (from 1), house_id and score.

    Candidates are the houses of :func:`related` to those that the user clicked.
    The score adds up how many sessions they share with them; ties go to the
    smaller id.
    """
    clicks = log.where(F.col("log_type") == "click").select("uid", "house_id").where("uid is not null and house_id is not null").distinct()
    on_sale = listings.where(F.lower(F.trim("status")) == "on_sale").select(F.col("house_id").alias("related_id"))
    offers = related(log, most).join(on_sale, "related_id", "left_semi")
    scores = clicks.join(offers, "house_id").groupBy("uid", F.col("related_id").alias("house_id")).agg(F.sum("sessions").alias("score"))
    order = Window.partitionBy("uid").orderBy(F.desc("score"), "house_id")
    new = scores.join(clicks, ["uid", "house_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    return new.where(F.col("rank") <= most).select("uid", "rank", "house_id", "score")


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten houses for each user, from those clicked together with theirs."""
    return recommended(read_table(spark, data_dir, "house_events"), read_table(spark, data_dir, "listings"))
