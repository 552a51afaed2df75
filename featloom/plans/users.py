"""Jobs over the daily user snapshots and the user-house feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.functions.json import json_fields, leaf, to_whole
from featloom.operators.encode import index_vocabulary, value_set
from featloom.operators.select import composite_key
from featloom.plans.parse import USER_PATHS, clean_edu, user_fields
from featloom.session import fresh_dir, read_table
from featloom.sinks.tables import replace_partition
from featloom.sinks.tap import tap

FEATURE_COLUMNS = ["uid", "house_id", "click_cnt", "expose_cnt", "age_set", "edu_set", "price",
                   "price_weight", "uid_index", "uid_size", "ctr", "pt"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily user snapshots."""
    return read_table(spark, data_dir, "user_snapshots")


def user_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """user.uid, user.city_code, user.age and user.edu of each snapshot as text."""
    j = json_fields("search_log", USER_PATHS)
    s = snapshots(spark, data_dir).select(j.alias("_j"))
    return s.select(*[leaf("_j", p).alias(p.split(".")[-1]) for p in USER_PATHS])


def user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composite user key uid_citycode of each snapshot, with pt."""
    j = json_fields("search_log", {"user.uid": "string", "user.city_code": "string"})
    s = snapshots(spark, data_dir).select("pt", j.alias("_j"))
    return s.select(composite_key([leaf("_j", "user.uid"), leaf("_j", "user.city_code")]).alias("user_key"), "pt")


def user_age_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with the set of distinct ages seen for its user key."""
    u = user_fields(snapshots(spark, data_dir), "pt").select("user_key", "pt", "age")
    return value_set(u, "age", ["user_key"], "age_set").select("user_key", "pt", "age", "age_set")


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key: the latest present age and education and the last day.

    Two partial aggregations: per (key, day) the largest age and the first
    education alphabetically, then per key the values of the greatest day
    having one.  Both combine map-side, so a very active account is cheap.
    """
    u = user_fields(snapshots(spark, data_dir), "pt").where(F.col("user_key").isNotNull())
    u = u.select("user_key", "pt", "age", clean_edu(F.col("edu")).alias("edu"))
    per_day = u.groupBy("user_key", "pt").agg(F.max("age").alias("age"), F.min("edu").alias("edu"))
    per_key = per_day.groupBy("user_key").agg(
        F.max(F.when(F.col("age").isNotNull(), F.struct("pt", "age"))).alias("_a"),
        F.max(F.when(F.col("edu").isNotNull(), F.struct("pt", "edu"))).alias("_e"),
        F.max("pt").alias("last_pt"),
    )
    return per_key.select("user_key", F.col("_a.age").alias("age"), F.col("_e.edu").alias("edu"), "last_pt")


def user_house_features(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """The user-house feature table of one day.

    Each log row of ``day`` is keyed by uid_citycode and gets the user's age
    and education sets from that day's snapshots, its listing price, the
    price's share of the user's total, a one-hot index of the user key and
    the row's CTR.  Only the ``day`` rows of the log and snapshots are read.
    """
    log = read_table(spark, data_dir, "user_house_daily").where(F.col("pt") == day)
    log = log.select(
        composite_key([F.col("uid"), F.col("city_code")]).alias("uid"),
        "house_id", "click_cnt", "expose_cnt", "pt",
    )
    snaps = user_fields(snapshots(spark, data_dir).where(F.col("pt") == day), read_age=to_whole)
    snaps = snaps.where(F.col("user_key").isNotNull())
    sets = snaps.groupBy(F.col("user_key").alias("uid")).agg(
        F.sort_array(F.collect_set("age")).alias("age_set"),
        F.sort_array(F.collect_set(clean_edu(F.col("edu")))).alias("edu_set"),
    )
    prices = read_table(spark, data_dir, "listings").select("house_id", F.col("total_price").alias("price"))
    priced = log.join(prices, "house_id", "left")

    totals = priced.where(F.col("uid").isNotNull() & F.col("price").isNotNull()).groupBy("uid").agg(
        F.sum("price").alias("_total"))
    indexed, size = index_vocabulary(log, "uid", "uid_index")
    # All that is known of a user comes together first, one row each, and is written.  The log
    # meets it in a single join of two shuffled tables, the kind that adaptive execution can
    # split where a user has many rows; or in none, if the written table is small.
    users = tap(indexed.join(sets, "uid", "left").join(totals, "uid", "left"), fresh_dir(spark, "users"))
    rows = priced.join(users, "uid", "left")
    rows = rows.withColumn(
        "price_weight", F.when(F.col("uid").isNotNull(), ratio(F.col("price"), F.col("_total"))))
    rows = rows.withColumn("uid_size", F.lit(size).cast("int"))
    rows = rows.withColumn("ctr", ratio(F.col("click_cnt"), F.col("click_cnt") + F.col("expose_cnt")))
    return rows.select(*FEATURE_COLUMNS)


def refresh_feature_day(spark: SparkSession, data_dir: str, day: str, table: str, path: str) -> DataFrame:
    """Rebuild one day of the pt-partitioned feature table, replacing only
    that day's partition; returns that day's rows as stored."""
    replace_partition(user_house_features(spark, data_dir, day), table, path, {"pt": day})
    return spark.table(table).where(F.col("pt") == day).select(*FEATURE_COLUMNS)


def feature_table_of_day(spark: SparkSession, data_dir: str, day: str = "20240315") -> DataFrame:
    """The feature table of ``day`` written to a new pt-partitioned table."""
    path = fresh_dir(spark, "user_house_features")
    return refresh_feature_day(spark, data_dir, day, "user_house_features_" + path.rsplit("-", 1)[-1][:12], path)


def refresh_days(spark: SparkSession, data_dir: str, days=("20240314", "20240315", "20240314")) -> DataFrame:
    """Rebuild the feature table for each day in turn (a day may repeat, as
    a rerun would); returns the whole table, one copy of each day."""
    path = fresh_dir(spark, "user_house_features")
    table = "user_house_features_" + path.rsplit("-", 1)[-1][:12]
    for day in days:
        refresh_feature_day(spark, data_dir, day, table, path)
    return spark.table(table).select(*FEATURE_COLUMNS)
