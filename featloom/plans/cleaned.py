"""A feature table whose user and house sides are cleaned after their joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import nan_to_null, number
from featloom.functions.formula import ratio
from featloom.functions.json import json_fields, leaf
from featloom.operators.fill import fill_constant, fill_mean, fill_median
from featloom.operators.joins import join_many_to_one
from featloom.operators.select import composite_key
from featloom.plans.parse import USER_PATHS, kv_stat_numbers
from featloom.session import fresh_dir, read_table
from featloom.sinks.tables import save_table

HIGHEST_PRICE = 1000.0


def house_table(listings: DataFrame, store: DataFrame) -> DataFrame:
    """house_id, price, area and follows of each listing, cleaned.

    Houses above HIGHEST_PRICE or without a positive area are dropped; then
    missing prices take the mean, areas the median and follows 1, each of the
    houses kept.
    """
    follows = kv_stat_numbers(store, {"follow_cnt": "follows"})
    houses = listings.select("house_id", nan_to_null("total_price").alias("price"), nan_to_null("area").alias("area"))
    joined = join_many_to_one(houses, [follows], "house_id")
    kept = joined.where(F.coalesce(F.col("price") <= HIGHEST_PRICE, F.lit(True)) & F.coalesce(F.col("area") > 0, F.lit(True)))
    return fill_constant(fill_median(fill_mean(kept, ["price"]), ["area"]), {"follows": 1.0})


def user_table(snapshots: DataFrame) -> DataFrame:
    """user_key and age of each user and city; a missing age takes the mean."""
    parsed = snapshots.select(json_fields("search_log", USER_PATHS).alias("_j"))
    keyed = parsed.select(composite_key([leaf("_j", "user.uid"), leaf("_j", "user.city_code")]).alias("user_key"),
                          number(leaf("_j", "user.age")).alias("age")).where(F.col("user_key").isNotNull())
    return fill_mean(keyed.groupBy("user_key").agg(F.max("age").alias("age")), ["age"])


def cleaned_features(log: DataFrame, users: DataFrame, houses: DataFrame) -> DataFrame:
    """Every row of the log with the attributes of its user and house and its
    click-through rate; attributes of unknown or dropped ones are null."""
    clicks, shown = F.col("click_cnt"), F.col("expose_cnt")
    rows = log.select(composite_key([F.col("uid"), F.col("city_code")]).alias("uid"), "house_id", ratio(clicks, clicks + shown).alias("ctr"), "pt")
    joined = join_many_to_one(join_many_to_one(rows, [houses], "house_id"), [users.withColumnRenamed("user_key", "uid")], "uid")
    return joined.select("uid", "house_id", "age", "price", "area", "follows", "ctr", "pt")


def cleaned_feature_table(spark: SparkSession, data_dir: str, day: str = "20240315", table: str | None = None, path: str | None = None) -> DataFrame:
    """The cleaned feature table of one day, written as a catalog table."""
    path = path or fresh_dir(spark, "cleaned_features")
    table = table or "cleaned_features_" + path.rsplit("-", 1)[-1][:12]
    log, snapshots = (read_table(spark, data_dir, t).where(F.col("pt") == day) for t in ("user_house_daily", "user_snapshots"))
    houses = house_table(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "kv_dump"))
    save_table(cleaned_features(log, user_table(snapshots), houses), table, path)
    return spark.table(table)
