"""Jobs over the per user, house and day count log (user_house_daily)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.operators.aggregate import column_statistics, column_statistics_approx, count_by_key
from featloom.operators.encode import one_hot
from featloom.operators.joins import join_many_to_one, lookup_keys
from featloom.operators.windows import running_index
from featloom.session import fresh_dir, read_table
from featloom.sinks.tables import save_table
from featloom.sinks.tap import tap

DAILY_COLUMNS = ["uid", "city_code", "house_id", "click_cnt", "expose_cnt", "pt"]



def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per user, house and day count log."""
    return read_table(spark, data_dir, "user_house_daily")


def clicks_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house: the number of present click counts and their total."""
    return count_by_key(daily(spark, data_dir), "house_id", "click_cnt")


def count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of click_cnt and expose_cnt."""
    return column_statistics(daily(spark, data_dir), ["click_cnt", "expose_cnt"])


def count_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate profile of click_cnt and expose_cnt."""
    return column_statistics_approx(daily(spark, data_dir), ["click_cnt", "expose_cnt"])


def exposure_running_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """expose_cnt plus its 1-based position within its house, ordered by
    pt, uid, city_code, click_cnt, expose_cnt (nulls first)."""
    d = daily(spark, data_dir).where(F.col("house_id").isNotNull() & F.col("expose_cnt").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ["pt", "uid", "city_code", "click_cnt", "expose_cnt"]]
    indexed = running_index(d, ["house_id"], order, out="idx")
    return indexed.select(
        "house_id", "pt", "uid", "city_code", "click_cnt", "expose_cnt",
        F.col("idx").cast("bigint").alias("idx"), (F.col("expose_cnt") + F.col("idx")).cast("bigint").alias("value"),
    )


def daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row with its click-through rate."""
    d = daily(spark, data_dir)
    return d.select(*DAILY_COLUMNS,
                    ratio(F.col("click_cnt"), F.col("click_cnt") + F.col("expose_cnt")).alias("ctr"))


def daily_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the price, area and rooms of its listing."""
    d = daily(spark, data_dir).select("uid", "house_id", "click_cnt", "expose_cnt", "pt")
    l = read_table(spark, data_dir, "listings").select("house_id", "total_price", "area", "rooms")
    return join_many_to_one(d, [l], "house_id").select(
        "uid", "house_id", "click_cnt", "expose_cnt", "pt", "total_price", "area", "rooms")


def daily_rows_of_large_houses(spark: SparkSession, data_dir: str, min_rooms: int = 5) -> DataFrame:
    """Log rows of listings with at least ``min_rooms`` rooms."""
    keys = read_table(spark, data_dir, "listings").where(F.col("rooms") >= min_rooms).select("house_id")
    return lookup_keys(daily(spark, data_dir), keys, "house_id").select(*DAILY_COLUMNS)


def uid_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's uid as a zero-based vocabulary index and vocabulary size."""
    d = daily(spark, data_dir).select("uid", "house_id", "pt")
    return one_hot(d, "uid", "uid_index", "uid_size").select("uid", "house_id", "pt", "uid_index", "uid_size")


def house_totals(d: DataFrame) -> DataFrame:
    """Per non-null house: total clicks and exposures (0 when none)."""
    return (
        d.where(F.col("house_id").isNotNull())
        .groupBy("house_id")
        .agg(
            F.coalesce(F.sum("click_cnt"), F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce(F.sum("expose_cnt"), F.lit(0)).cast("bigint").alias("exposures"),
        )
    )


def with_ctr(totals: DataFrame) -> DataFrame:
    """Add ctr = clicks / (clicks + exposures), null when the sum is 0."""
    return totals.withColumn("ctr", ratio(F.col("clicks"), F.col("clicks") + F.col("exposures")))


def city_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per listing city.

    The log is reduced to one row per house before it meets the listing
    table, so the join handles one row per house, not the log's skew.
    """
    per_house = house_totals(daily(spark, data_dir))
    cities = read_table(spark, data_dir, "listings").where(F.col("city_code").isNotNull()).select(
        "house_id", "city_code")
    joined = per_house.join(cities, "house_id", "inner")
    per_city = joined.groupBy("city_code").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("exposures").cast("bigint").alias("exposures")
    )
    return with_ctr(per_city)


def house_ctr_with_tap(spark: SparkSession, data_dir: str, tap_path: str | None = None) -> DataFrame:
    """Per-house CTR; the per-house totals are saved to ``tap_path`` and the
    CTR is computed from the saved copy."""
    tap_path = tap_path or fresh_dir(spark, "house_totals")
    saved = tap(house_totals(daily(spark, data_dir)), tap_path)
    return with_ctr(saved)


def save_daily_table(spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None,
                     mode: str = "error") -> DataFrame:
    """Write the log to a catalog table partitioned by pt; returns the table."""
    path = path or fresh_dir(spark, "user_house_daily")
    table = table or "user_house_daily_" + path.rsplit("-", 1)[-1][:12]
    save_table(daily(spark, data_dir), table, path, ["pt"], mode=mode)
    return spark.table(table).select(*DAILY_COLUMNS)
