"""Checks on features: drift between weeks, and prices that stores disagree on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import nan_to_null, number
from featloom.functions.formula import ratio
from featloom.operators.ordered import running_total
from featloom.plans.parse import user_fields
from featloom.session import read_table
from featloom.streaming.feeds import parse_messages

WEEKS = (("20240317", "20240323"), ("20240324", "20240330"))


def drift(values: DataFrame) -> DataFrame:
    """Compare the distributions of features in two periods.

    ``values`` has feature, value (double, null where missing) and ``late``,
    whether a row is of the second period.  Returns one row per feature with the
    numbers of present values, the shares of missing ones, and the largest
    distance between both cumulative distributions (0 for equal ones, 1 for
    ranges that don't overlap; null when a period has no value).

    Values are counted first, so repeated ones cost nothing more, and summed up
    in order over many tasks.  All sums are whole numbers and thus exact.
    """
    late, value = F.col("late"), nan_to_null("value")
    counts = values.groupBy("feature", value.alias("value")).agg(
        F.count_if(~late).alias("before"), F.count_if(late).alias("after"))
    present = F.col("value").isNotNull()

    def rows(n: str, only: Column) -> Column:
        return F.coalesce(F.sum(F.when(only, F.col(n))), F.lit(0))

    totals = counts.groupBy("feature").agg(
        *[rows(n, present).alias(f"n_{n}") for n in ("before", "after")],
        *[ratio(rows(n, ~present).cast("double"), F.sum(n).cast("double")).alias(f"missing_{n}") for n in ("before", "after")])
    # Shares are compared as fractions with a common denominator.
    weighted = counts.where(present).join(totals, "feature").select("feature", "value", (
        F.col("before") * F.col("n_after").cast("decimal(19,0)") - F.col("after") * F.col("n_before").cast("decimal(19,0)")).cast("decimal(38,0)").alias("apart"))
    apart = running_total(weighted, ["feature"], [F.col("value")], F.col("apart")).groupBy("feature").agg(F.max(F.abs("running")).alias("most"))
    return totals.join(apart, "feature", "left").select(
        "feature", "n_before", "n_after", "missing_before", "missing_after",
        ratio(F.col("most").cast("double"), F.col("n_before").cast("double") * F.col("n_after")).alias("distance"))


def feature_drift(spark: SparkSession, data_dir: str, weeks: tuple[tuple[str, str], tuple[str, str]] = WEEKS) -> DataFrame:
    """Drift of clicks, exposures, click-through rate and user age from one
    period of days to another."""
    (first, last), (later_first, later_last) = weeks
    late = F.col("pt").between(later_first, later_last)

    def of_weeks(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).where(F.col("pt").between(first, last) | late)

    def listed(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("feature"), v.cast("double").alias("value")) for n, v in features.items()]
        return rows.select(late.alias("late"), F.inline(F.array(*pairs)))

    clicks, shown = F.col("click_cnt"), F.col("expose_cnt")
    daily = listed(of_weeks("user_house_daily"), {"click_cnt": clicks, "expose_cnt": shown, "ctr": ratio(clicks, clicks + shown)})
    found = drift(daily.unionByName(listed(user_fields(of_weeks("user_snapshots"), "pt"), {"age": F.col("age")})))
    # A feature is reported even if neither period has a row.
    names = spark.createDataFrame([(n,) for n in ("click_cnt", "expose_cnt", "ctr", "age")], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["n_before", "n_after"])


def reconciled_prices(listings: DataFrame, prices: DataFrame, store: DataFrame) -> DataFrame:
    """Every house's price in the listing table, the message feed and the
    key/value store, how many of them are present and how far they lie apart.

    The three are aligned in one aggregation by house, to which each brings
    at most one row per task and house.
    """
    missing = F.lit(None).cast("double")
    messages = parse_messages(prices, "price").where(F.col("counts") & F.col("price").isNotNull())
    entry = number(F.try_element_at("entries", F.lit("price")))
    stats = store.where(F.col("key").rlike(r"(?s)\Ahouse:.*:stat\z"))
    sources = [
        listings.select("house_id", nan_to_null("total_price").alias("master"), F.lit(None).cast("struct<ts: timestamp_ntz, msg_offset: bigint, price: double>").alias("feed"), missing.alias("stored")),
        messages.select("house_id", missing.alias("master"), F.struct("ts", "msg_offset", "price").alias("feed"), missing.alias("stored")),
        stats.select(F.expr("substring(key, 7, char_length(key) - 11)").alias("house_id"), missing.alias("master"), F.lit(None).alias("feed"),
                     F.when(F.abs(entry) < float("inf"), entry).alias("stored")),
    ]
    aligned = sources[0].unionByName(sources[1]).unionByName(sources[2]).groupBy("house_id").agg(
        F.max("master").alias("master_price"), F.max("feed").alias("feed"), F.max("stored").alias("store_price"))
    named = aligned.select("house_id", "master_price", F.col("feed.price").alias("feed_price"), "store_price")
    found = [F.col(c) for c in ("master_price", "feed_price", "store_price")]
    n = sum((c.isNotNull().cast("int") for c in found[1:]), found[0].isNotNull().cast("int"))
    return named.withColumn("n_prices", n).withColumn("spread", F.when(n > 1, F.greatest(*found) - F.least(*found)))


def price_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the listing table, the price feed and the key/value store disagree."""
    return reconciled_prices(*(read_table(spark, data_dir, t) for t in ("listings", "price_msgs", "kv_dump")))
