"""What users are interested in, kept in a table that each new day updates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.session import fresh_dir, read_table
from featloom.sinks.tables import create_keyed_table, merge_by_key, read_keyed_table

KEYS = ["uid", "house_id"]
COLUMNS = [*KEYS, "clicks", "interest", "last_day"]
HALF_LIFE_DAYS = 7


def date_of(day: str | Column) -> Column:
    """A day written as YYYYMMDD; null if there is no such day."""
    text = F.col(day) if isinstance(day, str) else day
    parts = [F.substring(text, start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    return F.when(text.rlike("^[0-9]{8}$"), F.concat_ws("-", *parts).try_cast("date"))


def with_new_day(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows after a day's clicks (``new`` of each key on ``day``).

    A row also keeps what it held before its last day.  If that day comes
    again, it starts from there, so repeating the newest day changes nothing.
    """
    joined = current.join(updates, list(keys), "full_outer")
    again = F.col("last_day") == F.col("day")
    old = {c: F.when(again, F.col(f"old_{c}")).otherwise(F.col(c)) for c in ("clicks", "interest", "last_day")}
    faded = old["interest"] * F.pow(F.lit(0.5), F.date_diff(date_of("day"), date_of(old["last_day"])) / HALF_LIFE_DAYS)
    after = {"clicks": F.coalesce(old["clicks"], F.lit(0)) + F.col("new"), "interest": F.coalesce(faded, F.lit(0.0)) + F.col("new"), "last_day": F.col("day")}
    clicked = F.col("new").isNotNull()
    values = [F.when(clicked, after[c]).otherwise(F.col(c)).alias(c) for c in old]
    return joined.select(*keys, *values, *[F.when(clicked, old[c]).otherwise(F.col(f"old_{c}")).alias(f"old_{c}") for c in old])


def update_interest(log: DataFrame, table: str, path: str, buckets: int = 16) -> None:
    """Merge the days of ``log`` into the stored ``table``, oldest first.

    Days before the newest one in the table are taken as merged.  The newest is
    merged again, as it may have been stopped midway.  Each day rewrites only
    the buckets with users and houses that it changes.
    """
    spark = log.sparkSession
    values = "clicks bigint, interest double, last_day string"
    schema = f"uid string, house_id string, {values}, {', '.join(f'old_{v}' for v in values.split(', '))}"
    create_keyed_table(spark, table, spark.createDataFrame([], schema).schema, f"{path}/table", buckets)
    newest = read_keyed_table(spark, table).agg(F.max("last_day")).first()[0] or ""

    clicks = log.where(F.col("uid").isNotNull() & F.col("house_id").isNotNull() & (F.col("click_cnt") > 0) & date_of("pt").isNotNull())
    for (day,) in clicks.where(F.col("pt") >= newest).select("pt").distinct().orderBy("pt").collect():
        new = clicks.where(F.col("pt") == day).groupBy(*KEYS).agg(F.sum("click_cnt").alias("new")).withColumn("day", F.lit(day))
        merge_by_key(spark, table, new, KEYS, f"{path}/{day}-{uuid.uuid4().hex}", with_new_day)


def user_house_interest(spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None) -> DataFrame:
    """Every user's interest in the houses they clicked, as of the last click:
    the sum of their clicks, each halved for every week that passed until then."""
    path = path or fresh_dir(spark, "interest")
    table = table or "user_house_interest_" + path.rsplit("-", 1)[-1][:12]
    update_interest(read_table(spark, data_dir, "user_house_daily"), table, path)
    return read_keyed_table(spark, table).select(*COLUMNS)
