"""A wide per-house feature table built from every house-keyed source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import cell_number, cell_text, nan_to_null
from featloom.functions.formula import ratio
from featloom.operators.joins import join_many_to_one
from featloom.plans.events import events, house_ctr, recommend_doc_counts
from featloom.plans.lines import latest_showing
from featloom.plans.parse import cells, kv_stat_numbers
from featloom.session import read_table


def house_feature_table(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = dt.datetime(2024, 3, 31)) -> DataFrame:
    """One row per listing with its features from every source.

    city_code and unit_price from the listing table; clicks_7d, exposures_7d
    and ctr_7d from the event log over the week before ``as_of``; shown, the
    times the house appeared in recommendation lists; showings, the latest
    showing total; follow_cnt and visit_cnt from the key/value snapshot;
    rating_n and rating_mean over the present rating scores.  Each source is
    reduced to one row per house before it is joined, so the joins never
    multiply rows and the log's hot listing is absorbed by partial
    aggregation.  Missing counts are 0; missing rates and values are null.
    """
    base = read_table(spark, data_dir, "listings").select(
        "house_id", "city_code", ratio(nan_to_null("total_price"), nan_to_null("area")).alias("unit_price"))
    ctr = house_ctr(events(spark, data_dir), as_of).select(
        "house_id", F.col("clicks").alias("clicks_7d"), F.col("exposures").alias("exposures_7d"),
        F.col("ctr").alias("ctr_7d"))
    shown = recommend_doc_counts(spark, data_dir).select("house_id", "shown")
    showings = latest_showing(spark, data_dir).select("house_id", F.col("total_showing_cnt").alias("showings"))
    stats = kv_stat_numbers(read_table(spark, data_dir, "kv_dump"),
                            {"follow_cnt": "follow_cnt", "visit_cnt": "visit_cnt"})
    r = cells(read_table(spark, data_dir, "rating_lines")).select(
        cell_text("_cells", 0).alias("house_id"), cell_number("_cells", 2).alias("a"))
    ratings = r.where(F.col("house_id").isNotNull()).groupBy("house_id").agg(
        F.count("a").alias("rating_n"), F.avg("a").alias("rating_mean"))

    wide = join_many_to_one(base, [ctr, shown, showings, stats, ratings], "house_id")
    return wide.select(
        "house_id", "city_code", "unit_price",
        F.coalesce("clicks_7d", F.lit(0)).cast("bigint").alias("clicks_7d"),
        F.coalesce("exposures_7d", F.lit(0)).cast("bigint").alias("exposures_7d"),
        "ctr_7d",
        F.coalesce("shown", F.lit(0)).cast("bigint").alias("shown"),
        "showings", "follow_cnt", "visit_cnt",
        F.coalesce("rating_n", F.lit(0)).cast("bigint").alias("rating_n"),
        "rating_mean",
    )
