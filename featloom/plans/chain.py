"""A configurable step chain: full outer join, keyed count, union,
statistics and a final formula, each step a DataFrame handed to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import cell_number, cell_text
from featloom.functions.formula import ratio
from featloom.operators.aggregate import column_statistics, count_by_key
from featloom.operators.fill import fill_constant
from featloom.operators.joins import join_full_outer, union_sources
from featloom.plans.parse import cells
from featloom.session import fresh_dir, read_table
from featloom.sinks.tap import tap


def join_count_union(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     final: Column | None = None) -> DataFrame:
    """Run the chain over the daily log, the listings and the rating lines.

    1. count: per house, the number of log rows and the total of click_cnt, a
       missing count filled with 0;
    2. join: full outer join of those counts with the listings on house_id; a
       listing without log rows has n and total 0.  Counting first leaves one
       row per house to join, however hot a house is;
    3. union: those per-house counts beside per-house counts of the rating
       lines' scores (missing scores skipped), labelled by ``source``;
    4. statistics: a profile of the union's n and total, saved under
       ``work_dir`` with the union itself;
    5. formula: ``final`` over each union row (default the mean per row).

    Returns source, house_id, n, total and value.
    """
    work_dir = work_dir or fresh_dir(spark, "join_count_union")
    log = read_table(spark, data_dir, "user_house_daily").select("house_id", "click_cnt")
    counts = count_by_key(fill_constant(log, {"click_cnt": 0}), "house_id", "click_cnt")
    listed = read_table(spark, data_dir, "listings").select("house_id")
    clicks = fill_constant(join_full_outer(counts, listed, "house_id"), {"n": 0, "total": 0})

    r = cells(read_table(spark, data_dir, "rating_lines")).select(
        cell_text("_cells", 0).alias("house_id"), cell_number("_cells", 2).alias("a"))
    ratings = count_by_key(r, "house_id", "a", total_type="double")

    union = union_sources(
        clicks.select(F.lit("clicks").alias("source"), "house_id", "n", F.col("total").cast("double").alias("total")),
        ratings.select(F.lit("ratings").alias("source"), "house_id", "n", "total"),
    )
    union = tap(union, f"{work_dir}/union")
    column_statistics(union, ["n", "total"]).write.mode("error").parquet(f"{work_dir}/statistics")
    return union.select("source", "house_id", "n", "total", (ratio("total", "n") if final is None else final).alias("value"))
