"""Jobs over the listing master table and the key/value snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import cell_number, cell_text, nan_to_null, number
from featloom.functions.formula import linear_score, ratio, sigmoid
from featloom.functions.json import to_whole
from featloom.operators.aggregate import column_statistics, count_tokens
from featloom.operators.encode import value_weight
from featloom.operators.fill import FieldRule, fill_mean, fill_median, fill_median_approx, pretreat
from featloom.operators.filters import keep
from featloom.operators.joins import join_variables
from featloom.plans.parse import cells, kv_stat, kv_stat_numbers, showings
from featloom.session import fresh_dir, read_table
from featloom.sinks.files import write_delimited
from featloom.sinks.kv import to_kv, write_kv_files
from featloom.sinks.tap import tap
from featloom.sources.kv import flatten_kv
from featloom.sources.named import name_dataset, release
from featloom.sources.text import read_lines

LISTING_COLUMNS = ["house_id", "city_code", "total_price", "area", "rooms", "listed_at", "status", "title"]


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing master table, one row per house."""
    return read_table(spark, data_dir, "listings")


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated token of listing titles."""
    return count_tokens(listings(spark, data_dir), "title")


def price_filled_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing prices with missing ones replaced by the mean price."""
    return fill_mean(listings(spark, data_dir).select("house_id", "total_price"), ["total_price"])


def area_filled_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing areas with missing ones replaced by the exact median area."""
    return fill_median(listings(spark, data_dir).select("house_id", "area"), ["area"])


def area_filled_with_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing areas with missing ones replaced by an approximate median."""
    return fill_median_approx(listings(spark, data_dir).select("house_id", "area"), ["area"])


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-field filter and fill: total_price <= 1000 with a mean fill, area
    > 0 with an exact median fill, each statistic over its own field."""
    return pretreat(
        listings(spark, data_dir).select("house_id", "total_price", "area"),
        [
            FieldRule("total_price", ("total_price", "<=", 1000.0), "mean"),
            FieldRule("area", ("area", ">", 0.0), "median"),
        ],
    )


def cheap_listings(spark: SparkSession, data_dir: str, symbol: str = "<=", value: float = 300.0) -> DataFrame:
    """Listings whose total_price compares true with ``value``."""
    return keep(listings(spark, data_dir), ("total_price", symbol, value)).select(*LISTING_COLUMNS)


def mid_size_or_large_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area >= 60 && area < 120) || rooms >= 4."""
    rule = ("||", [("&&", [("area", ">=", 60.0), ("area", "<", 120.0)]), ("rooms", ">=", 4)])
    return keep(listings(spark, data_dir), rule).select("house_id", "area", "rooms")


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """total_price / area per listing; null when undefined."""
    l = listings(spark, data_dir)
    return l.select(
        "house_id",
        ratio(nan_to_null("total_price"), nan_to_null("area")).alias("unit_price"),
    )


def price_share_of_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price as a share of its city's total price."""
    l = listings(spark, data_dir).select("house_id", "city_code", "total_price")
    return value_weight(l, "total_price", ["city_code"], "weight").select(
        "house_id", "city_code", "total_price", "weight"
    )


def listing_statistics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profile total_price, area and rooms; optionally write the rows to
    ``out`` as tab-delimited text."""
    stats = column_statistics(listings(spark, data_dir), ["total_price", "area", "rooms"])
    out = out or fresh_dir(spark, "listing_statistics")
    stats.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def write_listing_attributes(spark: SparkSession, data_dir: str, path: str | None = None,
                             mode: str = "error") -> DataFrame:
    """Write house_id, city_code, total_price, area and rooms as
    tab-delimited text (empty cell for null) and read the files back by
    position.  The write refuses an existing target unless ``mode`` is
    overwrite or append, and rejects values holding a tab or line break."""
    path = path or fresh_dir(spark, "listing_attributes")
    cols = ["house_id", "city_code", "total_price", "area", "rooms"]
    write_delimited(listings(spark, data_dir), path, cols, mode=mode)
    c = read_lines(spark, path).select(F.split("value", "\t", -1).alias("_cells"))
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        cell_text("_cells", 1).alias("city_code"),
        cell_text("_cells", 2).try_cast("double").alias("total_price"),
        cell_text("_cells", 3).try_cast("double").alias("area"),
        cell_text("_cells", 4).try_cast("int").alias("rooms"),
    )


def shared_cleaned_listings(spark: SparkSession, data_dir: str, name: str = "cleaned_listings") -> DataFrame:
    """Clean the listings once, name the result, and let two later steps
    read it by name: the unit price per listing and the listing's share of
    its city's cleaned total price.  Returns house_id, unit_price, weight.

    The result is written, so that the named data can be released."""
    base = cleaned_listings(spark, data_dir).join(
        listings(spark, data_dir).select("house_id", "city_code"), "house_id")
    base = name_dataset(base, name)
    unit = spark.table(name).select("house_id", ratio(F.col("total_price"), F.col("area")).alias("unit_price"))
    share = value_weight(spark.table(name), "total_price", ["city_code"], "weight").select("house_id", "weight")
    try:
        return tap(unit.join(share, "house_id"), fresh_dir(spark, name))
    finally:
        release(base, name)


def listing_attributes_kv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Listing attributes as ``house:<id>:attr`` keys with a JSON value,
    written as JSON lines to ``out`` for a bulk loader; returns what was
    written."""
    l = listings(spark, data_dir)
    key = F.concat(F.lit("house:"), F.col("house_id"), F.lit(":attr"))
    kv = to_kv(l, key, ["city_code", "total_price", "area", "rooms"])
    out = out or fresh_dir(spark, "listing_attributes_kv")
    write_kv_files(kv, out)
    return spark.read.schema(kv.schema).json(out)


def flatten_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entry, member or element of the key/value snapshot."""
    return flatten_kv(read_table(spark, data_dir, "kv_dump"))


def joined_house_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of price (listings), showings (showing lines) and follows
    (snapshot) on the house key."""
    price = listings(spark, data_dir).select("house_id", F.col("total_price").alias("price"))
    s = showings(read_table(spark, data_dir, "showing_lines"), read_total=to_whole)
    shows = s.where(F.col("house_code").isNotNull()).select(
        F.col("house_code").alias("house_id"), F.col("total_showing_cnt").alias("showings")
    )
    follows = kv_stat(read_table(spark, data_dir, "kv_dump"), "follow_cnt", "follows")
    return join_variables([price, shows, follows], "house_id").select("house_id", "price", "showings", "follows")


def combined_operator_tree(spark: SparkSession, data_dir: str, tree: Column | None = None) -> DataFrame:
    """Evaluate an expression over follow_cnt and visit_cnt of the snapshot and
    price of the listing table, joined on the house key; by default follows and
    visits together for each unit of the price."""
    stats = kv_stat_numbers(read_table(spark, data_dir, "kv_dump"),
                            {"follow_cnt": "follow_cnt", "visit_cnt": "visit_cnt"})
    price = listings(spark, data_dir).select("house_id", nan_to_null("total_price").alias("price"))
    joined = join_variables([stats, price], "house_id")
    return joined.select("house_id", (ratio(F.col("follow_cnt") + F.col("visit_cnt"), "price") if tree is None else tree).alias("value"))


def multi_store_score(ratings: DataFrame, showing: DataFrame, listing_areas: DataFrame,
                      kv: DataFrame) -> DataFrame:
    """score = sigmoid(a*x + b/d) with a from rating lines (filled with 1.0,
    kept when <= 5), x from showing lines, b from the snapshot's follow_cnt
    and d from the listing areas (``house_id, area``, typically read over
    JDBC); a house needs all four."""
    c = cells(ratings)
    a = c.select(cell_text("_cells", 0).alias("house_id"),
                 F.coalesce(cell_number("_cells", 2), F.lit(1.0)).alias("a"))
    a = a.where(F.col("house_id").isNotNull() & (F.col("a") <= 5.0))
    s = showings(showing, read_total=number)
    x = s.where(F.col("house_code").isNotNull()).select(
        F.col("house_code").alias("house_id"), F.col("total_showing_cnt").cast("double").alias("x"))
    b = kv_stat_numbers(kv, {"follow_cnt": "b"})
    d = listing_areas.select("house_id", nan_to_null("area").alias("d"))
    joined = join_variables([a, x, b, d], "house_id")
    return joined.select("house_id", sigmoid(F.col("a") * F.col("x") + ratio("b", "d")).alias("score"))


def multi_store_score_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`multi_store_score` with every source read from ``data_dir``.

    In production the listing areas come from the relational database with
    :func:`featloom.sources.jdbc.read_jdbc`; here they are read from the
    listing table's Parquet file.
    """
    return multi_store_score(
        read_table(spark, data_dir, "rating_lines"),
        read_table(spark, data_dir, "showing_lines"),
        listings(spark, data_dir).select("house_id", "area"),
        read_table(spark, data_dir, "kv_dump"),
    )


def listing_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several independent features, each with its own formula and source,
    as (feature, house_id, value) rows of one job.

    line_score is sigmoid(a*x+b) of each listing line (x, a, b = cells 2, 3,
    4); unit_price is total_price / area of each listing.
    """
    c = cells(read_table(spark, data_dir, "listing_lines"))
    line_score = c.select(
        F.lit("line_score").alias("feature"),
        cell_text("_cells", 0).alias("house_id"),
        linear_score(a=cell_number("_cells", 3), x=cell_number("_cells", 2), b=cell_number("_cells", 4)).alias("value"),
    )
    unit = listings(spark, data_dir).select(
        F.lit("unit_price").alias("feature"), "house_id",
        ratio(nan_to_null("total_price"), nan_to_null("area")).alias("value"),
    )
    return line_score.unionByName(unit)


def house_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag of the snapshot's ``house:<id>:tags`` sets: the number of
    listings carrying it and their mean unit price (over listings with one)."""
    kv = read_table(spark, data_dir, "kv_dump").where(
        (F.col("type") == "set") & F.col("key").startswith("house:") & F.col("key").endswith(":tags"))
    tags = kv.select(F.regexp_extract("key", r"^house:(.*):tags$", 1).alias("house_id"),
                     F.explode(F.array_distinct("items")).alias("tag")).where(F.col("tag").isNotNull())
    prices = listings(spark, data_dir).select(
        "house_id", ratio(nan_to_null("total_price"), nan_to_null("area")).alias("unit_price"))
    joined = tags.join(prices, "house_id", "inner")
    return joined.groupBy("tag").agg(F.count(F.lit(1)).alias("listings"), F.avg("unit_price").alias("mean_unit_price"))


def recent_view_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a ``user:<id>:recent`` list in the snapshot: how many
    distinct houses the list holds, how many of them the user clicked in the
    event log, and that share."""
    kv = read_table(spark, data_dir, "kv_dump").where(
        (F.col("type") == "list") & F.col("key").startswith("user:") & F.col("key").endswith(":recent"))
    recent = kv.select(F.regexp_extract("key", r"^user:(.*):recent$", 1).alias("uid"),
                       F.explode(F.array_distinct("items")).alias("house_id")).where(F.col("house_id").isNotNull())
    clicked = (
        read_table(spark, data_dir, "house_events")
        .where((F.col("log_type") == "click") & F.col("uid").isNotNull() & F.col("house_id").isNotNull())
        .select("uid", "house_id").distinct().withColumn("_hit", F.lit(1))
    )
    per_user = recent.join(clicked, ["uid", "house_id"], "left").groupBy("uid").agg(
        F.count(F.lit(1)).alias("recent"), F.count("_hit").alias("clicked"))
    return per_user.withColumn("share", ratio(F.col("clicked"), F.col("recent")))
