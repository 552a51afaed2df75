"""Jobs over the delimited and JSON-line text exports.

listing_lines holds ``house_id json a b x`` separated by single spaces,
rating_lines ``house_id kind a tag`` separated by tabs, and showing_lines one
JSON record per line.  Cells are split at every single white-space character,
so blank cells and short lines keep every later cell in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.cells import WHITESPACE, cell, cell_number, cell_text, number
from featloom.functions.formula import linear_score, sigmoid
from featloom.functions.json import is_json_object, json_fields, leaf, to_count, to_whole
from featloom.operators.aggregate import count_values, product_by_key
from featloom.operators.fill import fill_blank_cells
from featloom.operators.joins import join_full_outer, join_variables
from featloom.operators.select import cast_cells, select_fields
from featloom.plans.parse import cells, showings
from featloom.session import fresh_dir, read_table
from featloom.sinks.files import write_delimited
from featloom.sinks.tables import save_table
from featloom.sources.jsonl import read_json_lines
from featloom.sources.text import read_lines



def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The space-delimited listing export (one ``line`` per row)."""
    return read_table(spark, data_dir, "listing_lines")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-delimited rating export (one ``line`` per row)."""
    return read_table(spark, data_dir, "rating_lines")


def showing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON-lines showing export (one ``line`` per row)."""
    return read_table(spark, data_dir, "showing_lines")


# ---------------------------------------------------------------- projections

def select_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """house_id and b of each listing line, as unchanged cell text."""
    return select_fields(listing_lines(spark, data_dir), {"house_id": 0, "b": 3})


def cast_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing-line fields: unparsable values become null; age is the
    JSON integer at house.age of cell 1."""
    c = cells(listing_lines(spark, data_dir))
    j = json_fields(cell(F.col("_cells"), 1), {"house.age": "int"})
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        leaf(j, "house.age").alias("age"),
        cell_number("_cells", 2).alias("a"),
        cell_number("_cells", 3).alias("b"),
        cell_number("_cells", 4).alias("x"),
    )


def key_by_json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines keyed by house.houseid inside the JSON cell, with a."""
    c = cells(listing_lines(spark, data_dir))
    j = json_fields(cell(F.col("_cells"), 1), {"house.houseid": "string"})
    return c.select(leaf(j, "house.houseid").alias("house_id"), cell_number("_cells", 2).alias("a"))


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """rating_lines split into typed cells by position (tabs or spaces)."""
    return cast_cells(
        rating_lines(spark, data_dir),
        {"house_id": (0, "string"), "kind": (1, "string"), "a": (2, "double"), "tag": (3, "string")},
    )


# ---------------------------------------------------------------- fills

def fill_b_constant(spark: SparkSession, data_dir: str, value: float = 4.0) -> DataFrame:
    """b (cell 3) of each listing line with missing values replaced by ``value``."""
    c = cells(listing_lines(spark, data_dir))
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        F.coalesce(cell_number("_cells", 3), F.lit(value)).alias("b"),
    )


def fill_blank_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing line with its blank cells replaced by the text 4."""
    c = cells(listing_lines(spark, data_dir))
    return c.select("line", fill_blank_cells("_cells").alias("cells"))


# ---------------------------------------------------------------- formulas

def listing_formula_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """a*x + b per listing line, with a, b, x = cells 2, 3, 4."""
    c = cells(listing_lines(spark, data_dir))
    v = c.select(
        cell_text("_cells", 0).alias("house_id"),
        cell_number("_cells", 2).alias("a"),
        cell_number("_cells", 3).alias("b"),
        cell_number("_cells", 4).alias("x"),
    )
    return v.select("house_id", (F.col("a") * F.col("x") + F.col("b")).alias("value"))


def listing_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic function of cell 4 of each listing line."""
    c = cells(listing_lines(spark, data_dir))
    v = c.select(cell_text("_cells", 0).alias("house_id"), cell_number("_cells", 4).alias("z"))
    return v.select("house_id", "z", sigmoid("z").alias("s"))


def positional_score(lines: DataFrame, positions: dict[str, int], fill_blanks: str | None = None,
                     score: Callable[..., Column] = linear_score, line_col: str = "line", pattern: str = WHITESPACE) -> DataFrame:
    """Score each line with ``score``, whose arguments are named by
    ``positions`` and read from the cells there.  With ``fill_blanks``, every empty cell, and every bound cell
    past the end of the line, reads as that text first."""
    c = cells(lines, line_col, pattern=pattern)
    bound = {}
    for name, i in positions.items():
        raw = cell(F.col("_cells"), i)
        if fill_blanks is not None:
            raw = F.coalesce(F.nullif(raw, F.lit("")), F.lit(fill_blanks))
        bound[name] = number(raw)
    return c.select(line_col, score(**bound).alias("score"))


def listing_positional_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """sigmoid(a*x+b) per listing line from cells x=2, a=3, b=4, no fill."""
    return positional_score(listing_lines(spark, data_dir), {"x": 2, "a": 3, "b": 4})


def listing_positional_score_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`listing_positional_score`, after replacing blank cells by 4."""
    return positional_score(listing_lines(spark, data_dir), {"x": 2, "a": 3, "b": 4}, fill_blanks="4")


# ---------------------------------------------------------------- aggregates

def rating_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house, the product of its present rating scores."""
    c = cells(rating_lines(spark, data_dir))
    v = c.select(cell_text("_cells", 0).alias("house_id"), cell_number("_cells", 2).alias("a"))
    return product_by_key(v, "house_id", "a")


def count_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Occurrences of each distinct line."""
    return count_values(lines, line_col).withColumnRenamed(line_col, "line")


# ---------------------------------------------------------------- JSON lines

def scan_showings(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """showing_lines with a fixed schema and a malformed flag.

    With ``quarantine``, malformed lines are also written there unchanged for
    inspection.
    """
    lines = showing_lines(spark, data_dir)
    out = read_json_lines(
        lines,
        {"house.house_code": "string", "house.total_showing_cnt": "string", "dt": "string"},
    )
    out = out.withColumn("total_showing_cnt", to_count("total_showing_cnt"))
    quarantine = quarantine or fresh_dir(spark, "showing_lines_malformed")
    if quarantine:
        lines.where(~is_json_object("line")).select("line").write.mode("error").text(quarantine)
    return out.select("house_code", "total_showing_cnt", "dt", "malformed")


def latest_showing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house, the greatest dt among its readable lines and the largest
    showing total on that dt (one partial aggregation, skew-safe)."""
    s = showings(showing_lines(spark, data_dir))
    ok = s.where(F.col("house_code").isNotNull() & F.col("total_showing_cnt").isNotNull())
    best = ok.groupBy("house_code").agg(F.max(F.struct("dt", "total_showing_cnt")).alias("_m"))
    return best.select(
        F.col("house_code").alias("house_id"), F.col("_m.dt").alias("dt"),
        F.col("_m.total_showing_cnt").alias("total_showing_cnt"),
    )


def join_listing_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of listing lines (key by position) with showing lines
    (key inside the JSON)."""
    c = cells(listing_lines(spark, data_dir))
    left = c.select(cell_text("_cells", 0).alias("house_id"), cell_number("_cells", 2).alias("a"))
    s = showings(showing_lines(spark, data_dir), read_total=to_whole)
    right = s.select(F.col("house_code").alias("house_id"), F.col("total_showing_cnt").alias("showings"))
    return join_full_outer(left, right, "house_id").select("house_id", "a", "showings")


# ---------------------------------------------------------------- keyed scores

def listing_variables(lines: DataFrame, line_col: str = "line", b_fill: float = 4.0,
                      x_path: str = "house.age") -> DataFrame:
    """Key, x = ``x_path`` in the JSON cell 1 (no fill) and b = cell 3
    filled with ``b_fill``, per line; lines with an empty key are dropped."""
    c = cells(lines, line_col)
    j = json_fields(cell(F.col("_cells"), 1), {x_path: "string"})
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        number(leaf(j, x_path)).alias("x"),
        F.coalesce(cell_number("_cells", 3), F.lit(b_fill)).alias("b"),
    ).where(F.col("house_id").isNotNull())


def rating_variables(lines: DataFrame, line_col: str = "line", a_fill: float = 3.0) -> DataFrame:
    """Key and a = cell 2 filled with ``a_fill`` per rating line."""
    c = cells(lines, line_col)
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        F.coalesce(cell_number("_cells", 2), F.lit(a_fill)).alias("a"),
    ).where(F.col("house_id").isNotNull())


def score_variables(listings_lines: DataFrame, ratings_lines: DataFrame, line_col: str = "line",
                    x_path: str = "house.age") -> DataFrame:
    """One row per key and pair of matching lines: house_id, x, a, b."""
    joined = join_variables(
        [listing_variables(listings_lines, line_col, x_path=x_path), rating_variables(ratings_lines, line_col)],
        "house_id",
    )
    return joined.select("house_id", "x", "a", "b")


def keyed_score(listings_lines: DataFrame, ratings_lines: DataFrame, line_col: str = "line",
                x_path: str = "house.age") -> DataFrame:
    """sigmoid(a*x+b) per key and pair of matching lines of two exports: x
    from the JSON cell of the first (no fill), b from its cell 3 (missing:
    4.0) and a from cell 2 of the second (missing: 3.0)."""
    v = score_variables(listings_lines, ratings_lines, line_col, x_path)
    return v.select("house_id", linear_score("a", "x", "b").alias("score"))


def keyed_score_job(spark: SparkSession, listing_text: str, rating_text: str, table: str,
                    path: str) -> DataFrame:
    """Read both exports as text files, score every key and write the scores
    as a catalog table at ``path``; returns the written table."""
    scores = keyed_score(read_lines(spark, listing_text), read_lines(spark, rating_text), "value")
    save_table(scores, table, path)
    return spark.table(table)


def two_stage_score_job(spark: SparkSession, listing_text: str, rating_text: str, work_dir: str) -> DataFrame:
    """Stage one writes the cleaned, joined variables (key, x, a, b) as
    tab-delimited text; stage two reads that file back by position, scores
    it and writes the scores as delimited text.  Returns the scores."""
    stage_one = f"{work_dir}/variables"
    v = score_variables(read_lines(spark, listing_text), read_lines(spark, rating_text), "value")
    write_delimited(v, stage_one, ["house_id", "x", "a", "b"], check=False)

    back = read_lines(spark, stage_one)
    c = back.select(F.split("value", "\t", -1).alias("_cells"))
    typed = c.select(
        cell_text("_cells", 0).alias("house_id"),
        cell_number("_cells", 1).alias("x"),
        cell_number("_cells", 2).alias("a"),
        cell_number("_cells", 3).alias("b"),
    )
    scored = typed.select("house_id", "x", "a", "b", linear_score("a", "x", "b").alias("score"))
    write_delimited(scored, f"{work_dir}/scores", check=False)
    return read_scores(spark, f"{work_dir}/scores")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the delimited scores written by :func:`two_stage_score_job`."""
    c = read_lines(spark, path).select(F.split("value", "\t", -1).alias("_cells"))
    return c.select(
        cell_text("_cells", 0).alias("house_id"),
        cell_number("_cells", 1).alias("x"),
        cell_number("_cells", 2).alias("a"),
        cell_number("_cells", 3).alias("b"),
        cell_number("_cells", 4).alias("score"),
    )


def line_counts_job(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of each distinct line of a text export read from files.

    Lines are compared exactly, so a carriage return before the line feed
    stays part of its line."""
    return count_lines(read_lines(spark, path, strip_cr=False))
