"""Parsers shared by the jobs: line exports, event payloads, user snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.functions.cells import WHITESPACE, number, split_cells
from featloom.functions.json import json_count, json_fields, leaf, to_count, to_int_strict, to_whole
from featloom.operators.select import composite_key

# Paths of a user snapshot's search_log.
USER_PATHS = {
    "user.uid": "string",
    "user.city_code": "string",
    "user.age": "string",
    "user.edu": "string",
}

# Paths of one showing_lines record.
SHOWING_PATHS = {
    "house.house_code": "string",
    "house.total_showing_cnt": "string",
    "dt": "string",
}


def cells(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), pattern: str = WHITESPACE) -> DataFrame:
    """Add ``_cells``: the line split at every single match of ``pattern``
    (by default one white-space character)."""
    return df.select(*keep, line_col, split_cells(line_col, pattern).alias("_cells"))


def event_counts(events: DataFrame, *keep: str) -> DataFrame:
    """Event rows with ``value``: the click count of click rows and the
    exposure count of exposure rows (null when missing or unreadable)."""
    parsed = events.select(*keep, "log_type", json_fields("data", {"house.click": "variant", "house.exposure": "variant"}).alias("_j"))
    value = F.when(F.col("log_type") == "click", leaf("_j", "house.click")).when(F.col("log_type") == "exposure", leaf("_j", "house.exposure"))
    return parsed.select(*keep, "log_type", json_count(value).alias("value"))


def user_fields(snapshots: DataFrame, *keep: str, read_age: Callable = to_int_strict) -> DataFrame:
    """Snapshot rows with uid, city_code, age (int or null), edu (raw text)
    and user_key = uid_citycode (null when either part is missing)."""
    parsed = snapshots.select(*keep, json_fields("search_log", USER_PATHS).alias("_j"))
    uid = leaf("_j", "user.uid")
    city = leaf("_j", "user.city_code")
    return parsed.select(
        *keep,
        uid.alias("uid"),
        city.alias("city_code"),
        read_age(leaf("_j", "user.age")).try_cast("int").alias("age"),
        leaf("_j", "user.edu").alias("edu"),
        composite_key([uid, city]).alias("user_key"),
    )


def clean_edu(edu: Column) -> Column:
    """Education trimmed and lower-cased; null when absent or empty."""
    return F.nullif(F.lower(F.trim(edu)), F.lit(""))


def showings(lines: DataFrame, line_col: str = "line", read_total: Callable = to_count) -> DataFrame:
    """showing_lines as (house_code, total_showing_cnt, dt), all null for a
    malformed line.  ``read_total`` turns the text of the total into a number."""
    parsed = lines.select(json_fields(line_col, SHOWING_PATHS).alias("_j"))
    return parsed.select(
        leaf("_j", "house.house_code").alias("house_code"),
        read_total(leaf("_j", "house.total_showing_cnt")).alias("total_showing_cnt"),
        leaf("_j", "dt").alias("dt"),
    )


def kv_stat(kv: DataFrame, entry: str, name: str) -> DataFrame:
    """One numeric entry of the ``house:<id>:stat`` map keys, keyed by house id."""
    stat = kv.where((F.col("type") == "map") & F.col("key").startswith("house:") & F.col("key").endswith(":stat"))
    house = F.regexp_extract("key", r"^house:(.*):stat$", 1)
    value = F.try_element_at(F.col("entries"), F.lit(entry))
    return stat.select(house.alias("house_id"), to_whole(value).alias(name))


def kv_stat_numbers(kv: DataFrame, entries: dict[str, str]) -> DataFrame:
    """Several numeric entries (as doubles) of the house stat map keys."""
    stat = kv.where((F.col("type") == "map") & F.col("key").startswith("house:") & F.col("key").endswith(":stat"))
    house = F.regexp_extract("key", r"^house:(.*):stat$", 1)
    return stat.select(
        house.alias("house_id"),
        *[number(F.try_element_at(F.col("entries"), F.lit(e))).alias(n) for e, n in entries.items()],
    )
