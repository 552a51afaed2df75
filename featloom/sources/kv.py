"""Key/value store snapshots of maps, sets and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_kv(df: DataFrame, key: str = "key", type_col: str = "type",
               entries: str = "entries", items: str = "items") -> DataFrame:
    """One row per map entry, set member or list element.

    Map entries give ``name`` and ``value``; set members give ``value``; list
    elements give ``pos`` (zero-based) and ``value``, repeats kept.  Empty or
    null collections give no rows.  One ``inline`` over a per-row array keeps
    this a single narrow projection.
    """
    as_map = F.transform(
        F.map_entries(F.col(entries)),
        lambda e: F.struct(e["key"].alias("name"), F.lit(None).cast("int").alias("pos"),
                           e["value"].alias("value")),
    )
    as_set = F.transform(
        F.col(items),
        lambda v: F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("pos"),
                           v.alias("value")),
    )
    as_list = F.transform(
        F.col(items),
        lambda v, i: F.struct(F.lit(None).cast("string").alias("name"), i.alias("pos"), v.alias("value")),
    )
    members = (
        F.when(F.col(type_col) == "map", as_map)
        .when(F.col(type_col) == "set", as_set)
        .when(F.col(type_col) == "list", as_list)
    )
    return df.select(key, type_col, F.inline(F.coalesce(members, F.array()))).select(
        key, type_col, "name", "pos", "value"
    )
