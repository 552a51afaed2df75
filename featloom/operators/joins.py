"""Key joins.

All joins are equi-joins on named keys.  No side is broadcast by hint: the
sizes here grow with the data, so the choice is left to adaptive execution,
which broadcasts a side only once its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and splits skewed partitions of a
sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def join_variables(sources: Sequence[DataFrame], key) -> DataFrame:
    """Inner-join keyed sources; a key missing from any source is dropped.

    Duplicate keys keep SQL multiplicity: every combination of matching rows
    is a row.  Null keys match nothing.
    """
    if not sources:
        raise ValueError("join_variables needs at least one source")
    keys = _keys(key)
    out = sources[0]
    for s in sources[1:]:
        out = out.join(s, keys, "inner")
    return out


def join_full_outer(left: DataFrame, right: DataFrame, key) -> DataFrame:
    """Full outer join on a key; the key column holds whichever side is present.

    Rows whose key is null never match and appear once, unmatched.  Adaptive
    execution cannot split a hot key of a full outer join, but it can in a left
    join; the unmatched rows of the right side and those without a key, which
    need no match, are appended to one.  Clashing non-key columns are an error.
    """
    keys = _keys(key)
    if clash := (set(left.columns) & set(right.columns)) - set(keys):
        raise ValueError(f"columns {sorted(clash)} exist on both sides of the join")
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    some, others = left.where(known), right.where(known)
    return union_sources(
        some.join(others, keys, "left"),
        others.join(some.select(*keys).distinct(), keys, "left_anti"),
        left.where(~known), right.where(~known))


def join_many_to_one(fact: DataFrame, dims: Sequence[DataFrame], key, check_unique: bool = False) -> DataFrame:
    """Attach one-row-per-key dimensions to every fact row (left joins).

    The fact row count never changes when each dimension has one row per key;
    ``check_unique`` verifies that with one aggregation per dimension.
    Clashing non-key column names are an error.
    """
    keys = _keys(key)
    out = fact
    for d in dims:
        clash = (set(out.columns) & set(d.columns)) - set(keys)
        if clash:
            raise ValueError(f"columns {sorted(clash)} exist on both sides of the join")
        if check_unique:
            dup = d.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
            if dup:
                raise ValueError("a dimension has more than one row for a key")
        out = out.join(d, keys, "left")
    return out


def lookup_keys(df: DataFrame, keys: DataFrame, key) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``; each row at most once however
    often the key repeats in ``keys`` (a left semi join)."""
    return df.join(keys, _keys(key), "left_semi")


def lookup_values(df: DataFrame, key: str, values) -> DataFrame:
    """Rows of ``df`` whose key is one of a short literal list (an ``IN``
    predicate, which Parquet scans can push down)."""
    return df.where(F.col(key).isin(list(values)))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Append frames, matching columns by name and keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
