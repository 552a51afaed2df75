"""One row per key, and running positions within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.operators.ordered import running_total


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` (compared left to right) per
    non-null key, all columns unchanged.

    Expressed as ``max_by`` over a struct, which aggregates partially before
    the shuffle; a ``row_number`` window would pull a hot key's rows into one
    task.
    """
    cols = [c for c in df.columns]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    )
    return picked.select("_row.*")


def running_index(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  out: str = "idx") -> DataFrame:
    """1-based position of each row within its group under ``order``."""
    return running_total(df, group_cols, order, out=out)
