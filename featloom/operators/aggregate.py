"""Keyed counts, totals, products and column profiles.

Every aggregation here is algebraic or combinable, so Spark computes partial
results before the shuffle (map-side combine); a hot key costs one partial
row per task, not a straggler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.functions.cells import nan_to_null
from featloom.operators.ordered import exact_median

# Runs of Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS), used to
# split titles into tokens.
UNICODE_WHITESPACE = r"(?U)\s+"


def count_tokens(df: DataFrame, text_col: str, pattern: str = UNICODE_WHITESPACE,
                 token: str = "token") -> DataFrame:
    """Occurrences of each distinct token; empty tokens are dropped."""
    tokens = df.where(F.col(text_col).isNotNull()).select(
        F.explode(F.split(F.col(text_col), pattern)).alias(token)
    )
    return tokens.where(F.col(token) != "").groupBy(token).agg(F.count(F.lit(1)).alias("n"))


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each distinct value of one column (exact comparison)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def count_by_key(df: DataFrame, key: str, value: Column | str, total_type: str = "bigint") -> DataFrame:
    """Per non-null key: ``n`` present values and their ``total`` (null when none)."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(v).alias("n"), F.sum(v).cast(total_type).alias("total"))
    )


def product_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per non-null key, the product of present values (null when none)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.product(value).alias("product"))
    )


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).cast("double").alias("value"))
          for c in columns]
    )
    return df.select(F.inline(pairs))


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, missing, n_distinct, min, max, mean, sample
    stddev and exact median of the present (non-null, non-NaN) values."""
    stacked = _stack(df, columns)
    base = stacked.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("missing"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    med = exact_median(stacked, "value", ["column_name"])
    return base.join(med, "column_name", "left").select(
        "column_name", "n", "missing", "n_distinct", "min", "max", "mean", "stddev", "median"
    )


def column_statistics_approx(df: DataFrame, columns: Sequence[str], rsd: float = 0.01,
                             accuracy: int = 10000) -> DataFrame:
    """Like :func:`column_statistics` with HyperLogLog++ distinct counts and
    a quantile-sketch median; a single pass, bounded memory per column."""
    stacked = _stack(df, columns)
    return stacked.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("missing"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.when(F.count("value") > 0, F.approx_count_distinct("value", rsd)).alias("approx_distinct"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )
