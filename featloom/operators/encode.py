"""Multi-dimensional features: value sets, weights and one-hot indices.

Group statistics are aggregated and joined back rather than computed with a
window, so a hot group never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.session import reliable_checkpoint


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def value_set(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """Attach the ascending distinct non-null values of ``value`` per group.

    Rows whose group key is null get null; a group without values gets [].
    """
    by = list(by)
    keyed = df
    for b in by:
        keyed = keyed.where(F.col(b).isNotNull())
    sets = (
        keyed.groupBy(*by)
        .agg(F.sort_array(F.collect_set(value)).alias(out))
    )
    return df.join(sets, by, "left")


def value_weight(df: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    """Attach ``value / sum(value)`` within its group (null for a null group
    key, a null value or a zero sum)."""
    by = list(by)
    present = df.where(F.col(value).isNotNull())
    for b in by:
        present = present.where(F.col(b).isNotNull())
    totals = present.groupBy(*by).agg(F.sum(value).alias("_total"))
    joined = df.join(totals, by, "left")
    return joined.withColumn(out, ratio(F.col(value), F.col("_total"))).drop("_total")


def index_vocabulary(df: DataFrame, column: str, index: str = "index") -> tuple[DataFrame, int]:
    """Zero-based dense index of the distinct non-null values of ``column``
    in ascending (code point) order, and the vocabulary size.

    The vocabulary is range-partitioned and checkpointed; each value's index is
    its partition's offset plus its position inside the partition, so no
    single task or the driver ever holds the vocabulary.
    """
    vocab = df.select(column).where(F.col(column).isNotNull()).distinct()
    ordered = vocab.repartitionByRange(F.col(column).asc()).sortWithinPartitions(column)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    ordered = reliable_checkpoint(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # A window over the whole size table is fine: it has one row per partition.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    size = offsets.agg(F.sum("_n")).first()[0] or 0
    # One row per partition of the vocabulary: its size is bounded by the
    # partition count, so broadcasting it is safe at any data size.
    indexed = ordered.join(F.broadcast(offsets.select("_pid", "_off")), "_pid").select(
        column, (F.col("_off") + F.col("_pos")).cast("int").alias(index)
    )
    return indexed, int(size)


def one_hot(df: DataFrame, column: str, index: str, size: str) -> DataFrame:
    """Attach a one-hot encoding of ``column`` as (index, size): the vector has
    a single 1 at ``index`` of ``size`` positions; a null value has a null
    index."""
    indexed, n = index_vocabulary(df, column, index)
    return df.join(indexed, column, "left").withColumn(size, F.lit(n).cast("int"))
