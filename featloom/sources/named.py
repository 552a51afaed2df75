"""Named datasets: one step's result read by several later steps."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def name_dataset(df: DataFrame, name: str, persist: bool = True) -> DataFrame:
    """Register ``df`` under ``name`` for later steps (``spark.table(name)``)
    and, when several steps share it, persist it so it is computed once.

    Memory-and-disk storage keeps partitions that do not fit in memory; a
    partition lost with an executor is recomputed from its lineage.  Call
    :func:`release` when the last reader is done.
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.createOrReplaceTempView(name)
    return df


def release(df: DataFrame, name: str) -> None:
    """Drop the name and free the persisted data."""
    df.sparkSession.catalog.dropTempView(name)
    df.unpersist()
