"""Taps: save an intermediate result and continue from the saved copy."""

from __future__ import annotations

from pyspark.sql import DataFrame


def tap(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame that reads the written
    copy, so later steps neither recompute ``df`` nor depend on its lineage
    (a lost executor cannot force the upstream job to run again)."""
    df.write.mode(mode).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)
