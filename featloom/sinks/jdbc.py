"""Relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "error",
               properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Write ``df`` to a database table; each task inserts its rows in
    batches of ``batch_size``."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
