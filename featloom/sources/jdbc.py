"""Relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the result of a SQL query, optionally in parallel ranges.

    With ``partition_column`` the query runs once per range of that numeric
    column between ``lower`` and ``upper`` (rows outside still land in the end
    ranges), so ``partitions`` tasks read concurrently.  The query is wrapped
    as a derived table because Spark rejects ``query`` together with
    ``partitionColumn``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()
