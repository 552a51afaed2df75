"""Catalog tables: SQL over named tables and day partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_sql(spark: SparkSession, query: str, args: Mapping[str, object] | Sequence | None = None) -> DataFrame:
    """Run SQL against the session catalog with bound parameters.

    Values are bound as parameters (``:name`` or ``?``), never spliced into
    the text, so they cannot change the query and Catalyst still prunes
    partitions and pushes filters on them.
    """
    return spark.sql(query, args=args) if args is not None else spark.sql(query)


def scan_partition(spark: SparkSession, table: str, day: str, column: str = "pt") -> DataFrame:
    """All rows of one day partition of a partitioned table."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) = :day",
        args={"table": table, "column": column, "day": day},
    )
