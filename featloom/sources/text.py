"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, strip_cr: bool = True) -> DataFrame:
    """Read text files as ``value`` rows, one per line-feed-terminated line.

    Lines are split on line feeds only, so a carriage return inside a line is
    kept; with ``strip_cr`` a carriage return at the end of a line is removed,
    so CRLF files read like LF files.  Files are split across tasks by
    ``spark.sql.files.maxPartitionBytes``.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if strip_cr:
        df = df.select(F.regexp_replace("value", "\r$", "").alias("value"))
    return df
