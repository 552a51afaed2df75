"""Batch jobs over the price and area message feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featloom.operators.joins import union_sources
from featloom.operators.windows import latest_per_key
from featloom.session import read_table

MESSAGE_COLUMNS = ["msg_offset", "msg_partition", "msg_time", "msg_key", "value"]


def latest_price_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently received price message per key."""
    return latest_per_key(read_table(spark, data_dir, "price_msgs"), "msg_key", ["msg_time", "msg_offset"]) \
        .select(*MESSAGE_COLUMNS)


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price feed followed by the area feed, duplicates kept."""
    return union_sources(read_table(spark, data_dir, "price_msgs"),
                         read_table(spark, data_dir, "area_msgs")).select(*MESSAGE_COLUMNS)
