"""Streaming jobs over the message feeds of a data folder.

Each job reads its feed as a stream, runs it to completion with a checkpoint
below ``spark.checkpoint.dir`` and returns a batch DataFrame over what the
stream wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from featloom.session import CATALOG_PREFIX, fresh_dir, read_table
from featloom.streaming import jobs
from featloom.streaming.feeds import read_feed


def feed(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``data_dir`` read as a stream of its files."""
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError("streaming jobs read feeds from a folder of files or a topic, not a catalog database")
    schema = read_table(spark, data_dir, table).schema
    # As a pattern the path matches a single file as well as a folder of part files.
    return read_feed(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]", None, schema, max_files_per_trigger=max_files_per_trigger)


def _through_files(spark: SparkSession, stream: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    work = fresh_dir(spark, name)
    jobs.to_files(stream, f"{work}/out", f"{work}/checkpoint", fmt)
    reader = spark.read.schema(stream.schema) if fmt == "json" else spark.read
    return reader.format(fmt).load(f"{work}/out")


def projected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_offset, house_id, total_price and ts of each price message."""
    return _through_files(spark, jobs.project_prices(feed(spark, data_dir, "price_msgs")), "stream_project")


def prices_in_yuan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price message's price in yuan."""
    return _through_files(spark, jobs.price_in_yuan(feed(spark, data_dir, "price_msgs")), "stream_formula")


def price_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each price message's assigned and default stored keys."""
    return _through_files(spark, jobs.row_keys(feed(spark, data_dir, "price_msgs")), "stream_row_key")


def expiring_prices(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 3, 30),
                    ttl_seconds: int = 86400) -> DataFrame:
    """Latest price per house from messages received before ``as_of``,
    stored with an expiry of ``ttl_seconds`` after the write; returns the
    rows still visible at ``as_of``."""
    work = fresh_dir(spark, "stream_ttl")
    jobs.prices_to_store(feed(spark, data_dir, "price_msgs"), f"{work}/store", f"{work}/checkpoint",
                         ttl_seconds=ttl_seconds, before=as_of)
    return jobs.read_store(spark, f"{work}/store", as_of).select("house_id", "total_price", "written_at")


def prices_written_in_groups(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Every price message written in groups of at most ``batch_size``
    records, read back."""
    work = fresh_dir(spark, "stream_write_batching")
    jobs.write_in_groups(feed(spark, data_dir, "price_msgs"), f"{work}/out", f"{work}/checkpoint", batch_size)
    return spark.read.schema("msg_offset bigint, value string").json(f"{work}/out").select("msg_offset", "value")
