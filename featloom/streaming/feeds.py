"""Reading message feeds as streams and parsing their JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featloom.functions.json import json_fields, leaf


def read_feed(spark: SparkSession, folder: str, pattern: str | None, schema: StructType,
              recursive: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``, those whose
    names match ``pattern`` if given; new files are picked up by later
    micro-batches.

    The file source records each file it has read in the query checkpoint,
    so a restarted query neither rereads nor skips a file.
    """
    r = spark.readStream.schema(schema)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                    options: dict[str, str] | None = None) -> DataFrame:
    """A message topic as a stream with the feed columns the jobs expect:
    msg_offset, msg_partition, msg_time (receive time, UTC wall clock),
    msg_key and value as text.

    Needs Spark's Kafka connector on the classpath.  The source tracks
    offsets in the query checkpoint, so a restarted query resumes exactly
    where it stopped.
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))
        .alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


# A full ISO-8601 date and time with its zone.
DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def instant(text: Column) -> Column:
    """An ISO-8601 time (``Z`` or an explicit offset) as a time-zone-free
    UTC timestamp, the way the tables store times; null when absent or
    anything else.  It is counted from 1970 in UTC, so the session time zone
    and its clock changes do not matter."""
    return time_of(F.unix_micros(F.when(text.rlike(DATE_TIME), text.try_cast("timestamp"))))


def time_of(micros: Column) -> Column:
    """The time-zone-free UTC timestamp ``micros`` microseconds after 1970 began."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def since_epoch(time: Column | str) -> Column:
    """Microseconds from the start of 1970 to a time-zone-free UTC timestamp, as bigint."""
    passed = (F.col(time) if isinstance(time, str) else time) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (passed.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def parse_messages(feed: DataFrame, field: str, value_name: str | None = None) -> DataFrame:
    """Feed rows with house_id, the JSON-number value of ``house.<field>``,
    ts and ``counts`` (the JSON parsed, house_id non-empty, ts readable)."""
    value_name = value_name or field
    paths = {"house.house_id": "string", f"house.{field}": "double", "ts": "string"}
    p = feed.select("*", json_fields("value", paths).alias("_j"))
    v = leaf("_j", f"house.{field}")
    house = leaf("_j", "house.house_id")
    ts = instant(leaf("_j", "ts"))
    return p.select(
        *feed.columns,
        house.alias("house_id"),
        F.when(F.abs(v) < float("inf"), v).alias(value_name),
        ts.alias("ts"),
        (F.coalesce(house != "", F.lit(False)) & ts.isNotNull()).alias("counts"),
    )
