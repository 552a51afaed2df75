"""Streaming jobs on feeds written here one file per micro-batch, with a
stop and restart from the checkpoint between files."""

from __future__ import annotations

import datetime as dt
import glob
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from featloom.plans import streams
from featloom.streaming.feeds import read_feed
from tests.conftest import data_dirs, duck, rows_of

SCHEMA = "msg_offset bigint, msg_partition int, msg_time timestamp_ntz, msg_key string, value string"


def _msg(offset, house, field, value, ts, received):
    """A feed message made up for the test."""
    body = {"house": {"house_id": house, field: value}, "ts": ts}
    return (offset, 0, received, house, json.dumps(body))


def _write(spark, folder, part, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{part}")


def _feed(spark, folder):
    return read_feed(spark, folder, "*.parquet", spark.createDataFrame([], SCHEMA).schema,
                     recursive=True, max_files_per_trigger=1)


@pytest.fixture
def work(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def odd(data_root):
    return data_dirs(data_root)[0]


def _latest(rows, field):
    """Brute force: per house, the value of the message with the greatest
    (ts, offset) among those with a present value."""
    best = {}
    for off, house, value, ts in rows:
        if house is None or ts is None or value is None:
            continue
        if house not in best or (ts, off) > best[house][0]:
            best[house] = ((ts, off), value)
    return {h: v for h, (_, v) in best.items()}


def _parsed(con, table, field):
    sql = f"""
    SELECT msg_offset,
           CASE WHEN json_valid(value) THEN nullif(json_extract_string(value, '$.house.house_id'), '') END,
           CASE WHEN json_valid(value) AND json_type(json_extract(value, '$.house.{field}')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(value, '$.house.{field}') AS DOUBLE) END,
           CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMP) END
    FROM {table}"""
    return con.execute(sql).fetchall()


def test_expiring_prices_equal_brute_force(spark, odd):
    as_of = dt.datetime(2024, 3, 30)
    con = duck(odd)
    rows = con.execute("""
      SELECT msg_offset, msg_time,
             CASE WHEN json_valid(value) THEN nullif(json_extract_string(value, '$.house.house_id'), '') END,
             CASE WHEN json_valid(value) AND json_type(json_extract(value, '$.house.price')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract_string(value, '$.house.price') AS DOUBLE) END,
             CASE WHEN json_valid(value) THEN TRY_CAST(json_extract_string(value, '$.ts') AS TIMESTAMP) END
      FROM price_msgs WHERE msg_time < ?""", [as_of]).fetchall()
    best = {}
    for off, received, house, price, ts in rows:
        if house is None or ts is None or price is None:
            continue
        if house not in best or (ts, off) > best[house][0]:
            best[house] = ((ts, off), price, received)
    expect = [(h, price, received) for h, (_, price, received) in best.items()
              if as_of < received + dt.timedelta(seconds=86400)]
    got = streams.expiring_prices(spark, odd).collect()
    assert rows_of(got) == rows_of(expect)


def test_projection_streams(spark, odd):
    n = duck(odd).execute("SELECT count(*) FROM price_msgs").fetchone()[0]
    proj = streams.projected_prices(spark, odd)
    assert proj.count() == n
    yuan = {r.msg_offset: r.price_yuan for r in streams.prices_in_yuan(spark, odd).collect()}
    for r in proj.collect():
        assert (yuan[r.msg_offset] is None) == (r.total_price is None)
        if r.total_price is not None:
            assert yuan[r.msg_offset] == pytest.approx(r.total_price * 10000)
    assert streams.prices_written_in_groups(spark, odd).count() == n
    assert streams.price_row_keys(spark, odd).where(F.col("default_key").isNull()).count() == 0


def test_message_times_are_utc_in_any_session_zone(spark):
    from featloom.streaming.feeds import parse_messages

    t = dt.datetime(2024, 3, 1)
    rows = [_msg(1, "h1", "price", 1.0, "2024-03-01T08:00:00.500Z", t),
            _msg(2, "h1", "price", 1.0, "2024-03-01T16:00:00.500+08:00", t),
            _msg(3, "h1", "price", 1.0, "not a time", t)]
    df = spark.createDataFrame(rows, SCHEMA)
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set(key, zone)
            got = [r.ts for r in parse_messages(df, "price").orderBy("msg_offset").collect()]
            assert got == [dt.datetime(2024, 3, 1, 8, 0, 0, 500000)] * 2 + [None]
    finally:
        spark.conf.set(key, before)
