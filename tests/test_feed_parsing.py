"""Message feeds: layouts, times and values that are easy to misread.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
from featloom.plans import streams
from featloom.streaming.feeds import parse_messages


def _messages(spark, values, time="2024-03-01 00:00:00.000001"):
    rows = [(i, 0, time, "k", v if isinstance(v, str) else json.dumps(v)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_time string, msg_key string, value string")
    return frame.withColumn("msg_time", frame.msg_time.cast("timestamp_ntz"))


def test_times_do_not_depend_on_the_session_zone(spark):
    texts = ["2024-11-03T08:30:00Z", "2024-11-03T09:30:00.123Z", "2024-11-03T10:30:00+01:00", "10:00", "2024-11-03", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = parse_messages(_messages(spark, [{"house": {"house_id": "h", "price": 1}, "ts": t} for t in texts]), "price").orderBy("msg_offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = dt.datetime(2024, 11, 3)
    assert [r.ts for r in got] == [day.replace(hour=8, minute=30), day.replace(hour=9, minute=30, microsecond=123000),
                                   day.replace(hour=9, minute=30), None, None, None]


def test_infinite_values_are_missing_and_empty_ids_stay(spark):
    house = [{"house_id": "", "price": 1.5}, {"house_id": "h", "price": "Infinity"}, {"price": 2}]
    got = parse_messages(_messages(spark, [{"house": h, "ts": "2024-03-01T00:00:00Z"} for h in house]), "price").orderBy("msg_offset").collect()
    assert [(r.house_id, r.price, r.counts) for r in got] == [("", 1.5, False), ("h", None, True), (None, 2.0, False)]


def test_a_feed_may_be_a_file_or_a_folder_of_parts(spark, tmp_path):
    values = [{"house": {"house_id": f"h{i}", "price": i}, "ts": "2024-03-01T00:00:00Z"} for i in range(9)]
    _messages(spark, values).repartition(3).write.parquet(f"{tmp_path}/price_msgs.parquet")
    assert streams.projected_prices(spark, str(tmp_path)).count() == 9
