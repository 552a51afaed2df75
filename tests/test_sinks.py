"""Sinks: written data read back equals the input."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from featloom.functions.cells import cell_number, cell_text
from featloom.sinks.files import write_delimited
from featloom.sinks.kv import to_kv
from featloom.sinks.tap import tap
from featloom.sources.text import read_lines
from tests.conftest import rows_of


def test_delimited_round_trip_with_nulls(spark, scratch):
    df = spark.createDataFrame([("h1", None, 1.5, 0.1, 3), ("h2", "C1", None, 1e-7, None)],
                               "house_id string, city_code string, total_price double, area double, rooms int")
    path = f"{scratch}/tsv-{uuid.uuid4().hex}"
    write_delimited(df, path)
    c = read_lines(spark, path).select(F.split("value", "\t", -1).alias("c"))
    back = c.select(cell_text("c", 0), cell_text("c", 1), cell_number("c", 2), cell_number("c", 3),
                    cell_number("c", 4).cast("int"))
    assert rows_of(back.collect()) == rows_of(df.collect())
    with pytest.raises(Exception):
        write_delimited(df, path)
    write_delimited(df, path, mode="append")
    assert read_lines(spark, path).count() == 4


def test_delimited_rejects_delimiters_and_line_breaks(spark, scratch):
    bad = spark.createDataFrame([("a\tb",), ("c\nd",)], "v string")
    for i in range(2):
        with pytest.raises(Exception, match="delimiter or a line break"):
            write_delimited(bad.where(F.col("v") == bad.collect()[i].v), f"{scratch}/bad-{uuid.uuid4().hex}")


def test_kv_value_is_json_without_null_fields(spark):
    df = spark.createDataFrame([("h1", "C1", 100.5, None, 3), ("h2", None, None, None, None)],
                               "house_id string, city_code string, total_price double, area double, rooms int")
    kv = to_kv(df, F.concat(F.lit("house:"), "house_id", F.lit(":attr")),
               ["city_code", "total_price", "area", "rooms"]).collect()
    got = {r.key: json.loads(r.value) for r in kv}
    assert got == {"house:h1:attr": {"city_code": "C1", "total_price": 100.5, "rooms": 3}, "house:h2:attr": {}}


def test_tap_returns_the_saved_copy(spark, scratch):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    path = f"{scratch}/tap-{uuid.uuid4().hex}"
    saved = tap(df, path)
    assert rows_of(saved.collect()) == rows_of(df.collect())
    assert "parquet" in saved._jdf.queryExecution().optimizedPlan().toString().lower() or saved.inputFiles()


class ChunkFiles:
    """A stand-in store client made up for the test: each call writes its
    pairs to one file, so the test can count records per call."""

    def __init__(self, folder):
        self.folder = folder

    def put_many(self, pairs):
        import os

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            for k, v in pairs:
                f.write(json.dumps([k, v]) + "\n")


def test_kv_client_writes_in_bounded_chunks(spark, scratch):
    import glob
    import os

    from featloom.sinks.kv import write_kv_client

    folder = f"{scratch}/client-{uuid.uuid4().hex}"
    os.makedirs(folder)
    kv = spark.range(25).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value")).repartition(3)
    write_kv_client(kv, lambda: ChunkFiles(folder), batch_size=4)
    sizes, keys = [], []
    for f in glob.glob(f"{folder}/*"):
        with open(f) as fh:
            rows = [json.loads(line) for line in fh]
        sizes.append(len(rows))
        keys += [k for k, _ in rows]
    assert max(sizes) <= 4 and sorted(keys, key=int) == [str(i) for i in range(25)]
