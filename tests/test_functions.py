"""Column helpers: cell splitting, strict numbers, JSON leaves, formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from featloom.functions.cells import cell_number, cell_text, split_cells
from featloom.functions.formula import linear_score, ratio, sigmoid
from featloom.functions.json import count_at, is_json_object, json_fields, leaf, to_count, to_whole


def test_single_delimiters_keep_blank_and_trailing_cells(spark):
    df = spark.createDataFrame([("a  b\t",), ("",), (None,)], "line string")
    got = [r[0] for r in df.select(split_cells("line")).collect()]
    assert got == [["a", "", "b", ""], [""], None]


def test_cells_past_the_end_and_blank_cells_are_null(spark):
    df = spark.createDataFrame([("k  3.5",)], "line string").select(split_cells("line").alias("c"))
    r = df.select(cell_text("c", 0), cell_text("c", 1), cell_number("c", 2), cell_number("c", 9)).first()
    assert tuple(r) == ("k", None, 3.5, None)


@pytest.mark.parametrize(
    "text,expected",
    [("1.5", 1.5), ("-2", -2.0), ("+.5", 0.5), ("1e3", 1000.0), ("NaN", None), ("n/a", None),
     ("-", None), ("1.5d", None), ("Infinity", None), (" 1", None), ("", None)],
)
def test_numbers_are_plain_decimals(spark, text, expected):
    df = spark.createDataFrame([(f"x {text}",)], "line string").select(split_cells("line").alias("c"))
    got = df.select(cell_number("c", 1)).first()[0]
    assert got == expected


def test_json_leaves_and_malformed_payloads(spark):
    rows = [
        ('{"house":{"click":2}}',),
        ('{"house":{"click":"3"}}',),
        ('{"house":{"click":null}}',),
        ('{"house":{"click":"x"}}',),
        ('{"house":null}',),
        ('{"house":{"click":4',),  # cut-off JSON, made up for the test
        ("[1,2]",),
    ]
    df = spark.createDataFrame(rows, "data string")
    j = json_fields("data", {"house.click": "string"})
    got = df.select(leaf(j, "house.click").alias("t"), is_json_object("data").alias("ok")).select(
        to_count("t"), "ok").collect()
    assert [tuple(r) for r in got] == [
        (2, True), (3, True), (None, True), (None, True), (None, True), (None, False), (None, False)]


def test_recorded_golden_scores(spark):
    # sigmoid(a*x+b) for (x, a, b) = (1, 2, 3) and (4, 5, 6).
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (4.0, 5.0, 6.0)], "x double, a double, b double")
    got = [r[0] for r in df.select(linear_score("a", "x", "b")).collect()]
    assert got == [0.9933071490757153, 0.999999999994891]


def test_ratios_of_nulls_and_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (6.0, 3.0)], "p double, q double")
    assert [r[0] for r in df.select(ratio("p", F.col("q"))).collect()] == [None, None, 2.0]
    assert [r[0] for r in df.select(linear_score("p", "q", F.lit(None))).collect()] == [None, None, None]


def test_sigmoid_is_the_logistic_function(spark):
    got = spark.range(1).select(sigmoid(F.lit(5.0))).first()[0]
    assert math.isclose(got, 0.9933071490757153, rel_tol=0, abs_tol=1e-15)


def test_counts_accept_every_notation_of_a_whole_number(spark):
    texts = ["2", "2.0", "1e1", '"2"', '"x"', "2.5", "null", '"2.0"', "true", "{}"]
    df = spark.createDataFrame([(i, f'{{"house":{{"click":{t}}}}}') for i, t in enumerate(texts)], "i int, data string")
    got = [r[0] for r in df.orderBy("i").select(count_at("data", "house.click")).collect()]
    assert got == [2, 2, 10, 2, None, 2.5, None, None, None, None]


def test_malformed_json_holds_no_counts(spark):
    texts = ['{"house":{"click":4}} x', "{'house':{'click':6}}", '{"house":{"click":7}}]', '{"house":{"click":8}},{}', '{"house":{"click":9}', '{"house":{"click":5}} ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    got = [r[0] for r in df.orderBy("i").select(count_at("data", "house.click")).collect()]
    assert got == [None, None, None, None, None, 5]


def test_numbers_in_any_notation_and_strict_objects(spark):
    texts = ["2", "2.0", "2e0", " 2 ", "9007199254740993", "x", "NaN", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(to_whole("t")).collect()] == [2, 2, 2, 2, 9007199254740993, None, None, None]
    texts = ['{"a":1}', ' {"a":[]} ', '{"a":1} x', '{"a":1},{}', "{'a':1}", '{"a":', "[1]", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(is_json_object("t")).collect()] == [True, True, *[False] * 6]
