"""Operators on small frames built here, including odd rows, checked
against brute-force Python."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from featloom.operators.aggregate import column_statistics, column_statistics_approx, count_tokens, product_by_key
from featloom.operators.encode import one_hot, value_set, value_weight
from featloom.operators.fill import FieldRule, fill_median, fill_mean, pretreat
from featloom.operators.joins import (
    join_full_outer,
    join_many_to_one,
    join_variables,
    lookup_keys,
    union_sources,
)
from featloom.operators.windows import latest_per_key, running_index
from featloom.sources.kv import flatten_kv


def test_pretreat_keeps_each_fields_statistic_to_itself(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 10.0), ("b", 2.0, None), ("c", 4.0, 20.0), ("d", 9.0, 90.0), ("e", None, 40.0)],
        "k string, x double, y double")
    out = pretreat(df, [FieldRule("x", ("x", "<=", 4.0), "mean"), FieldRule("y", None, "mean")])
    got = {r.k: (r.x, r.y) for r in out.collect()}
    assert set(got) == {"a", "b", "c", "e"}
    assert got["e"][0] == pytest.approx(7 / 3)
    assert got["b"][1] == pytest.approx(40.0)


def test_mean_and_median_fill(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0), ("d", 9.0), ("e", None), ("f", float("nan"))],
                               "k string, x double")
    assert {r.k: r.x for r in fill_median(df, ["x"]).collect()}["e"] == 3.0
    assert {r.k: r.x for r in fill_median(df, ["x"]).collect()}["f"] == 3.0
    assert {r.k: r.x for r in fill_mean(df, ["x"]).collect()}["e"] == 4.0
    empty = spark.createDataFrame([("a", None)], "k string, x double")
    assert fill_median(empty, ["x"]).first().x is None


def test_running_index_example(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (2, 1, 3), (2, 2, 4), (2, 3, 4), (3, 1, 4), (3, 2, 2),
                                (3, 3, 2)], "grp int, pos int, v int")
    out = running_index(df, ["grp"], [F.col("pos").asc()])
    got = {}
    for r in out.collect():
        got.setdefault(r.grp, {})[r.pos] = r.v + r.idx
    assert [[got[g][p] for p in sorted(got[g])] for g in (1, 2, 3)] == [[6, 3], [4, 6, 7], [5, 4, 5]]


def test_product_and_tokens(spark):
    df = spark.createDataFrame([("h", float(v)) for v in (5, 1, 1, 4, 4, 2, 2)] + [("h", None), (None, 3.0)],
                               "k string, a double")
    assert [tuple(r) for r in product_by_key(df, "k", "a").collect()] == [("h", 320.0)]
    t = spark.createDataFrame([("a b　a  B",), (None,), ("",)], "title string")
    assert {r.token: r.n for r in count_tokens(t, "title").collect()} == {"a": 2, "b": 1, "B": 1}


def test_one_hot_is_a_dense_sorted_index(spark):
    uids = [f"U{i:03d}" for i in range(200)]
    rows = [(u,) for u in uids for _ in range(2)] + [(None,), ("U100",)]
    df = spark.createDataFrame(rows, "uid string").repartition(7)
    out = one_hot(df, "uid", "idx", "size").collect()
    assert all(r.size == 200 for r in out)
    assert all((r.idx is None) if r.uid is None else r.idx == uids.index(r.uid) for r in out)


def test_value_set_and_weight(spark):
    df = spark.createDataFrame([("u1", 30, 100.0), ("u1", 30, 300.0), ("u2", 41, 100.0), (None, 5, 1.0),
                                ("u3", None, 0.0)], "uid string, age int, price double")
    s = {(r.uid, r.price): r.s for r in value_set(df, "age", ["uid"], "s").collect()}
    assert s[("u1", 100.0)] == [30] and s[("u2", 100.0)] == [41] and s[(None, 1.0)] is None
    assert s[("u3", 0.0)] == []
    w = {(r.uid, r.price): r.w for r in value_weight(df, "price", ["uid"], "w").collect()}
    assert w[("u1", 100.0)] == 0.25 and w[("u1", 300.0)] == 0.75 and w[("u2", 100.0)] == 1.0
    assert w[(None, 1.0)] is None and w[("u3", 0.0)] is None


def test_joins_keep_multiplicity_and_null_keys(spark):
    a = spark.createDataFrame([("k", 1), ("k", 2), (None, 3)], "key string, a int")
    b = spark.createDataFrame([("k", 10), ("k", 20), ("k", 30), ("z", 0)], "key string, b int")
    assert join_variables([a, b], "key").count() == 6
    full = join_full_outer(a, b, "key").collect()
    assert len(full) == 6 + 1 + 1
    dims = spark.createDataFrame([("k", "x")], "key string, attr string")
    assert join_many_to_one(a, [dims], "key").count() == 3
    keys = spark.createDataFrame([("k",), ("k",)], "key string")
    assert lookup_keys(a, keys, "key").count() == 2
    assert union_sources(a, a).count() == 6


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("k", 1, 5, "old"), ("k", 2, 1, "mid"), ("k", 2, 3, "new"), (None, 9, 9, "x")],
                               "key string, t int, off int, v string")
    assert [r.v for r in latest_per_key(df, "key", ["t", "off"]).collect()] == ["new"]


def test_statistics_exact_and_approximate(spark):
    rows = [(float(v),) for v in (1, 2, 2, 9)] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    r = column_statistics(df, ["x"]).first()
    assert (r.n, r.missing, r.n_distinct, r.min, r.max, r.mean, r.median) == (4, 2, 3, 1.0, 9.0, 3.5, 2.0)
    assert r.stddev == pytest.approx(statistics.stdev([1, 2, 2, 9]))
    a = column_statistics_approx(df, ["x"]).first()
    assert (a.n, a.missing, a.approx_distinct) == (4, 2, 3) and a.approx_median in (2.0,)
    one = column_statistics(spark.createDataFrame([(1.0,)], "x double"), ["x"]).first()
    assert one.stddev is None


def test_flatten_key_value_snapshot(spark):
    df = spark.createDataFrame(
        [("m", "map", {"a": "1", "b": None}, None), ("s", "set", None, ["x", "y"]),
         ("l", "list", None, ["h1", "h2", "h1"]), ("e", "list", None, []), ("n", "map", None, None)],
        "key string, type string, entries map<string,string>, items array<string>")
    got = sorted((r.key, r.name, r.pos, r.value) for r in flatten_kv(df).collect())
    assert got == sorted([("m", "a", None, "1"), ("m", "b", None, None), ("s", None, None, "x"),
                          ("s", None, None, "y"), ("l", None, 0, "h1"), ("l", None, 1, "h2"),
                          ("l", None, 2, "h1")], key=lambda t: tuple(str(x) for x in t))


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "k string, x double")
    assert fill_median(empty, ["x"]).count() == 0
    assert fill_mean(empty, ["x"]).count() == 0
    assert column_statistics(empty, ["x"]).count() == 0
    assert one_hot(empty, "k", "i", "n").count() == 0
    assert running_index(empty, ["k"], [F.col("x").asc()]).count() == 0
