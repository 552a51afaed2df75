"""Small recorded examples of the keyed and positional scores."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest

from featloom.plans.events import house_ctr
from featloom.plans.lines import keyed_score, positional_score
from featloom.sources.text import read_lines

# Made-up keyed lines with a JSON cell: a whole line, a blank cell, a short
# line and a repeated key; and a second source with a blank score cell.
FLATS = ['k1 {"flat":{"floor":2}} 9 0.5', 'k2 {"flat":{"floor":"1.5"}} 9 ', 'k3 {"flat":{"floor":3}}', 'k1 {"flat":{}} 9 1']
SCORES = ["k1 x 0.25", "k2 x ", "k3 x -1", "k4 x 1"]


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_keyed_score_fills_blank_cells(spark):
    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    got = [(r.house_id, r.score) for r in keyed_score(_lines(spark, FLATS), _lines(spark, SCORES), x_path="flat.floor").collect()]
    assert {k: s for k, s in got if s is not None} == pytest.approx(
        {"k1": sigmoid(0.25 * 2 + 0.5), "k2": sigmoid(3 * 1.5 + 4), "k3": sigmoid(-1 * 3 + 4)})
    assert [k for k, s in got if s is None] == ["k1"]


@pytest.mark.parametrize("sep,pattern", [(" ", r"\s"), (",", ",")])
def test_positional_score_from_text_files(spark, scratch, sep, pattern):
    path = f"{scratch}/triples-{uuid.uuid4().hex}"
    rows = [(sep.join(["1", "2", "3"]),), (sep.join(["4", "5", "6"]),)]
    spark.createDataFrame(rows, "value string").write.text(path)
    lines = read_lines(spark, path)
    got = sorted(r.score for r in positional_score(lines, {"x": 0, "a": 1, "b": 2}, line_col="value",
                                                   pattern=pattern).collect())
    assert got == [0.9933071490757153, 0.999999999994891]


def test_weekly_ctr_example(spark):
    # Click and exposure rows made up for the test, including a re-delivered
    # copy, an unreadable count and a row outside the week.
    t = dt.datetime(2024, 3, 30, 12)
    rows = [
        (1, "h1", "click", t, '{"house":{"click":2}}'),
        (2, "h1", "click", t, '{"house":{"click":"1"}}'),
        (2, "h1", "click", t, '{"house":{"click":"1"}}'),
        (3, "h1", "exposure", t, '{"house":{"exposure":9}}'),
        (4, "h2", "click", t, '{"house":{"click":4}}'),
        (5, "h3", "exposure", t, '{"house":{"exposure":5}}'),
        (6, "h4", "click", t, '{"house":{"click":0}}'),
        (7, "h4", "exposure", t, '{"house":{"exposure":0}}'),
        (8, "h4", "click", t, '{"house":{"click":"many"}}'),
        (9, "h5", "click", dt.datetime(2024, 3, 20), '{"house":{"click":1}}'),
        (10, None, "click", t, '{"house":{"click":1}}'),
    ]
    e = spark.createDataFrame(rows, "event_id long, house_id string, log_type string, create_time timestamp_ntz, data string")
    got = {r.house_id: (r.clicks, r.exposures, r.ctr) for r in house_ctr(e, dt.datetime(2024, 3, 31)).collect()}
    assert got == {"h1": (3, 9, 0.25), "h2": (4, 0, 1.0), "h3": (0, 5, 0.0), "h4": (0, 0, None)}
