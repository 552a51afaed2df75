"""Hard negatives against all inner products; the vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featloom.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score int"


def plain(rows, step=5):
    """Anchor, positive, rank, negative and both scores, from all pairs."""
    rows = [(i, [math.floor(256 * np.float64(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, v, label in rows:
        if i % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in rows if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(j, -s) for s, j, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found += [(i, positive, rank, j, -p, s) for rank, (j, s) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_negatives_equal_those_from_all_pairs(spark, monkeypatch, spread):
    """With lengths and directions that allow pruning (spread 1) and without; small shards and buckets."""
    monkeypatch.setattr(hn, "SHARD_VALUES", 800)
    monkeypatch.setattr(hn, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8)) * 3 * spread
    vectors = (centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 8))) * np.exp(spread * rng.normal(size=(300, 1)))
    vectors[20:40] = vectors[5]  # ties
    rows = [(i, v, int(rng.integers(0, 3)), "x", 0) for i, v in enumerate(vectors.tolist())]
    rows += [(300, None, 1, "", 0), (305, [1.0] * 7 + [None], 1, "", 0), (310, [float("nan")] * 8, 1, "", 0), (315, [float("inf")] * 8, 1, "", 0),
             (320, [1.0] * 8, None, "", 0), (325, [1.0, 2.0], 1, "", 0), (330, [0.0] * 8, 1, "", 0), (335, [], 1, "", 0), (None, [1.0] * 8, 1, "", 0)]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)
    found = hn.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_no_vectors_give_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_ranges_of_coordinates_keep_all_that_reach_the_cosine():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 6))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket, pruned = hn.Bucket(np.arange(500), np.zeros(500), vectors, lengths), 0
    for query in rng.normal(size=(50, 6)):
        direction = query / np.linalg.norm(query)
        for cosine in (0.5, 0.8, 0.95):
            rows = bucket.candidates(direction, cosine)
            if rows is not None:
                pruned += 1
                assert set(np.flatnonzero(vectors @ direction >= cosine * lengths)) <= set(rows.tolist())
    assert pruned > 50
