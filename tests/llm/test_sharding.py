"""Shuffled shards: exact sizes, and every arrangement equally often."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from featloom.llm import sharding


@pytest.mark.parametrize("rows", [0, 3, 100, 1003])
def test_every_row_has_one_place_and_sizes_differ_by_one(spark, monkeypatch, rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)  # several blocks a shard; only the rows of small tasks depend on it
    values = [(None if i % 9 == 0 else i % 50, None if i % 7 == 0 else "same", i, -1, -2) for i in range(rows)]
    table = spark.createDataFrame(values, "doc_id long, text string, `odd.name` int, SLOT int, shard int").repartition(7)
    places, kept = defaultdict(list), []
    for row in sharding.shuffle_to_shards(table, 7).collect():
        places[row.shard].append(row.slot)
        kept.append(row[:3])
    assert sorted(kept, key=str) == sorted((v[:3] for v in values), key=str)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(len(places[i]) for i in range(7)) == sorted(rows // 7 + (i < rows % 7) for i in range(7))


def test_same_seed_same_order_and_another_seed_another_one(spark):
    table = spark.range(500).repartition(4).persist()
    order = [[r.id for r in sharding.shuffle_to_shards(table, 3, seed).orderBy("shard", "slot").collect()] for seed in (1, 1, 2)]
    assert order[0] == order[1] != order[2]


def test_all_arrangements_are_equally_likely():
    """Numbers of rows from three parts to three blocks, against rows dealt one by one."""
    parts, blocks, seeds = np.array([3, 4, 2]), np.array([4, 3, 2]), 6000
    found = Counter(tuple(np.array([sharding.rows_to_blocks(i, parts, blocks, s) for i in range(3)]).ravel()) for s in range(seeds))
    rng, ends = np.random.default_rng(0), np.repeat(np.arange(3), blocks)
    plain = Counter()
    for _ in range(seeds):
        order = rng.permutation(ends)
        plain[tuple(np.concatenate([np.bincount(p, minlength=3) for p in np.split(order, [3, 7])]))] += 1
    assert all(np.reshape(m, (3, 3)).sum(0).tolist() == [4, 3, 2] and np.reshape(m, (3, 3)).sum(1).tolist() == [3, 4, 2] for m in found)
    common = [m for m in found | plain if found[m] + plain[m] >= 20]
    squares = sum((found[m] - plain[m]) ** 2 / (found[m] + plain[m]) for m in common)
    assert squares < len(common) + 5 * np.sqrt(2 * len(common))


def test_draws_from_large_tables_follow_the_same_distribution(monkeypatch):
    monkeypatch.setattr(sharding, "_LARGEST", -1)
    rng = np.random.default_rng(0)
    found = np.bincount([sharding.drawn(rng, 30, 50, 20) for _ in range(20000)], minlength=21)
    plain = np.bincount(rng.hypergeometric(30, 50, 20, 20000), minlength=21)
    common = found + plain >= 20
    assert ((found - plain)[common] ** 2 / (found + plain)[common]).sum() < common.sum() + 5 * np.sqrt(2 * common.sum())
    assert abs(sharding.drawn(rng, 3 * 10**12, 10**12, 10**9) / 10**9 - 0.75) < 1e-3
