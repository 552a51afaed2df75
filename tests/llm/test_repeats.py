"""Periodic runs against a search that tries every period; all words are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from featloom.llm import repeats


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= 3 * period:
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end, period) for (start, end), period in found.items())


def repetitive(rng: random.Random) -> list[int]:
    """Words with short and long periods inside each other."""
    words: list[int] = []
    kinds = rng.choice([1, 2, 3, 10])
    while len(words) < rng.choice([0, 60, 300]):
        unit = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 20, 47, 60]))]
        if words and rng.random() < 0.4:
            unit = words[(a := rng.randrange(len(words))):a + rng.randint(1, 50)]
        words += (unit[:3] * rng.randint(0, 12) + unit) * rng.choice([1, 1, 3, 5])
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_a_plain_search(seed):
    rng = random.Random(seed)
    for _ in range(10):
        texts = [repetitive(rng) for _ in range(3)]
        joined, expected = [-1], []
        for i, words in enumerate(texts):
            expected += [(s + len(joined), e + len(joined), p) for s, e, p in plain_runs(words)]
            joined += [*words, -2 - i]
        assert sorted(map(tuple, repeats.periodic_runs(np.array(joined)).tolist())) == expected


ODD = [None, "", " \t\n", "word", "a " * 23, "a " * 24, "\x0ba\x0c" * 30, "x y\x1c " * 25, "start " + "one two three " * 9 + "one end",
       "a b " * 20000, "again and again " * 8 + "then " + "on and on " * 8]


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(i, t, i, "x") for i, t in enumerate(ODD)] + [(None, "a " * 30, 0, ""), (4, "b " * 30, 0, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs long, collapsed string")
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(s, e - s, p) for s, e, p in (plain_runs(words) if len(words) < 1000 else [(0, 40000, 2)]) if e - s >= 24]
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in repeats.find_runs(table.repartition(2)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_the_strongest_run_is_chosen_exactly(spark):
    runs = [[], [(5, 30, 10), (50, 24, 8), (90, 27, 9)], [(0, 100, 33), (200, 97, 32)], [(7, 24, 2), (3, 24, 2)]]
    table = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start: long, length: long, period: long>>")
    found = [r.strongest and tuple(r.strongest) for r in repeats.strongest(table.coalesce(1)).collect()]
    assert found == [None, (5, 30, 10), (200, 97, 32), (7, 24, 2)]


def test_no_documents_give_no_runs(spark):
    assert repeats.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
