"""Uniformly shuffled shards of exact sizes.

Every part of the table draws how many of its rows go to each block of each
shard.  These numbers form a matrix whose row sums are the sizes of the parts
and whose column sums are the sizes of the blocks; drawn from the multivariate
hypergeometric distribution they are those of a uniform shuffle.  The rows of a
part are permuted and dealt by its numbers, exchanged, and permuted again in
their block, which makes every order of all rows equally likely.

No task sees the whole matrix.  All start from the same sizes and halve the
parts again and again, with the same draws for the same half, until their own
part is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featloom.llm.frames import saved

BLOCK_ROWS = 8_192  # rows that one task permutes after the exchange, at most
_LARGEST = 10**9 - 1  # most rows from which numpy draws hypergeometric numbers


def drawn(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good ones, for any number of rows.

    The place of the middle one of the drawn rows, in a row of all, is a
    beta-binomial number; it settles half of the draws at once.
    """
    found = 0
    while good and draws:
        if good + bad <= _LARGEST:
            return found + int(random.hypergeometric(good, bad, draws))
        middle = (draws + 1) // 2
        rest = good + bad - draws
        place = middle + int(random.binomial(rest, random.beta(middle, draws - middle + 1)))
        if place <= good:
            found, good, draws = found + middle, good - place, draws - middle
        else:
            bad, draws = place - 1 - good, middle - 1
    return found


def _dealt(random: np.random.Generator, blocks: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows come from each block if all are equally likely."""
    total = int(blocks.sum())
    if total <= _LARGEST:
        return random.multivariate_hypergeometric(blocks, rows, method="marginals")
    found = np.zeros_like(blocks)
    for i, size in enumerate(blocks.tolist()):
        total -= size
        found[i] = drawn(random, size, total, rows)
        rows -= int(found[i])
    return found


def rows_to_blocks(part: int, parts: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of ``part`` go to each block: one row of the matrix.

    ``parts`` and ``blocks`` are the sizes of all parts and blocks; their sums
    are equal.
    """
    before = np.concatenate([[0], np.cumsum(parts)])
    low, high = 0, len(parts)
    while high - low > 1:
        half = (low + high) // 2
        lower = _dealt(np.random.default_rng([seed, low, high]), blocks, int(before[half] - before[low]))
        low, high, blocks = (low, half, lower) if part < half else (half, high, blocks - lower)
    return blocks


def block_sizes(rows: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of all blocks, and how many blocks each shard has.

    The sizes of shards differ by one row at most, and so do those of the
    blocks of a shard.
    """
    sizes = rows // shards + (np.arange(shards) < rows % shards)
    counts = np.maximum(1, -(-sizes // BLOCK_ROWS))
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(sizes // counts, counts) + (within < np.repeat(sizes % counts, counts)), counts


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows with ``shard``, from 0, and ``slot``, their place in it from 0 without gaps.

    The numbers of rows in shards differ by one at most, and every arrangement
    of the rows is equally likely.  Columns of the table with these names are
    replaced.  Values don't matter: repeated, empty and null rows are rows like
    all others.  Rows are numbered in a copy below the shared checkpoint
    folder, so a task that runs again deals them the same way.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    numbered = saved(rows.select(*[F.col(f"`{c}`") for c in columns], F.monotonically_increasing_id().alias("__row")), "numbered")
    # One number for each task that wrote rows; rows are numbered from 0 within each.
    part = F.shiftright("__row", 33)
    found = numbered.groupBy(part.alias("part")).count().orderBy("part").collect()
    names, parts = np.array([r[0] for r in found], np.int64), np.array([r[1] for r in found], np.int64)
    total = int(parts.sum())

    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        blocks, counts = block_sizes(total, shards)
        before = np.cumsum(blocks) - blocks
        shard, before = np.repeat(np.arange(shards), counts), before - np.repeat(before[np.cumsum(counts) - counts], counts)
        last, order = None, None  # the blocks of all rows of the last part, in random order
        for row in batches:
            numbers = row.to_numpy()
            own, block = np.searchsorted(names, numbers >> 33), np.empty(len(row), np.int32)
            for part in np.unique(own).tolist():
                if part != last:
                    dealt = np.repeat(np.arange(len(blocks), dtype=np.int32), rows_to_blocks(part, parts, blocks, seed))
                    last, order = part, np.random.default_rng([seed, part]).permutation(dealt)
                block[own == part] = order[numbers[own == part] & (2**33 - 1)]
            yield pd.DataFrame({"block": block, "shard": shard[block], "before": before[block]})

    dealt = numbered.withColumn("__to", F.pandas_udf(deal, "block int, shard int, before long")("__row"))
    order = Window.partitionBy("__to.block").orderBy(F.xxhash64("__row", F.lit(seed)), "__row")
    return dealt.select(*[F.col(f"`{c}`") for c in columns], F.col("__to.shard").alias("shard"),
                        (F.col("__to.before") + F.row_number().over(order) - 1).alias("slot"))
