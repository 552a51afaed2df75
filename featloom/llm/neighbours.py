"""Approximate nearest neighbours by inner product, with forests of random-projection trees.

Vectors are dealt to shards of bounded size.  Each shard builds a few trees
that halve it by random directions, and every query searches all trees of a
shard through one priority queue: the leaf whose borders the query is nearest
to comes next, whichever tree it belongs to.  The candidates found are ranked
by exact inner products in double precision.  Queries stream past a shard in
batches, so their number does not matter for its memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
TREES = 4
LEAF_ROWS = 128
SEARCHED = 0.85  # share of a shard's rows to look at; data without clusters need this much for a recall over 0.9
QUERY_BLOCK = 32  # queries whose products with a shard are held at a time


class Forest:
    """Random-projection trees over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.vectors, self.random = vectors, np.random.default_rng(seed)
        self.directions: list[np.ndarray] = []
        self.borders: list[float] = []
        self.below: list[tuple[int, int]] = []  # a negative number -1-i is leaf i
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(vectors))) for _ in range(TREES)]

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) <= LEAF_ROWS:
            self.leaves.append(rows)
            return -len(self.leaves)
        a, b = self.vectors[self.random.choice(rows, 2, replace=False)]
        direction = (a - b) / (np.linalg.norm(a - b) or 1.0)
        along = self.vectors[rows] @ direction
        order, half, node = np.argsort(along, kind="stable"), len(rows) // 2, len(self.below)
        self.directions.append(direction)
        self.borders.append(along[order[half]])
        self.below.append((0, 0))
        self.below[node] = self._grow(rows[order[:half]]), self._grow(rows[order[half:]])
        return node

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the rows of the nearest leaves, SEARCHED of all rows at least."""
        enough = SEARCHED * len(self.vectors)
        sides = queries @ np.array(self.directions).T - self.borders if self.below else np.zeros((len(queries), 0))
        for side in map(np.ndarray.tolist, sides):
            seen, missing = np.zeros(len(self.vectors), bool), enough
            queue = [(0.0, root) for root in self.roots]
            leaves, rows = [], 0  # not marked as seen yet
            while queue and missing > 0:
                away, node = heapq.heappop(queue)
                while node >= 0:
                    left, right = self.below[node]
                    near, far = (left, right) if side[node] < 0 else (right, left)
                    heapq.heappush(queue, (max(away, abs(side[node])), far))
                    node = near
                leaves.append(self.leaves[-1 - node])
                rows += len(leaves[-1])
                if rows >= missing or not queue:  # trees share rows, so fewer leaves than this cannot be enough
                    seen[np.concatenate(leaves)] = True
                    missing, leaves, rows = enough - np.count_nonzero(seen), [], 0
            yield np.flatnonzero(seen)

    def products(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query its inner products with all rows.

        The candidates are most of the rows, so one matrix product for a block
        of queries costs less than copying the candidates of each.
        """
        for at in range(0, len(queries), QUERY_BLOCK):
            yield from queries[at:at + QUERY_BLOCK] @ self.vectors.T


def _best(ids: np.ndarray, forest: Forest, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the k nearest of its candidates: their ids and exact inner products, ties to the smaller id."""
    for query_id, query, rows, products in zip(query_ids, queries, forest.candidates(queries), forest.products(queries)):
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:  # all that rounding could put among the first k
            rough = products[rows]
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
        exact = (forest.vectors[rows] * query).sum(axis=1)
        order = np.lexsort((ids[rows], -exact))[:k]
        yield ids[rows[order]], exact[order]


def _usable(vector: Column) -> Column:
    """Whether a vector is present, finite and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest rows found for each query.

    ``vectors`` has vec_id and embedding.  The queries are its rows where
    ``is_query`` holds; every other row is a candidate, ties go to the smaller
    vec_id.  Null, zero and non-finite vectors take no part.  Vectors are
    compared with those of the same length only.
    """
    kind = dict(vectors.dtypes)["embedding"]
    moved = kind if kind == "array<float>" else "array<double>"  # single precision is widened after the exchange
    usable = vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast(moved).alias("embedding"), F.size("embedding").alias("width"), is_query.alias("query"))
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    stored = usable.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "width", F.lit(False).alias("query"), "vec_id", "embedding")
    asked = usable.where("query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "width", F.lit(True).alias("query"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, forest, ids = None, [], None, None
        for batch in batches:
            shard, width, query = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
            keys = np.stack([shard, width, query], axis=1).astype(np.int64)
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(borders[:-1], borders[1:]):
                if a == b:
                    continue
                key, numbers = tuple(keys[a][:2]), batch.column(3)[a:b].to_numpy()
                values = batch.column(4)[a:b].flatten().to_numpy().reshape(b - a, -1)
                if key != at:
                    at, parts, forest = key, [], None
                if not keys[a][2]:
                    parts.append((numbers, values))
                    continue
                if not parts:
                    continue
                if forest is None:
                    ids = np.concatenate([p[0] for p in parts])
                    forest = Forest(np.concatenate([p[1] for p in parts], dtype=np.float64))
                best = list(_best(ids, forest, numbers, values.astype(np.float64), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(numbers, [len(i) for i, _ in best])), pa.array(np.concatenate([i for i, _ in best])),
                     pa.array(np.concatenate([s for _, s in best]))], ["query_id", "vec_id", "score"])

    found = (stored.union(asked).repartition("shard", "width").sortWithinPartitions("shard", "width", "query")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
