"""Hard negatives: vectors of other labels that are nearly as near to an anchor as its positives.

Exact search for large inner products by pruning coordinates.  Vectors are dealt
to shards, and each shard sorts its vectors by length into buckets.  From the
score that an anchor must reach and the greatest length in a bucket follows the
least cosine between them, and from it the range in which each coordinate of
the vector's direction must lie.  The ranges of the anchor's largest
coordinates are looked up in sorted lists, and only vectors in all of them are
verified.  Where the ranges keep most of a bucket, as they do for low scores,
the bucket is verified as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featloom.llm.frames import saved

SHARD_VALUES = 1 << 20  # vector components that one task holds, about
BUCKET_ROWS = 2_048
ANCHORS_AT_ONCE = 1_024
FOCUS = 4  # coordinates of an anchor whose ranges are intersected
MARGIN = 1e-9  # widens ranges by more than rounding can move them


class Bucket:
    """Vectors of similar length with a sorted list of every coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        directions = vectors.astype(float) / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0, kind="stable").T
        self.lists = np.sort(directions, axis=0).T

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may reach ``cosine`` with an anchor of this direction; None if that may be most of them."""
        if cosine <= 0:
            return None
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        along = direction[focus]
        spread = np.sqrt(np.maximum(0, (1 - cosine**2) * (1 - along**2))) + MARGIN
        # A direction on an axis may itself be near enough; then the range has no border there.
        lows = np.where(-along >= cosine - MARGIN, -2, along * cosine - spread)
        highs = np.where(along >= cosine - MARGIN, 2, along * cosine + spread)
        ranges = [(np.searchsorted(self.lists[f], a), np.searchsorted(self.lists[f], b, "right")) for f, a, b in zip(focus, lows, highs)]
        if 2 * min(b - a for a, b in ranges) > len(self.ids):
            return None
        met = np.zeros(len(self.ids), np.int8)
        for f, (a, b) in zip(focus, ranges):
            met[self.order[f, a:b]] += 1
        return np.flatnonzero(met == len(focus))


class Best:
    """The first ``k`` rows found for an anchor whose scores lie in a range."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        chosen = (scores >= self.low) & (scores <= self.high)
        if chosen.any():
            scores, ids = np.concatenate([self.scores, scores[chosen]]), np.concatenate([self.ids, ids[chosen]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.low = max(self.low, self.scores[-1])


@dataclass
class Anchor:
    """A vector whose neighbours of its own or of other labels are wanted, in one or more ranges of scores."""

    number: int
    label: int
    vector: np.ndarray
    own_label: bool
    wanted: list[Best]

    def add(self, bucket: Bucket, rows: np.ndarray | slice, scores: np.ndarray) -> None:
        """Take over those of a bucket's rows that reach a range and have the right label."""
        chosen = np.flatnonzero((scores >= min(w.low for w in self.wanted)) & (scores <= max(w.high for w in self.wanted)))
        if len(chosen):
            ids, labels = bucket.ids[rows][chosen], bucket.labels[rows][chosen]
            right = ((labels == self.label) == self.own_label) & (ids != self.number)
            for wanted in self.wanted:
                wanted.add(scores[chosen][right], ids[right])


def buckets_of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """All rows in buckets, the longest vectors first."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[r], labels[r], vectors[r], lengths[r]) for r in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]


def search(buckets: list[Bucket], anchors: list[Anchor]) -> None:
    """Find the wanted rows of all anchors in the buckets."""
    vectors = np.stack([a.vector for a in anchors])
    lengths = np.sqrt((vectors**2).sum(axis=1))
    for bucket in buckets:
        whole = []
        for i, anchor in enumerate(anchors):
            least, reach = min(w.low for w in anchor.wanted), lengths[i] * bucket.longest
            if least > reach * (1 + MARGIN):
                continue
            rows = bucket.candidates(anchor.vector / lengths[i], min(1, least / reach)) if least > 0 else None
            if rows is None:
                whole.append(i)
            elif len(rows):
                anchor.add(bucket, rows, bucket.vectors[rows] @ anchor.vector)
        if whole:
            for i, scores in zip(whole, vectors[whole] @ bucket.vectors.T):
                anchors[i].add(bucket, slice(None), scores)


def _search_shards(stored: DataFrame, anchors: DataFrame, shards: int, find: Callable[[int, int, np.ndarray, list | None], Anchor]) -> DataFrame:
    """Show every anchor to every shard; rows of anchor_id, of (which of its ranges), vec_id and score.

    ``anchors`` has a column ``known`` beside those of ``stored``; ``find`` makes
    an :class:`Anchor` of its id, label, vector and ``known``.
    """
    known = anchors.schema["known"].dataType
    columns = ["shard", "width", "asked", "vec_id", "label", "vector", "known"]
    held = stored.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.size("vector").alias("width"),
                         F.lit(False).alias("asked"), "vec_id", "label", "vector", F.lit(None).cast(known).alias("known"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("vector").alias("width"),
                           F.lit(True).alias("asked"), "vec_id", "label", "vector", "known")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, buckets = None, [], None
        for batch in batches:
            keys = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]], axis=1).astype(np.int64)
            borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in ((a, min(b, a + ANCHORS_AT_ONCE)) for a0, b in zip(borders[:-1], borders[1:]) for a in range(a0, b, ANCHORS_AT_ONCE)):
                ids, labels = (batch.column(i)[a:b].to_numpy() for i in (3, 4))
                vectors = batch.column(5)[a:b].flatten().to_numpy().reshape(b - a, keys[a][1])
                if tuple(keys[a][:2]) != at:
                    at, parts, buckets = tuple(keys[a][:2]), [], None
                if not keys[a][2]:
                    parts.append((ids, labels, vectors))
                    continue
                if not parts:
                    continue
                buckets = buckets or buckets_of(*map(np.concatenate, zip(*parts)))
                block = list(map(find, ids.tolist(), labels.tolist(), vectors, batch.column(6)[a:b].to_pylist()))
                search(buckets, block)
                found = [(anchor.number, i, w) for anchor in block for i, w in enumerate(anchor.wanted) if len(w.ids)]
                if found:
                    sizes = [len(w.ids) for _, _, w in found]
                    scores = np.concatenate([w.scores for _, _, w in found]).clip(-2.0**63, 2.0**63 - 1024)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([n for n, _, _ in found], sizes)), pa.array(np.repeat([i for _, i, _ in found], sizes).astype(np.int32)),
                         pa.array(np.concatenate([w.ids for _, _, w in found])), pa.array(scores.astype(np.int64))],
                        ["anchor_id", "of", "vec_id", "score"])

    return (held.union(asked).select(*columns).repartition("shard", "width").sortWithinPartitions("shard", "width", "asked")
            .mapInArrow(visit, "anchor_id long, of int, vec_id long, score long"))


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each range of each anchor, with ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; anchors are its rows where
    ``is_anchor`` holds.  Components are multiplied by ``scale`` and rounded
    down, and a score is the inner product of these whole numbers.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores.  Its negatives for one of them are the ``negatives`` rows of other
    labels with the highest scores from ``percent[0]`` to ``percent[1]`` percent
    of the positive's score.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows without an id, a label or a vector take no part,
    nor do those with a component that is null or not finite.  Of rows that
    share an id, the one with the smallest label, then vector, counts.  Only
    vectors of the same length meet.  Scores are exact up to 2**53.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x).cast("double"))
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    rows = saved(usable.groupBy("vec_id").agg(first.alias("row")).select("vec_id", "row.*"), "vectors")
    shards = max(1, math.ceil((rows.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0) / SHARD_VALUES))
    anchors = rows.where("anchor").drop("anchor")

    near = _search_shards(rows, anchors.withColumn("known", F.lit(None).cast("array<long>")), shards,
                          lambda number, label, vector, known: Anchor(number, label, vector, True, [Best(positives)]))
    best = saved(_first(near, positives).select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def between(number: int, label: int, vector: np.ndarray, known: list[int]) -> Anchor:
        least, most = percent
        return Anchor(number, label, vector, False, [Best(negatives, -(-least * score // 100), most * score // 100) for score in known])

    # In the order of their ranks, so that a range's number is the rank of its positive less one.
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))), lambda p: p["positive_score"]).alias("known"))
    far = _first(_search_shards(rows, anchors.join(scores, "vec_id"), shards, between), negatives)
    pairs = far.select(F.col("anchor_id").alias("__anchor"), F.col("of") + 1, "rank", "vec_id", "score").toDF("__anchor", "__of", "rank", "negative_id", "negative_score")
    return pairs.join(best.withColumnRenamed("rank", "__rank"), (F.col("__anchor") == F.col("anchor_id")) & (F.col("__of") == F.col("__rank"))).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
