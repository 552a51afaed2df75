"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints are linked when few bits differ.  To find such pairs without
comparing all of them, a fingerprint is mapped to the bit counts of its short
segments.  A changed bit changes one count by one, so the Manhattan distance
of the counts is a lower bound of the bit distance, and pairs in range are
found by a grid join on the counts.  The counts are dealt to axes, of which one
must lie within a single step if the whole distance is small enough: every
fingerprint visits its own cell of each axis and the cells one step up.  Only
the fingerprints that share a cell are compared exactly.

Documents with equal fingerprints are one point.  A cell returns links that
connect its members, never all pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featloom.llm.components import components
from featloom.llm.frames import saved, slices, texts

SEED = 42

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTES = np.arange(8) * 256


def fingerprint(text: str, words: int) -> int:
    """SimHash of the word shingles: a bit is set where over half of their hashes have it.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not tokens:
        return 0
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), "<u8")
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((by_byte @ _BITS).ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed number) of every whole text; null texts are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def _cells(bits: Column, distance: int) -> Column:
    """The cells a fingerprint visits: (axis, cell, whether it is its own cell).

    The counts of all two-bit segments lie side by side in one number, so a
    step up in one segment adds one to its two bits.
    """
    axes = max(2, distance // 2 + 1)
    visits = []
    for axis in range(axes):
        start, end = axis * 32 // axes, (axis + 1) * 32 // axes
        lower = F.lit(((1 << 2 * (end - start)) - 1) // 3)  # the lower bit of every segment of the axis
        segments = F.shiftrightunsigned(bits, 2 * start)
        own = segments.bitwiseAND(lower) + F.shiftrightunsigned(segments, 1).bitwiseAND(lower)
        steps = [F.when(F.shiftrightunsigned(own, 2 * i).bitwiseAND(F.lit(3)) < 2, own + F.lit(1 << 2 * i)) for i in range(end - start)]
        visits.append(F.struct(F.lit(axis).alias("axis"), own.alias("cell"), F.lit(True).alias("own")))
        visits += [F.struct(F.lit(axis).alias("axis"), s.alias("cell"), F.lit(False).alias("own")) for s in steps]
    return F.array(*visits)


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of at most ``distance`` bits that connect all members which such links connect.

    Every member found is compared with those not found yet, so each gets one link.
    """
    links, rest = [], members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                found = rest[near]
                links += [(int(one), int(other)) for other in found]
                frontier.extend(found)
                rest = rest[~near]
    return links


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other."""
    visits = (points.select("fingerprint", F.explode(_cells(F.col("fingerprint"), distance)).alias("at"))
              .select("at.axis", "at.cell", "at.own", "fingerprint").where("cell is not null"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 4
        for batch in _and_end(batches):
            if batch is not None:
                rest = [np.concatenate([r, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for r, c in zip(rest, batch.columns)]
            axis, cell, own, value = rest
            new = np.flatnonzero((axis[1:] != axis[:-1]) | (cell[1:] != cell[:-1])) + 1
            if batch is not None and not len(new):
                continue
            bounds = np.concatenate([[0], new, [len(cell)] if batch is None else []]).astype(np.int64)
            starts, ends = bounds[:-1], bounds[1:]
            homes = np.concatenate([[0], np.cumsum(own)])
            busy = (ends - starts > 1) & (homes[ends] > homes[starts])
            links = [x for a, b in zip(starts[busy], ends[busy]) for x in spanning_links(value[a:b], distance)]
            rest = [r[bounds[-1]:] for r in rest]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return visits.repartition("axis", "cell").sortWithinPartitions("axis", "cell").mapInArrow(link, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links.

    Fingerprints link at ``distance`` or fewer differing bits; equal ones
    always do, also those of texts without words.
    """
    marked = saved(fingerprints(docs, words), "fingerprints")
    points = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "points")
    roots = components(near_links(points, distance))
    named = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = named.join(least, "root").select(F.col("fingerprint").alias("__point"), "component_id")
    return marked.join(placed, F.col("fingerprint") == F.col("__point")).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    A row is known by the hash of its doc_id and text, as ids may be shared or
    missing, and the smallest hash of a group stays.  Rows equal in both stay
    or go together.
    """
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), words, distance)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return docs.join(kept, row == F.col("__row"), "left_semi")
