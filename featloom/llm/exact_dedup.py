"""Exact de-duplication with radix tries over whole texts.

Equal texts have equal length and content hash, so texts are partitioned by
both and each partition inserts its full byte strings into a compressed radix
trie.  A terminal node is one distinct text and keeps the owner, the row that
stays.  A trie that outgrows its memory writes whole subtrees to local disk
and finishes them one at a time.  Before the shuffle every task combines the
copies it has seen, so a text that fills a third of the table arrives as a few
rows per task.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Callable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.frames import saved, slices, texts

COMBINE_BYTES = 16 << 20  # texts a task holds while it combines copies
TRIE_BYTES = 96 << 20     # texts a trie holds before it writes subtrees out

_OWNERS = "doc_id long, copies long, digest binary, content binary"
_NAMES = ["doc_id", "copies", "digest", "content"]


class _Node:
    """One edge of the trie with what lies below it."""

    __slots__ = ("copies", "digest", "edge", "file", "kids", "owner")

    def __init__(self, edge: bytes) -> None:
        self.edge, self.kids, self.file = edge, {}, None
        self.owner, self.copies, self.digest = None, 0, None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _read(file: BinaryIO) -> Iterator[tuple[bytes, int, int, bytes]]:
    """The records of a subtree's file, which is then closed and so removed."""
    size = file.seek(0, os.SEEK_END)
    file.seek(0)
    while file.tell() < size:
        yield pickle.load(file)
    file.close()


class OwnerTrie:
    """Compressed radix trie of byte strings; each terminal keeps one owner.

    ``better(a, b)`` says which of two owners stays.  At most about ``limit``
    bytes of text are held: beyond that the largest subtree goes to a local
    temporary file, and later strings that reach it are appended there.
    """

    def __init__(self, better: Callable[[int, int], int], limit: int = TRIE_BYTES) -> None:
        self.better, self.limit = better, limit
        self.root, self.held = _Node(b""), 0

    def insert(self, content: bytes, owner: int, copies: int, digest: bytes) -> None:
        node, at = self.root, 0
        while True:
            if node.file is not None:
                pickle.dump((content, owner, copies, digest), node.file)
                return
            if at == len(content):
                break
            kid = node.kids.get(content[at])
            if kid is None:
                kid = node.kids[content[at]] = _Node(content[at:])
                self.held += len(content) - at
            else:
                same = _shared(kid.edge, content[at:at + len(kid.edge)])
                if same < len(kid.edge):
                    upper = _Node(kid.edge[:same])
                    kid.edge = kid.edge[same:]
                    upper.kids[kid.edge[0]] = kid
                    node.kids[content[at]] = kid = upper
            node, at = kid, at + len(kid.edge)
        node.owner = owner if node.copies == 0 else self.better(node.owner, owner)
        node.copies += copies
        node.digest = digest
        if self.held > self.limit:
            self._spill()

    def _records(self, top: _Node, prefix: bytes) -> Iterator[tuple[bytes, int, int, bytes]]:
        """What was inserted below a node, in memory or written out before."""
        stack = [(top, prefix)]
        while stack:
            node, before = stack.pop()
            content = before + node.edge
            if node.copies:
                yield content, node.owner, node.copies, node.digest
            if node.file is not None:
                yield from _read(node.file)
            stack.extend((kid, content) for kid in node.kids.values())

    def _spill(self) -> None:
        """Write the subtrees below the first branching out, which empties most of the trie."""
        node, prefix = self.root, b""
        while len(node.kids) == 1 and node.file is None:
            node = next(iter(node.kids.values()))
            prefix += node.edge
        for kid in node.kids.values():
            if kid.file is None:
                file = tempfile.TemporaryFile()
                for record in self._records(kid, prefix):
                    pickle.dump(record, file)
                kid.kids, kid.copies, kid.file = {}, 0, file
        self.held = len(prefix) + sum(len(kid.edge) for kid in node.kids.values())
        self.limit = max(self.limit, 2 * self.held)

    def owners(self) -> Iterator[tuple[int, int, bytes]]:
        """(owner, copies, digest) of every distinct string."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.copies:
                yield node.owner, node.copies, node.digest
            stack.extend(node.kids.values())
            if node.file is not None:
                below = OwnerTrie(self.better, self.limit)
                for record in _read(node.file):
                    below.insert(*record)
                yield from below.owners()


def _combined(better: Callable[[int, int], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Combine the copies within a task, a bounded number of bytes at a time."""

    def out(seen: dict) -> pa.RecordBatch:
        owners, copies, contents = zip(*seen.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(owners, pa.int64()), pa.array(copies, pa.int64()), pa.array(list(seen), pa.binary()), pa.array(contents, pa.binary())], _NAMES)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list] = {}
        held = 0
        for batch in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                content = text.encode()
                digest = hashlib.sha256(content).digest()
                if entry := seen.get(digest):
                    entry[0], entry[1] = better(entry[0], doc_id), entry[1] + 1
                else:
                    seen[digest] = [doc_id, 1, content]
                    held += len(content)
            if held > COMBINE_BYTES:
                yield out(seen)
                seen, held = {}, 0
        if seen:
            yield out(seen)

    return combine


def _smaller(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def text_owners(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: digest (SHA-256), keep_id (the row that stays) and group_size.

    ``keep`` says whether the smallest or the largest doc_id stays.  A null text is empty.
    """
    better = {"smallest": _smaller, "largest": _larger}[keep]

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(better)
        for batch in slices(batches):
            for owner, copies, digest, content in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(len(content).to_bytes(8, "big") + content, owner, copies, digest)
        for rows in batched(trie.owners(), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["keep_id", "group_size", "digest"])

    return (texts(docs).mapInArrow(_combined(better), _OWNERS)
            .repartition(F.length("content"), F.xxhash64("content"))
            .mapInArrow(insert, "keep_id long, group_size long, digest binary"))


def duplicate_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are compared byte for byte, without any normalisation.  Repeated
    doc_ids of one text all count as kept if their id stays.
    """
    owners = text_owners(docs, keep)
    marked = texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    named = owners.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    return marked.join(named, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns.

    Rows may share a doc_id or have none.  Of rows with equal id and text any
    one stays, so a row delivered twice is left once.
    """
    owners = saved(text_owners(docs, keep).select(F.col("keep_id").alias("__id"), F.lower(F.hex("digest")).alias("__digest")), "owners")
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    stay = docs.join(owners, same & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("__digest")), "left_semi")
    shared = docs.groupBy(F.col("doc_id").alias("__id")).count().where("count > 1").select("__id")
    once = stay.join(shared, same, "left_anti")
    return once.union(stay.join(shared, same, "left_semi").withColumn("__text", F.coalesce("text", F.lit("")))
                      .dropDuplicates(["doc_id", "__text"]).drop("__text"))
