"""Token ids of documents in compressed files with an index for single documents.

A store is a folder of three Parquet tables:

* ``dictionary``: one row, the zstandard dictionary all documents share and
  its SHA-256.  It is trained on the id arrays of a bounded sample.
* ``segments``: runs of documents in ascending doc_id order.  Every document
  is compressed on its own, so it can be read without its neighbours: ``ends``
  holds where each document's bytes end in ``data``.  A segment names the
  dictionary it needs by its hash.
* ``parts``: how many ids stand before each writing task's first document.

Parquet holds the segments so that any store Spark can write to will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.llm.frames import slices, texts
from featloom.llm.word_tokens import WORDS_AT_ONCE, word_encoder

SAMPLE_ROWS = 2_000       # documents the dictionary is trained on, about
SAMPLE_CHARACTERS = 4_000  # of each
DICTIONARY_BYTES = 64 << 10
SEGMENT_BYTES = 1 << 20

_SEGMENTS = ("part int, segment int, first_doc long, last_doc long, start long, n_tokens long, dictionary string, "
             "doc_ids binary, lengths binary, ends binary, data binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for arrays like ``samples``; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _sample(docs: DataFrame, tokenizer: str) -> list[bytes]:
    """Id arrays of about SAMPLE_ROWS documents, spread over the table by their key's hash."""
    every = max(1, docs.count() // SAMPLE_ROWS)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            ids = [_narrow(encoder.encode(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    return [bytes(r[0]) for r in some.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).mapInArrow(encode, "ids binary").collect()]


def _narrow(ids: bytes) -> bytes:
    """Ids in two bytes each where all fit, behind a byte that says how wide they are."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if not len(wide) or wide.max() < 1 << 16 else b"\x04" + ids


def _wide(stored: bytes) -> bytes:
    return stored[1:] if stored[:1] == b"\x04" else np.frombuffer(stored, "<u2", offset=1).astype("<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write a new store at ``path``.

    A null text is empty and gives the end id alone.  A row without doc_id has
    no place in the order and is left out.
    """
    spark, docs = docs.sparkSession, texts(docs)
    dictionary = train_dictionary(_sample(docs, tokenizer))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, content binary").write.parquet(f"{path}/dictionary")
    end = int(end_id).to_bytes(4, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = word_encoder(tokenizer).encode_all
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compress = zstandard.ZstdCompressor(level=1, **shared).compress
        part, number, start = TaskContext.get().partitionId(), 0, 0
        ids, lengths, ends, data = [], [], [], bytearray()

        def done() -> pa.RecordBatch:
            row = (part, number, ids[0], ids[-1], start, sum(lengths), digest, np.array(ids, "<i8").tobytes(),
                   np.array(lengths, "<i8").tobytes(), np.array(ends, "<i8").tobytes(), bytes(data))
            kinds = (pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.string(), *[pa.binary()] * 4)
            names = [c.split()[0] for c in _SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

        for batch in slices(batches, WORDS_AT_ONCE):
            for doc_id, content in zip(batch.column(0).to_pylist(), encode_all(batch.column(1))):
                tokens = bytes(content) + end
                data += compress(_narrow(tokens))
                ids.append(doc_id)
                lengths.append(len(tokens) // 4)
                ends.append(len(data))
                if len(data) >= SEGMENT_BYTES:
                    yield done()
                    number, start = number + 1, start + sum(lengths)
                    ids, lengths, ends, data = [], [], [], bytearray()
        if ids:
            yield done()

    (docs.where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, _SEGMENTS).write.parquet(f"{path}/segments"))
    sizes = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Read a store: doc_id, start (ids of all documents before), and ids (little-endian 32-bit).

    With ``doc_id`` only segments that may hold it are read and only its own
    bytes are decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    digest, content = dictionary["sha256"], bytes(dictionary["content"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        decompress = zstandard.ZstdDecompressor(**shared).decompress
        for segment in (row for batch in batches for one in slices([batch], 1) for row in one.to_pylist()):
            if segment["dictionary"] != digest:
                raise ValueError(f"segment needs dictionary {segment['dictionary']}, the store has {digest}")
            ids, lengths, ends = (np.frombuffer(segment[c], "<i8") for c in ("doc_ids", "lengths", "ends"))
            starts = segment["start"] + np.cumsum(lengths) - lengths
            wanted = np.arange(len(ids)) if doc_id is None else np.flatnonzero(ids == doc_id)
            data = memoryview(segment["data"])
            for some in np.array_split(wanted, len(wanted) // 256 + 1):
                tokens = [_wide(decompress(data[ends[i - 1] if i else 0:ends[i]])) for i in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(starts[some]), pa.array(tokens, pa.binary())], ["doc_id", "start", "ids"])

    segments = spark.read.parquet(f"{path}/segments")
    if doc_id is not None:
        segments = segments.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row per writing task
    placed = segments.join(parts, "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "dictionary", "doc_ids", "lengths", "ends", "data").mapInArrow(
        decode, "doc_id long, start long, ids binary")
