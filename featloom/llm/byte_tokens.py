"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Long texts are cut before they are encoded.  No match of the split pattern
holds white space after another character, so a cut between such two
characters never changes the ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from featloom.llm.frames import slices, texts

# The split pattern of the vocabulary: endings, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CUT = 100_000  # characters after which a long text is cut at the next safe place
LONG_SPACE = 1_000
_safe = re.compile(r"(?<=[!-~])(?=[ \n])")
# All white space that the split pattern knows; that of Python has more.
_spaces = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_SPACE},}}")


class ByteEncoder:
    """Encodes and decodes texts by a rank file, without special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _short(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a text; long runs of white space, which overflow the pattern's
        search, are encoded as the one match they are."""
        at = 0
        for run in _spaces.finditer(text):
            start, end = run.span()
            end -= end < len(text)  # the last one before a word is matched by itself or with the word
            yield self.encoding.encode_to_numpy(text[at:start], disallowed_special=())
            yield np.array(self.encoding._encode_single_piece(text[start:end]), np.uint32)
            at = end
        yield self.encoding.encode_to_numpy(text[at:], disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LONG_SPACE:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        parts, at = [], 0
        while at < len(text):
            cut = _safe.search(text, at + CUT) if len(text) - at > CUT else None
            end = cut.start() if cut else len(text)
            parts.extend(self._short(text[at:end]))
            at = end
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """The ids of every whole text: doc_id and ids (little-endian unsigned 32-bit).

    A null or empty text has no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in slices(batches):
            ids = [encoder.encode(t).astype("<u4").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    docs = texts(docs)
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the raw bytes that ``ids`` stand for; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in slices(batches):
            content = [None if ids is None else encoder.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], ["doc_id", "ids", "decoded"])

    encoded = encoded.select("doc_id", "ids")
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
