"""Token ids of whole texts for BPE vocabularies that drop white space.

Such a vocabulary encodes every word on its own, so the ids of a text are
those of its words in a row.  Natural text repeats words: each distinct word is
encoded once by the tokenizers library and remembered, which is several times
faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from featloom.llm.frames import slices, texts

WORDS_AT_ONCE = 12 << 20  # bytes of text whose distinct words are looked up together
PIECES_AT_ONCE = 4 << 20  # the same where the ids are also cut into pieces, which takes more memory

# Python splits words at these control characters; the vocabulary does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one visible character:
    visible Latin-1 characters stand for themselves, the rest follow from 256."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class Memo(dict):
    """Remembers ``make(key)`` for short keys that were used lately.

    At most ``limit`` new results are held beside those of the period before.
    """

    def __init__(self, make: Callable, limit: int, longest: int = 64) -> None:
        super().__init__()
        self.make, self.limit, self.longest, self.older = make, limit, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with a tokenizers file whose words are independent.

    The file must normalise to NFC and lower case, split by a pattern that
    drops white space and use a byte-level BPE.  The text of a special token
    is encoded as ordinary text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(pattern).findall
        self.characters = _byte_characters()
        self.known_parts = Memo(self._part, 150_000)
        self.known_words = Memo(self._word, 150_000)

    def _part(self, part: str) -> bytes:
        if not (part.isascii() and part.isprintable()):
            part = part.encode().decode("latin-1").translate(self.characters)
        return _packed([t.id for t in self.tokenizer.model.tokenize(part)])

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = normalize("NFC", word)
        # The vocabulary lower-cases letter by letter; Python treats a last sigma differently.
        word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        if word[:-1].isalpha():  # a plain word, perhaps with one sign after it
            if word[-1].isalpha():
                return self.known_parts[word]
            if word[-1] in ".,:;!?":
                return self.known_parts[word[:-1]] + self.known_parts[word[-1]]
        return b"".join(map(self.known_parts.__getitem__, self.parts(word)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if any(c in text for c in _SEPARATORS):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.known_words.__getitem__, text.split()))


    def encode_all(self, texts: pa.Array) -> Iterator[memoryview]:
        """Ids of each text, as of :meth:`encode`; looks each distinct word up once."""
        content = bytes(texts.buffers()[2] or b"")
        if any(c.encode() in content for c in _SEPARATORS):
            yield from (memoryview(self.encode(text)) for text in texts.to_pylist())
            return
        words = pc.utf8_split_whitespace(pc.ascii_lower(texts))
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(map(self.known_words.__getitem__, distinct.dictionary.to_pylist()), pa.binary())
        placed = ids.take(distinct.indices)
        starts = np.frombuffer(placed.buffers()[1], np.int32)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        content = memoryview(placed.buffers()[2] or b"")
        yield from (content[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share its memory of words."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """The ids of every text followed by ``end_id``, cut into pieces of ``longest`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length and ids (little-endian unsigned 32-bit integers).  Only the
    last piece of a document may be shorter than ``longest``.  A null or empty
    text gives one piece that holds the end id.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = word_encoder(tokenizer).encode_all
        for batch in slices(batches, PIECES_AT_ONCE):
            rows = []
            for doc_id, content in zip(batch.column(0).to_pylist(), encode_all(batch.column(1))):
                ids = bytes(content) + end
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at:at + 4 * longest]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
