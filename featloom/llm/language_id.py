"""Language of texts from word frequencies, with character n-grams for unseen words.

A known word adds its log frequency in every language.  An unseen word backs
off: its longest character n-grams that are known stand for it, then shorter
ones, down to single letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.frames import saved, slices
from featloom.llm.word_tokens import Memo

SAMPLE_ROWS = 500    # labelled documents of each language that the frequencies come from, about; all where there are fewer
LEAST = 5            # times a word or n-gram must occur there, where its languages have others enough
ENOUGH = 20_000      # occurrences of all words and n-grams of such a language
LONGEST = 4          # letters of the longest n-grams
UNKNOWN = "und"

_letters = regex.compile(r"\p{L}+")


def n_grams(word: str, n: int) -> list[str]:
    """The n-grams of a word between marks for its start and end."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: ``words`` and ``grams`` say in which row of ``table``."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: list[tuple[float, ...]]
    known: Memo = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.known = Memo(self.score, 50_000)

    def __reduce__(self) -> tuple:
        return LanguageModel, (self.languages, self.words, self.grams, self.table)

    def _rows(self, word: str) -> list[int]:
        """The rows that stand for a word: its own, or those of its longest known n-grams."""
        if (row := self.words.get(word)) is not None:
            return [row]
        for n in range(LONGEST, 0, -1):
            if rows := [row for row in map(self.grams.get, n_grams(word, n)) if row is not None]:
                return rows
        return []

    def score(self, token: str) -> tuple[float, ...]:
        """Log frequencies of what is between two blanks, then its number of words."""
        words = [token] if token.isalpha() else _letters.findall(token)
        means = [[sum(column) / len(rows) for column in zip(*map(self.table.__getitem__, rows))]
                 for rows in map(self._rows, words) if rows]
        if len(means) == 1:
            return *means[0], len(words)
        return *(sum(m[i] for m in means) for i in range(len(self.languages))), len(words)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        distinct = words.flatten().dictionary_encode()
        table = np.array([self.known[w] for w in distinct.dictionary.to_pylist()], float).reshape(-1, len(self.languages) + 1)
        index = distinct.indices.to_numpy()
        starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        names, chances = [], []
        for a, b in zip(starts[:-1], starts[1:]):
            total = table[index[a:b]].sum(axis=0)
            if not total[-1]:
                names.append(UNKNOWN)
                chances.append(0.0)
                continue
            best = int(np.argmax(total[:-1]))
            names.append(self.languages[best])
            chances.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
        return names, chances


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the text and lang of about ``sample_rows`` rows of each language, spread by their hash.

    Rows without a text or a lang are left out.  Without any rows the model
    knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    every = labelled.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.count(F.lit(1)) / sample_rows)).alias("every"))
    sample = (labelled.select("lang", "text", F.xxhash64("doc_id", "text").alias("hash")).join(F.broadcast(every), "lang")
              .where(F.pmod("hash", "every") == 0).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8 << 20):
            for lang in set(batch.column(0).to_pylist()):
                words = Counter(w for t in batch.filter(pc.equal(batch.column(0), lang)).column(1).to_pylist() for w in _letters.findall(t.lower()))
                parts = Counter(words)
                for word, times in words.items():
                    for n in range(1, LONGEST + 1):
                        for gram in n_grams(word, n):
                            parts["_" + gram] += times
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(parts), pa.string()), pa.array(list(parts), pa.string()), pa.array(parts.values(), pa.int64())], ["lang", "part", "n"])

    found = saved(sample.mapInArrow(count, "lang string, part string, n long").groupBy("part", "lang").agg(F.sum("n").alias("n")), "parts")
    small = [r.lang for r in found.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") < ENOUGH).collect()]
    counts = (found.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"), F.sum("n").alias("n"), F.max(F.col("lang").isin(small)).alias("small"))
              .where((F.col("n") >= LEAST) | F.col("small")).select("part", "by").toPandas())
    languages = sorted({lang for by in counts["by"] for lang in by})
    table = np.array([[by.get(lang, 0) for lang in languages] for by in counts["by"]], float).reshape(len(counts), len(languages)) + 0.5
    is_gram = np.array([part.startswith("_") for part in counts["part"]], bool)
    for kind in (is_gram, ~is_gram):
        table[kind] = np.log(table[kind] / table[kind].sum(axis=0)) if kind.any() else table[kind]
    rows = dict(zip(counts["part"], range(len(counts))))
    return LanguageModel(languages, {w: i for w, i in rows.items() if w[0] != "_"}, {g[1:]: i for g, i in rows.items() if g[0] == "_"}, list(map(tuple, table.tolist())))


def language(text: Column, model: LanguageModel) -> Column:
    """The predicted language of a text and its score from 0 to 1, as a struct (lang, score).

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, chances = [], []
            for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], 2 << 20):
                some = shared.value.predict(part.column(0))
                names += some[0]
                chances += some[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["lang", "score"])

    return predict(text)
