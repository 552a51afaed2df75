"""Periodic runs: stretches of words that repeat with some period three times or more.

Runs are found with string synchronising sets.  At every scale t = 4, 8, 16, ...
a set of positions is selected by hashes of the t words that follow, in such a
way that whether a position is selected depends on its next 2t words alone.  A
run with a period from 1.5t to 3t therefore holds two selected positions one
period apart whose next 2t words are equal, and every such pair proposes its
distance as a period.  Stretches with a period of at most t/3 have no selected
positions; they are known from the smaller scales, and periods below the first
scale are found by comparing words directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.llm.frames import slices, texts

PERIODS = 3  # a run holds its period so many times at least
FIRST_SCALE = 4
TEXT_AT_ONCE = 4 << 20  # bytes of text that are searched together
_NONE = np.uint64(2**64 - 1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, which depends on their order."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= b + (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _small_periods(words: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) whose period is below that of the first scale."""
    found = np.zeros((0, 3), np.int64)
    for period in range(1, 3 * FIRST_SCALE // 2):
        same = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        starts, ends = same[::2], same[1::2] + period
        long = ends - starts >= PERIODS * period
        runs = np.stack([starts[long], ends[long], np.full(long.sum(), period)], axis=1)
        # A multiple of a smaller period gives the same stretch again.
        known = {(s, e) for s, e, _ in found.tolist()}
        found = np.concatenate([found, [r for r in runs.tolist() if (r[0], r[1]) not in known] or np.zeros((0, 3), np.int64)])
    return found


def _proposed(positions: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """(period, position) of equal contexts 1.5 to 3 scales apart, in order.

    Equal contexts are more than a third of the scale apart, so only the next
    few ones can be near enough.
    """
    order = np.argsort(contexts, kind="stable")
    positions, contexts = positions[order], contexts[order]
    found, next_one = [], 1
    while next_one < len(positions):
        apart = positions[next_one:] - positions[:-next_one]
        near = (contexts[next_one:] == contexts[:-next_one]) & (apart < 3 * scale)
        if not near.any():
            break
        near &= 2 * apart >= 3 * scale
        found.append(np.stack([apart[near], positions[:-next_one][near]], axis=1))
        next_one += 1
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def _plausible(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The pairs that may lie in a run: with it a whole period before or after the position repeats."""
    period, at = pairs.T
    before, after = at >= period, at + 2 * period < len(words)
    for part in range(1, 5):
        i = np.where(before, at - period * part // 4, 0)
        before &= words[i] == words[i + period]
        i = np.where(after, at + period * part // 4, 0)
        after &= words[i] == words[i + period]
    return pairs[before | after]


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First and last place around ``at`` up to which words equal those one period later; the second is exclusive."""
    end, step = at, 64
    while (equal := words[end:end + step][:len(words) - period - end] == words[end + period:end + period + step]).all():
        end, step = end + step, 2 * step
    end += int(np.argmin(equal))
    start, step = at, 64
    while (equal := words[max(0, start - step):start] == words[max(0, start - step) + period:start + period]).all():
        start, step = start - step, 2 * step
    return start - int(np.argmin(equal[::-1])), end


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs of ``words`` as rows of start, end (exclusive) and smallest period.

    ``words`` holds numbers from 0 that stand for words, and negative ones that
    occur once, the first and the last among them.  These end every run, so
    several texts can be searched at once.
    """
    runs = _small_periods(words)
    known = {(s, e) for s, e, _ in runs.tolist()}
    texts_end = np.flatnonzero(words < 0)
    longest = int(np.diff(texts_end).max(initial=0)) - 1
    hashes = _mixed(words.astype(np.uint64), np.uint64(1))
    width, scale = 1, FIRST_SCALE
    while 2 * longest >= 3 * PERIODS * scale:
        while width < scale:
            hashes = _mixed(hashes[:-width], hashes[width:])
            width *= 2
        contexts = _mixed(hashes[:-width], hashes[width:])
        marks = hashes
        steady = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        if len(steady):  # places whose next words have a small period are never selected
            inside = np.zeros(len(words) + 1, np.int32)
            np.add.at(inside, steady[:, 0], 1)
            np.add.at(inside, steady[:, 1] - scale + 1, -1)
            marks = np.where(np.cumsum(inside)[:len(hashes)] > 0, _NONE, hashes)
        least = _window_minimum(marks, scale + 1)
        selected = np.flatnonzero(((least == marks[:-scale]) | (least == marks[scale:])) & (least != _NONE))
        done, more = (0, 0), []
        for period, at in _plausible(words, _proposed(selected, contexts[selected], scale)).tolist():
            if period == done[0] and at < done[1]:
                continue
            start, end = _stretch(words, at, period)
            done = period, end
            if end + period - start >= PERIODS * period and (start, end + period) not in known:
                known.add((start, end + period))
                more.append((start, end + period, period))
        if more:
            runs = np.concatenate([runs, more])
        hashes, width, scale = contexts, 2 * width, 2 * scale
    return runs


def _searched(ids: pa.Array, words: pa.ListArray, least: int) -> pa.RecordBatch:
    """Runs and collapsed texts of texts given as lists of words."""
    flat = words.flatten()
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    borders = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
    # A border that is like no other word stands before each text and after the last.
    runs = periodic_runs(np.insert(codes, borders, -1 - np.arange(len(borders))))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    places = borders + np.arange(len(borders)) + 1  # of each text's first word among the borders
    of = np.searchsorted(places, runs[:, 0], "right") - 1
    order = np.lexsort((runs[:, 2], runs[:, 0]))
    runs, of = runs[order], of[order]

    repeated = np.zeros(len(codes) + 1, np.int32)
    np.add.at(repeated, runs[:, 0] + runs[:, 2] - of - 1, 1)
    np.add.at(repeated, runs[:, 1] - of - 1, -1)
    kept = np.cumsum(repeated)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[borders]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(kept))), " ")
    values = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - places[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    each = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(borders))), pa.int32()), values)
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(borders)), each, collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """doc_id, n_words, runs and collapsed, the text without repetitions, of every text.

    A run is a stretch of at least ``least`` words that holds its smallest
    period three times or more and that no neighbouring word extends; ``runs``
    lists start, length and period of each, by start, then period.  The
    collapsed text keeps the first period of every run and joins its words by
    one space.  ASCII white space splits words.  A null or empty text has no
    words; rows with equal or missing ids are searched on their own.  Whole
    texts are searched, a few megabytes at a time, or one text if it is longer.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXT_AT_ONCE):
            words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(batch.column(1)))
            words = pc.if_else(pc.equal(pc.ascii_trim_whitespace(batch.column(1)), ""), pa.scalar([], words.type), words)
            # Texts of similar length go together, so that short ones take no part in the large scales.
            kinds = np.frexp(pc.list_value_length(words).to_numpy(zero_copy_only=False))[1]
            for kind in np.unique(kinds):
                chosen = pa.array(np.flatnonzero(kinds == kind))
                yield _searched(batch.column(0).take(chosen), words.take(chosen), least)

    return texts(docs).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(found: DataFrame) -> DataFrame:
    """Add ``strongest``, of the runs of each row the one that holds its period most often.

    Ties go to the smallest start, then to the smallest period; null without runs.
    """
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return found.withColumn("strongest", F.reduce("runs", F.get("runs", F.lit(0)), better))
