"""Best-fit packing of rows with lengths into sequences of a fixed capacity.

The packing is planned on the number of rows of each length, which is at most
one count per possible length however large the table is.  Long rows are
sorted and grouped into groups of equal cardinality, and every length is
rounded up to the largest of its group.  With so few sizes, the best numbers
of each combination of sizes that fits a sequence follow from a small linear
program.  The actual rows then take the places of the rounded ones, and the
short rows, with the few long ones the rounding left over, go where they fit best.

The plan is a list of runs "rows ``first``.. of this length go to sequences
``sequence``..", so placing a row needs only its rank among rows of its length.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featloom.llm.frames import saved

GROUPS = 32          # groups of equal cardinality
MOST_IN_SEQUENCE = 3  # rows longer than a quarter of the capacity count as long


def combination_counts(sizes: list[int], needed: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination of sizes so that the fewest sequences hold ``needed``.

    Solves the linear program over all combinations by the simplex method and
    rounds down, which leaves at most a few rows of each size over.
    """
    options = [c for n in range(1, MOST_IN_SEQUENCE + 1)
               for c in combinations_with_replacement(range(len(sizes)), n)
               if sum(sizes[i] for i in c) <= capacity]
    table = np.zeros((len(sizes), len(options)))
    for j, option in enumerate(options):
        for i in option:
            table[i, j] += 1
    basis = list(range(len(sizes)))  # the options of one row each come first
    amount = np.array(needed, float)
    for _ in range(5_000):
        square = table[:, basis]
        gain = np.linalg.solve(square.T, np.ones(len(basis))) @ table
        enter = int(np.argmax(gain))
        if gain[enter] <= 1 + 1e-9:
            break
        change = np.linalg.solve(square, table[:, enter])
        ratios = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(np.argmin(ratios))
        amount = np.maximum(amount - ratios[leave] * change, 0)
        amount[leave], basis[leave] = ratios[leave], enter
    left, used = list(needed), []
    for j, x in sorted(zip(basis, amount)):
        most = min(left[i] // n for i, n in Counter(options[j]).items())
        if times := min(int(x + 1e-6), most):
            used.append((options[j], times))
            for i in options[j]:
                left[i] -= times
    return used


def layout(counts: Mapping[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Plan sequences for ``counts`` rows of each length from 1 to ``capacity``.

    Returns runs sorted by length and first rank: row ``first + i`` of
    ``length`` goes to sequence ``sequence + i // each``, at ``offset + (i %
    each) * length``.
    """
    left = {n: int(k) for n, k in counts.items() if k}
    rank: Counter[int] = Counter()
    runs: list[tuple[int, int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, how many)
    sequences = 0

    def put(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, rank[length], each, sequence, offset))
        rank[length] += number
        left[length] -= number

    long = sorted((n for n in left if n > capacity // (MOST_IN_SEQUENCE + 1)), reverse=True)
    group_size = -(-sum(left[n] for n in long) // GROUPS)
    groups: list[deque[list[int]]] = []
    free = 0
    for n in long:
        rest = left[n]
        while rest:
            if not free:
                groups.append(deque())
                free = group_size
            taken = min(rest, free)
            groups[-1].append([n, taken])
            rest, free = rest - taken, free - taken
    if groups:
        needed = [sum(k for _, k in g) for g in groups]
        for option, times in combination_counts([g[0][0] for g in groups], needed, capacity):
            repeats = Counter(option)
            while times:
                same = min([times, *(groups[i][0][1] // k for i, k in repeats.items())])
                number, used = max(same, 1), 0
                for i in option:
                    head = groups[i][0]
                    put(head[0], number, 1, sequences, used)
                    used += head[0]
                    head[1] -= number
                    if not head[1]:
                        groups[i].popleft()
                rooms[capacity - used].append((sequences, number))
                sequences += number
                times -= number

    for n in sorted(left, reverse=True):
        for room in range(n, capacity + 1):
            while left[n] and rooms.get(room):
                start, number = rooms[room].pop()
                each = room // n
                full = min(number, left[n] // each)
                if full:
                    put(n, full * each, each, start, capacity - room)
                    rooms[room - each * n].append((start, full))
                    start, number = start + full, number - full
                if number and left[n]:
                    some = left[n]
                    put(n, some, some, start, capacity - room)
                    rooms[room - some * n].append((start, 1))
                    start, number = start + 1, number - 1
                if number:
                    rooms[room].append((start, number))
            if not left[n]:
                break
        if left[n]:
            each = capacity // n
            full, some = divmod(left[n], each)
            if full:
                put(n, full * each, each, sequences, 0)
                rooms[capacity - each * n].append((sequences, full))
            if some:
                put(n, some, some, sequences + full, 0)
                rooms[capacity - some * n].append((sequences + full, 1))
            sequences += full + bool(some)
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), columns))


def pack(rows: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row goes in sequences of ``capacity``.

    Every sequence is filled from 0 without gaps.  Rows of equal length are
    interchangeable.  A row whose length is null, below 1 or above
    ``capacity`` fits nowhere and gets nulls.  Columns named ``sequence_id``
    or ``offset`` are replaced.
    """
    rows = rows.drop("sequence_id", "offset")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            sizes = batch.column(length).cast(pa.int64()).fill_null(0).to_pylist()
            nth = []
            for n in sizes:
                nth.append(seen[n])
                seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(sizes), pa.int32()), pa.array(sizes, pa.int64()), pa.array(nth, pa.int64())],
                [*batch.schema.names, "__task", "__size", "__nth"])

    numbered = saved(rows.mapInArrow(number, T.StructType([
        *rows.schema.fields, T.StructField("__task", T.IntegerType()), T.StructField("__size", T.LongType()),
        T.StructField("__nth", T.LongType())])), "packing")

    tally = numbered.groupBy("__task", "__size").agg(F.count(F.lit(1)).alias("__n"))
    fits = F.col("__size").between(1, capacity)
    plan = layout({r[0]: r[1] for r in tally.where(fits).groupBy("__size").agg(F.sum("__n")).collect()}, capacity)
    earlier = Window.partitionBy("__size").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = tally.select("__task", "__size", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    most = 1 << 40  # rows of one length
    keys = plan["length"] * most + plan["first"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("__size").to_numpy()
            rank = batch.column("__nth").to_numpy() + batch.column("__before").to_numpy()
            fits = (size >= 1) & (size <= capacity)
            run = np.searchsorted(keys, np.where(fits, size * most + rank, keys[0] if len(keys) else 0), "right") - 1
            run = np.maximum(run, 0)
            found = {k: v[run] if len(v) else np.ones_like(size) for k, v in plan.items()}
            inside = rank - found["first"]
            sequence = found["sequence"] + inside // found["each"]
            offset = found["offset"] + inside % found["each"] * size
            kept = batch.drop_columns(["__task", "__size", "__nth", "__before"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence, pa.int64(), mask=~fits), pa.array(offset, pa.int64(), mask=~fits)],
                [*kept.schema.names, "sequence_id", "offset"])

    ranked = numbered.join(before, ["__task", "__size"]).select(*rows.columns, "__task", "__size", "__nth", "__before")
    return ranked.mapInArrow(place, T.StructType([
        *rows.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
