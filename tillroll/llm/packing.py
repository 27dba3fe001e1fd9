"""Packing documents into as few token sequences of one size as possible.

Only the number of pieces of each length matters for how they are packed, and
there are at most as many lengths as tokens in a sequence. The plan is made
from that histogram on the driver and has the same size for any corpus:

1. The configuration linear program asks how often to use each way of filling
   a sequence so that every length is covered. It is solved by multiplicative
   weights: lengths covered too little gain weight, and a knapsack dynamic
   program finds, for every length, the most valuable filling that holds it.
2. The fractional solution is rounded down to whole sequences.
3. What the rounding leaves is packed by best fit, again by whole lengths.

Pieces are then numbered within their length, and the number alone says which
sequence and place a piece takes. No task ever holds all pieces of a length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.pieces import PieceEncoder, freeing, keyed_texts, once_per_worker, slices, texts_of
from tillroll.session import scratch_dir


def fillings(worth: np.ndarray, capacity: int, lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """For each length, the filling of greatest worth among those that hold it (knapsack by dynamic programming)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        fit = lengths[: upto[room]]
        value = worth[: upto[room]] + best[room - fit]
        at = int(value.argmax())
        best[room], last[room] = value[at], fit[at]
    steps = last.tolist()
    out = {}
    for length in lengths.tolist():
        items, room = [length], capacity - length
        while steps[room]:
            items.append(steps[room])
            room -= steps[room]
        out[length] = tuple(sorted(items, reverse=True))
    return out


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 60,
                   rate: float = 0.2) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which filling, so that every piece of the histogram has exactly one place."""
    left = {length: n for length, n in histogram.items() if n > 0}
    plan = [(left.pop(capacity), (capacity,))] if capacity in left else []
    if not left:
        return plan
    lengths = np.array(sorted(left))
    need = np.array([left[x] for x in lengths.tolist()], float)
    at = {length: i for i, length in enumerate(lengths.tolist())}
    worth, used, covered = lengths / capacity, Counter(), np.zeros(len(lengths))
    for done in range(1, rounds + 1):
        gained = np.zeros(len(lengths))
        for length, items in fillings(worth, capacity, lengths).items():
            # No length is used more often than it occurs, and each filling is answerable for its own length.
            kinds = Counter(items)
            share = min(need[at[x]] / n for x, n in kinds.items()) / len(items)
            used[items] += share
            for x, n in kinds.items():
                gained[at[x]] += n * share
        if done == rounds // 2:  # what the first weights led to is of little use
            used.clear()
        covered += gained / need
        worth = worth * np.exp(-rate * (covered / covered.mean() - 1) / done**0.5)
        worth /= (worth / lengths).max() * capacity
    total = sum(times * sum(items) for items, times in used.items())
    scale = float(need @ lengths) / total
    for items, times in sorted(used.items(), key=lambda x: (capacity - sum(x[0]), -x[1], x[0])):
        kinds = Counter(items)
        times = min(int(times * scale), *(left.get(x, 0) // n for x, n in kinds.items()))
        if times:
            plan.append((times, items))
            for x, n in kinds.items():
                left[x] -= n * times
    return plan + best_fit(left, capacity)


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fill a sequence with the longest piece that fits, again and again, and repeat it while its pieces last."""
    left = {length: n for length, n in histogram.items() if n > 0}
    plan = []
    # The longest length with pieces left that is at most as long as the index.
    lower = [0] * (capacity + 1)
    for length in range(1, capacity + 1):
        lower[length] = length if length in left else lower[length - 1]
    while lower[capacity]:
        kinds, room = Counter(), capacity
        while found := lower[room]:
            times = min(room // found, left[found])
            kinds[found] = times
            room = min(room - times * found, found - 1)
        times = min(left[x] // n for x, n in kinds.items())
        plan.append((times, tuple(sorted(kinds.elements(), reverse=True))))
        for x, n in kinds.items():
            left[x] -= n * times
            if not left[x]:
                below, i = lower[x - 1], x
                while i <= capacity and lower[i] == x:
                    lower[i] = below
                    i += 1
    return plan


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, first sequence, offset): pieces numbered from there lie one sequence apart."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = Counter(), 0
    for times, items in plan:
        offset = 0
        for length in items:
            runs.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """The rows of `pieces` with `sequence_id` and `offset`: their place in sequences of at most `capacity` tokens.

    Sequences have no gaps from offset 0 on. Every row needs a length from 1 to
    `capacity`; another, or null, is an error. An empty table gives an empty
    one. Columns already named as a new one are replaced. The rows are written
    to the shared checkpoint folder once, so that their numbers stay the same
    however often a later step is repeated.
    """
    spark = pieces.sparkSession
    own = ["sequence_id", "offset", "_part", "_rank"]
    pieces = pieces.drop(*own)
    schema = T.StructType([*pieces.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_rank", T.LongType())])
    at = pieces.columns.index(length)

    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            found = batch.column(at)
            sizes = found.to_numpy(zero_copy_only=False)
            if found.null_count or len(sizes) and not (sizes.min() > 0 and sizes.max() <= capacity):
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            order = np.argsort(sizes, kind="stable")
            sizes = sizes[order].astype(np.int64)
            first = np.searchsorted(sizes, sizes)
            ranks = np.empty(len(sizes), np.int64)
            ranks[order] = seen[sizes] + np.arange(len(sizes)) - first
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ranks)], schema.names)

    folder = scratch_dir(spark, "pieces")
    pieces.mapInArrow(number, schema).write.parquet(folder)
    pieces = spark.read.schema(schema).parquet(folder)
    # One row for each task and length, however many pieces there are.
    counts = pieces.groupBy("_part", F.col(length).alias("_length")).agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    places = _places(plan_sequences(histogram, capacity))
    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_part")) - F.col("_n")
    counts = counts.select(F.col("_part").alias("_p"), "_length", before.alias("_before"))
    numbered = pieces.join(counts, (F.col("_part") == F.col("_p")) & (F.col(length) == F.col("_length")))
    numbered = numbered.select(*pieces.columns[:-2], (F.col("_before") + F.col("_rank")).alias("_rank"))
    out = T.StructType([*schema.fields[:-2], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        for batch in batches:
            sizes, ranks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, batch.num_columns - 1))
            sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
            for size in np.unique(sizes):
                mine, runs = sizes == size, places[int(size)]
                run = runs[np.searchsorted(runs[:, 0], ranks[mine], "right") - 1]
                sequence[mine], offset[mine] = run[:, 1] + ranks[mine] - run[:, 0], run[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], out.names)

    return numbered.mapInArrow(place, out)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """`doc_id, piece, start, length, ids_crc32`: each document's ids with the end id, cut only if over `capacity`.

    A longer document gives pieces of `capacity` ids; the first takes what is
    left over. `start` counts the document's ids before the piece, and
    `ids_crc32` is the check sum of the piece's ids as little-endian unsigned
    32-bit integers. A null text reads as empty: a piece with the end id alone.
    Null keys and repeated rows give pieces of their own.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encoder = once_per_worker(PieceEncoder, tokenizer)
        for batch in batches:
            for part in slices(batch, 1024):
                rows = []
                for key, ids in zip(part.column(0).to_pylist(), encoder.encode(texts_of(part.column(1))), strict=True):
                    ids += end
                    total, start = len(ids) // 4, 0
                    stop = (total - 1) % capacity + 1
                    for piece in range(-(-total // capacity)):
                        rows.append((key, piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start : 4 * stop])))
                        start, stop = stop, stop + capacity
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return keyed_texts(docs).mapInArrow(freeing(cut), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token pieces of all documents, each with its sequence and its place there."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), capacity)
