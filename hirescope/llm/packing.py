"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths decides which lengths share a sequence,
and it never has more entries than a sequence has tokens, whatever the corpus
size. The plan is made from it in three steps:

1. enumerate patterns of a few length classes that fill a sequence and fit how
   often to use each by non-negative least squares against the histogram;
2. round the repeat counts down and draw actual lengths for them;
3. pack what remains by best fit, longest first, gaps of the patterns included.

The plan says for each length which of its pieces go where, so every piece
finds its place from its length and its number among the pieces of that
length. Spark counts and numbers the pieces; no piece passes the driver.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.pieces import text_encoder
from hirescope.workspace import run_folder


def length_patterns(classes: int, most: int) -> list[tuple[int, ...]]:
    """Every way to fill ``classes`` units with one to ``most`` parts, largest first."""
    def parts(left: int, largest: int, more: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif more:
            for part in range(min(left, largest), -(-left // more) - 1, -1):
                for rest in parts(left - part, part, more - 1):
                    yield (part, *rest)

    return list(parts(classes, classes, most))


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 that minimise |patterns @ x - counts|.

    The active-set method: the pattern that helps most joins the fit, and
    patterns whose share would turn negative leave it. At most as many
    patterns as length classes are ever in use.
    """
    x = np.zeros(patterns.shape[1])
    used = np.zeros(len(x), bool)
    scale = max(1.0, float(counts.max(initial=0)))
    while not used.all():
        gain = patterns.T @ (counts - patterns @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * scale:
            break
        used[best] = True
        while True:
            held = np.flatnonzero(used)
            wanted = np.linalg.lstsq(patterns[:, held], counts, rcond=None)[0]
            if (wanted > 1e-12 * scale).all():
                x[:] = 0
                x[held] = wanted
                break
            low = wanted <= 1e-12 * scale
            step = (x[held][low] / (x[held][low] - wanted[low] + 1e-300)).min()
            x[held] += step * (wanted - x[held])
            leaving = held[low & (x[held] <= 1e-9 * scale)]
            if not len(leaving):
                leaving = held[low][:1]
            x[leaving] = 0
            used[leaving] = False
            if best in leaving:
                return x  # the newcomer cannot help within rounding
    return x


def plan_sequences(histogram: dict[int, int], capacity: int, classes: int = 64, most: int = 4) -> np.ndarray:
    """Where the pieces of each length go.

    Returns rows (length, first, sequence, offset, each): pieces of a length,
    numbered from ``first``, fill ``each`` places side by side from ``offset``
    in one sequence after the other, starting at ``sequence``. A row holds up
    to the ``first`` of the next row of its length.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    taken = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, count)
    free: list[int] = []  # the keys of gaps in order
    sequences = 0

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in gaps:
                gaps[space] = []
                bisect.insort(free, space)
            gaps[space].append((first, count))

    def place(length: int, count: int, sequence: int, offset: int, each: int) -> None:
        plan.append((length, int(taken[length]), sequence, offset, each))
        taken[length] += count
        left[length] -= count

    width = -(-capacity // classes)
    patterns = length_patterns(classes, most)
    grid = np.zeros((classes, len(patterns)))
    for k, pattern in enumerate(patterns):
        for part in pattern:
            grid[part - 1, k] += 1
    of_class = (np.arange(1, capacity + 1) - 1) // width
    repeats = np.floor(fit_repeats(grid, np.bincount(of_class, left[1:], classes)) + 1e-6).astype(np.int64)
    for k in np.flatnonzero(repeats):
        again = int(repeats[k])
        while again:
            lengths, drawn = [], {}
            for at, part in enumerate(patterns[k], 1):  # the longest pieces of each class that are still there
                top = min(part * width, capacity)
                bottom = top - width
                if at == len(patterns[k]):  # the last one may be longer, to fill the sequence
                    top = capacity - sum(lengths)
                length = next((n for n in range(top, bottom, -1) if left[n] > drawn.get(n, 0)), 0)
                lengths.append(length)
                drawn[length] = drawn.get(length, 0) + 1
            if 0 in drawn:
                break  # rounding asked for more than there is
            run = min(again, *(int(left[n]) // times for n, times in drawn.items()))
            offset = 0
            for length in lengths:
                place(length, run, sequences, offset, 1)
                offset += length
            leave(capacity - offset, sequences, run)
            sequences, again = sequences + run, again - run

    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                count = -(-int(left[length]) // each)
                leave(capacity, sequences, count)
                sequences += count
                continue
            space = free[at]
            first, count = gaps[space].pop()
            if not gaps[space]:
                del gaps[space]
                free.pop(at)
            each = min(space // length, int(left[length]))
            used = min(count, int(left[length]) // each)
            place(length, used * each, first, capacity - space, each)
            leave(space - each * length, first, used)
            leave(space, first + used, count - used)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``, numbered by task and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    cut = ids[4 * start:4 * (start + capacity)]
                    length = len(cut) // 4
                    rows.append((doc, piece, start, length, zlib.crc32(cut), task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, number long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``; a null text counts as empty.
    Only documents of more than ``capacity`` tokens are cut. Returns per piece
    (doc_id, piece, start in the document, length, ids_crc32, sequence_id,
    offset in the sequence). Pieces fill their sequence without gaps from 0.
    Repeated rows are packed each on its own; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    cut_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    shared = spark.sparkContext.broadcast(plan)  # a few rows per length, at any corpus size

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, sequence, offset, each = rows[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            among = number - first
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + among // each), pa.array(offset + among % each * length)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = pieces.join(firsts, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    kind = docs.schema[id_col].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
