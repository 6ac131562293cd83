"""Text quality by ordinal cumulative-link regression on graded ratings.

All grades share one set of weights over hashed text features; ordered
thresholds cut the weighted sum into grades:

    P(grade > k) = sigmoid(weights . features - threshold[k])

So one model gives both the expected grade and the chance of reaching any
grade. The features are the words of the text, the shapes of its character
triples (case, digits, symbols) and how much it repeats itself, each hashed to
a fixed number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.language_id import last_hash
from hirescope.llm.words import hash_words, split_words, windows

COLUMNS = 1 << 18
#: Feature groups take turns in the columns: words, shapes of character triples, repetition.
_WORDS, _SHAPES, _REPEATS = 0, 1 << 17, (1 << 17) + (1 << 16)


def _shapes() -> np.ndarray:
    """Each byte's class: letters by case, digits and UTF-8 bytes fall together, the rest stand for themselves."""
    table = np.arange(256, dtype=np.int64)
    for first, last, shape in ((48, 57, 0), (65, 90, 1), (97, 122, 2), (128, 255, 2)):
        table[first:last + 1] = shape
    return table


_SHAPE = _shapes()


def text_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(columns, values) of every text; a text without words has only a marker."""
    words, bounds = split_words(texts)
    folded, _ = split_words(texts, lower=True)
    raw, plain = hash_words(words), hash_words(folded)
    found = []
    for text, a, b in zip(texts, bounds, bounds[1:]):
        own = plain[a:b]
        columns, counts = np.unique((own >> np.uint64(47)).astype(np.int64), return_counts=True)
        values = np.minimum(counts, 3) / 3 ** 0.5  # a word tells by being there, not by its share
        data = _SHAPE[np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)]
        triples = np.bincount(((data[:-2] * 131 + data[1:-1]) * 131 + data[2:]) % 65536, minlength=1) if len(data) > 2 else np.zeros(1)
        shapes = np.flatnonzero(triples)
        spread = np.sqrt(triples[shapes] / max(len(data), 1))
        again = [
            1.0, (raw[a + 1:b] == raw[a:b - 1]).mean() if b - a > 1 else 0.0,
            1 - len(np.unique(own)) / len(own) if len(own) else 1.0,
            1 - len(np.unique(w := windows(own, 5))) / len(w) if b - a > 4 else 0.0, float(b - a < 5), float(b - a < 20)]
        found.append((np.concatenate([columns + _WORDS, shapes + _SHAPES, np.arange(len(again)) + _REPEATS]),
                      np.concatenate([values * 0.5, spread * 4, np.array(again) * 4])))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than grades

    def tails(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1 and so on."""
        return _sigmoid(self.weights[columns] @ values - self.thresholds)


def fit_cumulative_link(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]], grades: int, rounds: int = 6, rate: float = 0.1, l2: float = 1e-5,
) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps over (columns, values, grade) rows.

    The gaps between thresholds are kept positive, so the grades stay ordered.
    """
    model = GradeModel(np.zeros(COLUMNS), np.linspace(-1, 1, grades - 1))
    squares, cut_squares = np.full(COLUMNS, 1e-2), np.ones(grades - 1)
    order = np.random.default_rng(11)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            columns, values, grade = rows[k]
            above = np.concatenate([[1.0], model.tails(columns, values), [0.0]])
            steep = above * (1 - above)
            chance = max(above[grade] - above[grade + 1], 1e-9)
            lean = -(steep[grade] - steep[grade + 1]) / chance  # of the loss by the weighted sum
            slope = lean * values + l2 * model.weights[columns]
            squares[columns] += slope * slope
            model.weights[columns] -= rate * slope / np.sqrt(squares[columns])
            cuts = np.zeros(grades + 1)
            cuts[grade], cuts[grade + 1] = steep[grade] / chance, -steep[grade + 1] / chance
            cuts = cuts[1:-1]
            cut_squares += cuts * cuts
            model.thresholds -= rate * cuts / np.sqrt(cut_squares)
            model.thresholds[1:] = np.maximum(model.thresholds[1:], model.thresholds[:-1] + 1e-3)
    return model


def fit_quality(rated: DataFrame, most_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Learn grades 0, 1, 2 ... from rated texts.

    About ``most_rows`` of the rows are used, at any table size, drawn by a hash of
    id and text, which Spark applies before it joins texts and ratings. A grade of
    fewer than one in ``most_rows`` ratings may be missing among them. Rows without
    a grade or text are not used. Without ratings every text is expected to get the
    best grade.
    """
    usable = rated.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).where(
        "text IS NOT NULL AND grade IS NOT NULL")
    counts = dict(usable.groupBy("grade").agg(F.count("*")).collect())  # one row for each grade
    grades = max(max(counts, default=0) + 1, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c for c, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32())), batch.column(2)],
                names=["id", "columns", "amounts", "grade"])

    drawn = usable.where(F.xxhash64("id", "text") <= last_hash(most_rows, max(sum(counts.values()), 1)))
    sample = drawn.mapInArrow(run, "id string, columns array<int>, amounts array<float>, grade int").toArrow().to_pandas()
    if not len(sample):
        return GradeModel(np.zeros(COLUMNS), np.full(grades - 1, -40.0))
    sample = sample.sort_values(["id", "grade"], kind="stable")
    return fit_cumulative_link([(c.astype(np.int64), a.astype(float), int(g)) for c, a, g in zip(sample["columns"], sample["amounts"], sample["grade"])], grades)


def grade_documents(docs: DataFrame, model: GradeModel, least_grade: int = 1, least_chance: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with expected_grade, tail_probability (the chance of ``least_grade``
    or better) and kept (whether that chance is at least ``least_chance``).

    Every row is graded; a null text counts as empty. Columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of columns

    @F.arrow_udf("struct<expected_grade double, tail_probability double>")
    def grade(texts: pa.Array) -> pa.Array:
        chances = [
            shared.value.tails(columns, values)
            for start in range(0, len(texts), 500) for columns, values in text_features(texts.slice(start, 500))]
        tails = np.array(chances).reshape(len(texts), -1)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, least_grade - 1])], names=["expected_grade", "tail_probability"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("expected_grade", "tail_probability", "kept")]
    graded = docs.select(*kept, grade(F.col(text_col)).alias("_graded"))
    return graded.select(*kept, "_graded.expected_grade", "_graded.tail_probability", (F.col("_graded.tail_probability") >= least_chance).alias("kept"))
