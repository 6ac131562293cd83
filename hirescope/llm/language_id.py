"""Language identification by sparse multinomial logistic regression.

A text's features are its character pairs and triples inside lower-cased words,
hashed to a fixed number of columns and weighted by TF-IDF. Document
frequencies cover every learning document. The weights are learned by
follow-the-regularised-leader with L1 and L2 penalties, which leaves most of
them at zero, on a sample drawn from each language by itself, so that rare ones
are learned from tables of any size; a temperature fitted to documents held back
from that sample turns the scores into honest probabilities for languages as
frequent as there.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = 1 << 15
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(columns, counts) of a text's character pairs and triples; none without a letter."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0)
    codes = np.where(letter, codes, np.uint64(32))
    codes = codes[letter | np.append(True, letter[:-1])]  # one blank between words
    pairs = (codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]) * np.uint64(0x9E3779B97F4A7C15)
    triples = (pairs[:-1] + codes[2:]) * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(64 - COLUMNS.bit_length() + 1)
    counts = np.bincount(np.concatenate([pairs >> shift, triples >> shift]).astype(np.int64), minlength=COLUMNS)
    columns = np.flatnonzero(counts)
    return columns, counts[columns].astype(float)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # columns x languages
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[columns]
        return values / max(np.sqrt(values @ values), 1e-12)

    def scores(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.bias + values @ self.weights[columns]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined, with 0, without a letter."""
        columns, counts = letter_grams(text or "")
        if not len(columns) or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.scores(columns, self.vector(columns, counts)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_ftrl(
    model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 3,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.01,
) -> None:
    """Follow the regularised leader over (columns, values, language) rows."""
    shape = model.weights.shape
    lean, squares = np.zeros(shape), np.zeros(shape)
    bias_squares = np.ones(shape[1])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            columns, values, language = rows[k]
            error = _softmax(model.scores(columns, values))
            error[language] -= 1
            slope = values[:, None] * error
            before = squares[columns]
            after = before + slope * slope
            leaning = lean[columns] + slope - (np.sqrt(after) - np.sqrt(before)) / rate * model.weights[columns]
            lean[columns], squares[columns] = leaning, after
            shrunk = np.sign(leaning) * l1 - leaning
            model.weights[columns] = np.where(np.abs(leaning) <= l1, 0, shrunk / ((1 + np.sqrt(after)) / rate + l2))
            bias_squares += error * error
            model.bias -= rate * error / np.sqrt(bias_squares)


def fit_temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature at which the true languages are likeliest."""
    choices = np.geomspace(0.25, 20, 200)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int, dict[str, int]]:
    """In how many texts of (text, language) rows each column occurs, the number
    of texts, and each language's number of texts with a letter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = np.zeros(COLUMNS + 1, np.int64), Counter()
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                columns = letter_grams(text.as_py() or "")[0]
                seen[columns] += 1
                seen[COLUMNS] += 1
                if len(columns):
                    known[language] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*found, *[None] * len(known)], pa.int64()), pa.array([*[None] * len(found), *known], pa.string()),
             pa.array([*seen[found], *known.values()], pa.int64())], names=["column", "language", "n"])

    total, languages = np.zeros(COLUMNS + 1, np.int64), {}
    counted = docs.select("text", "language").mapInArrow(run, "column long, language string, n long")
    for row in counted.groupBy("column", "language").agg(F.sum("n").alias("n")).collect():  # at most one row per column and language
        if row.column is None:
            languages[row.language] = row.n
        else:
            total[row.column] = row.n
    return total[:COLUMNS], int(total[COLUMNS]), languages


def last_hash(rows: int, n: int) -> int:
    """The largest signed 64-bit hash to take for about ``rows`` of ``n`` rows."""
    return min((rows << 64) // n, 1 << 64) - (1 << 63) - 1


def last_hashes(counts: dict[str, int], most_rows: int, least_rows: int) -> dict[str, int]:
    """The largest signed 64-bit hash to draw of each language.

    All languages give the same number of rows, or all they have: as many as
    make ``most_rows`` together, but no fewer than ``least_rows`` each.
    """
    each, left = max(counts.values(), default=0), most_rows
    for k, n in enumerate(sorted(counts.values())):
        if n * (len(counts) - k) > left:
            each = max(left // (len(counts) - k), least_rows)
            break
        left -= n
    return {language: last_hash(each, n) for language, n in counts.items()}


def fit_languages(
    docs: DataFrame, most_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", least_rows: int = 200,
) -> LanguageModel:
    """Learn from the documents that have a text and a language.

    Document frequencies cover them all; the weights come from about
    ``most_rows`` of them, drawn by a hash of the id and text in equal numbers
    from each language. One with fewer gives all it has, and with many languages
    each still gives about ``least_rows``. Every fifth of a language's rows fits
    the temperature instead. Without such documents the model knows no language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language")).where(
        "text IS NOT NULL AND language IS NOT NULL")
    frequency, n, counts = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequency)) + 1
    grams = "id string, columns array<int>, counts array<float>, language string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letter_grams(text.as_py()) for text in batch.column(1)]
            kept = pa.array([k for k, (columns, _) in enumerate(found) if len(columns)], pa.int64())
            batch, found = batch.take(kept), [found[k] for k in kept.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c for c, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32())), batch.column(2)],
                names=["id", "columns", "counts", "language"])

    last = docs.sparkSession.createDataFrame(list(last_hashes(counts, most_rows, least_rows).items()), "language string, last long")
    drawn = labelled.withColumn("id", F.col("id").cast("string")).join(F.broadcast(last), "language").where(F.xxhash64("id", "text") <= F.col("last"))
    sample = drawn.select("id", "text", "language").mapInArrow(run, grams).toArrow().to_pandas()
    sample = sample.sort_values(["id", "language"], kind="stable")
    languages = sorted(set(sample["language"]))
    model = LanguageModel(languages, idf, np.zeros((COLUMNS, len(languages))), np.zeros(len(languages)))
    rows = [(columns.astype(np.int64), model.vector(columns, counts), languages.index(language))
            for columns, counts, language in zip(sample["columns"], sample["counts"], sample["language"])]
    aside = (sample.groupby("language").cumcount() % 5 == 4) & (len(rows) >= 50)
    held = [r for r, out in zip(rows, aside) if out]
    train_ftrl(model, [r for r, out in zip(rows, aside) if not out])
    if held:
        model.temperature = fit_temperature(np.array([model.scores(c, v) for c, v, _ in held]), np.array([t for *_, t in held]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (its probability), one row per input row.

    A null text or one without a letter is ``und`` with score 0. Columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of columns

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([language for language, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], names=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*(F.col(f"`{c}`") for c in kept), predict(F.col(text_col)).alias("_found"))
    return found.select(*(F.col(f"`{c}`") for c in kept), "_found.lang_pred", "_found.score")


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
