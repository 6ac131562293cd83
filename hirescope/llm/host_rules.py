"""Quality rules for documents and for the hosts they come from.

Each document is held against simple rules. Failures are then summed by host.
A host with few documents says little by itself, so its failure rate is drawn
towards the usual one by a beta prior fitted to all hosts, and a host whose
drawn rate is too high loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import hash_words, split_words, windows
from hirescope.workspace import materialize

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    every = windows(hashes, size)
    if not len(every):
        return 0
    _, group, counts = np.unique(every, return_inverse=True, return_counts=True)
    inside = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(counts[group] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    return int((np.cumsum(inside) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts that the rules need, one row per input row: (doc_id, host,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words). A null text
    has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = split_words(batch.column(2))
            hashes = hash_words(words)
            letters = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
            texts = pc.fill_null(batch.column(2), "").to_pylist()
            columns = [
                np.diff(bounds), letters[bounds[1:]] - letters[bounds[:-1]], [sum(map(t.count, SYMBOLS)) for t in texts],
                list(map(repeated_lines, texts)), [repeated_words(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(host_col).cast("string"), text_col).mapInArrow(
        run, f"doc_id {kind}, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")


def failing_hosts(flagged: DataFrame, most: float = 0.5) -> DataFrame:
    """Hosts whose failure rate, drawn towards the usual one, is above ``most``.

    ``flagged`` has (host, base_failed). The prior's mean is the failure rate
    over all hosts and its strength follows from how much their rates vary
    beyond chance, by moments. Rows without a host belong to none.
    """
    hosts = flagged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = materialize(hosts)
    mean = hosts.agg((F.sum("failed") / F.sum("n")).alias("m")).first().m
    if mean is None or mean in (0.0, 1.0):
        prior = (mean or 0.0, 1.0)
    else:
        # Var(rate) = m(1-m) * (1/n + (1-1/n) * r), with r = 1 / (strength + 1)
        excess = F.pow(F.col("failed") / F.col("n") - mean, 2) - mean * (1 - mean) / F.col("n")
        room = mean * (1 - mean) * (1 - 1 / F.col("n"))
        spread = hosts.agg(F.sum(excess).alias("excess"), F.sum(room).alias("room")).first()
        related = min(max(spread.excess / spread.room, 1e-6), 1.0) if spread.room else 1e-6
        strength = max(1 / related - 1, 1.0)
        prior = (mean * strength, strength)
    rate = (F.col("failed") + prior[0]) / (F.col("n") + prior[1])
    return hosts.withColumn("host_rate", rate).where(F.col("host_rate") > most).select("host", "host_rate")


def judge_documents(
    docs: DataFrame, fewest_words: int = 50, most_repeated_percent: int = 50, most_failing: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
) -> DataFrame:
    """Judge every document by its own text and by its host.

    A document fails by itself with fewer than ``fewest_words`` words or with
    more than ``most_repeated_percent`` of its words in repeated windows.
    Returns the counts of :func:`text_statistics` with base_failed, host_rate
    (only of rejected hosts) and kept; a document without a host is judged by
    its text alone.
    """
    stats = text_statistics(docs, id_col, text_col, host_col)
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    stats = materialize(stats.withColumn("base_failed", failed))
    judged = stats.join(failing_hosts(stats, most_failing), "host", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_rate").isNull())
