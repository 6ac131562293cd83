"""Remove passages that occur earlier in a corpus.

A window is a number of consecutive words. Texts are cut into symbols as in
:mod:`~hirescope.llm.locally_consistent`, and each window is led by one cut
that its own words decide, so equal windows are led by equal cuts. Consecutive
windows with the same lead form a stretch; there are few of them. Spark brings
the stretches of equal leads together, which settles most of the text:

- a lead that occurs once has only windows that occur once;
- where all stretches of a lead are equal, all but the earliest repeat it whole;
- only around the ends of repeated passages do stretches of one lead differ,
  and just those are compared window by window.

Copies within a batch of documents are settled in its task, so each batch
sends a frequent passage on once and no task receives all copies of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.locally_consistent import context, sequence_names, symbol_starts
from hirescope.llm.words import hash_words, mixed, split_words, windows
from hirescope.workspace import materialize

_BATCH = 2000
_NONE = np.uint64(2**64 - 1)
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("n", pa.int32())]))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smaller batches in corpus order, without repeated rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH):
            rows = batch.slice(start, _BATCH)
            place, version = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            order = np.lexsort((version, place))
            place, version = place[order], version[order]
            new = np.append(True, (place[1:] != place[:-1]) | (version[1:] != version[:-1]))
            yield rows.take(pa.array(order[new]))


def _text_of(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def stretches(hashes: np.ndarray, bounds: np.ndarray, size: int, levels: int) -> tuple[np.ndarray, ...]:
    """(lead, content, first, n) of each stretch of ``n`` windows with one lead.

    A window's lead is, of the cuts it decides, the one with the least name of
    the words that decide it, the leftmost of equals. Windows without such a
    cut, as in long runs of one word, stand for themselves.
    """
    near, total = context(levels), max(len(hashes) - size + 1, 0)
    own = windows(hashes, size)
    cuts = symbol_starts(hashes, bounds[:-1][bounds[:-1] < len(hashes)], levels)
    cuts = cuts[(cuts >= near) & (cuts + near <= len(hashes))]
    names = np.full(len(hashes) + 1, _NONE)
    names[cuts] = windows(hashes, 2 * near)[cuts - near]
    least, where = names[near:near + total].copy(), np.zeros(total, np.int64)
    for k in range(1, size - 2 * near + 1):
        later = names[near + k:near + k + total]
        smaller = later < least
        least[smaller], where[smaller] = later[smaller], k
    alone = least == _NONE
    lead, where = np.where(alone, own, least), where + np.arange(total)

    inside = np.zeros(len(hashes) + 1, np.int64)  # windows that don't cross the end of a text
    np.add.at(inside, bounds[:-1], 1)
    np.add.at(inside, np.maximum(bounds[1:] - size + 1, bounds[:-1]), -1)
    valid = np.flatnonzero(np.cumsum(inside)[:total])
    if not len(valid):
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    lead, where, alone, text = lead[valid], where[valid], alone[valid], _text_of(bounds, valid)
    begins = np.flatnonzero(np.append(True, (where[1:] != where[:-1]) | alone[1:] | (text[1:] != text[:-1])))
    return lead[begins], sequence_names(own[valid], begins), valid[begins], np.diff(np.append(begins, len(valid)))


def _later(*names: np.ndarray) -> np.ndarray:
    """Which rows equal an earlier one."""
    order = np.lexsort(names)
    equal = np.logical_and.reduce([x[order][1:] == x[order][:-1] for x in names]) if len(order) else np.empty(0, bool)
    later = np.zeros(len(order), bool)
    later[order[1:][equal]] = True
    return later


def _joined(first: np.ndarray, n: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of windows with those that continue one another made one."""
    begins = np.flatnonzero(np.append(np.ones(min(len(first), 1), bool), (first[1:] != first[:-1] + n[:-1]) | (text[1:] != text[:-1])))
    return first[begins], np.add.reduceat(n, begins) if len(begins) else n, text[begins]


def _rows(docs: pa.RecordBatch, bounds: np.ndarray, first: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray, gone: np.ndarray, open_: np.ndarray) -> pa.RecordBatch:
    """Spans to send on: those that are settled, joined and under names of their own, and the rest."""
    text = _text_of(bounds, first)
    done = _joined(first[gone], n[gone], text[gone])
    first, n, text = (np.concatenate([x, y[~gone]]) for x, y in zip(done, (first, n, text)))
    spread = mixed(first.astype(np.uint64) ^ docs.column(1).to_numpy().view(np.uint64)[text])
    settled = np.arange(len(first)) < len(done[0])
    a, b, open_ = (np.concatenate([spread[settled].astype(x.dtype), x[~gone]]) for x in (a, b, open_))
    return pa.RecordBatch.from_arrays([
        pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), docs.column(0).take(pa.array(text)), docs.column(1).take(pa.array(text)),
        pa.array((first - bounds[text]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(settled), pa.array(open_ & ~settled),
    ], names=["a", "b", "place", "version", "first", "n", "gone", "open"])


_ROW = "a long, b long, place long, version long, first int, n int, gone boolean, open boolean"


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("place", "version").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def _compare_stretches(docs: DataFrame, size: int, levels: int) -> DataFrame:
    """Spans of windows that certainly occur earlier (gone) or may do so."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batches(batches):
            words, bounds = split_words(rows.column(2))
            lead, content, first, n = stretches(hash_words(words), bounds, size, levels)
            gone = _later(content, lead)
            kept = np.flatnonzero(~gone)
            order = kept[np.argsort(lead[kept], kind="stable")]
            same = lead[order][1:] == lead[order][:-1]
            several, extra = np.zeros(len(lead), bool), order[1:][same]
            several[order[:-1][same]] = several[extra] = True
            lead = lead.copy()
            lead[extra] = mixed(content[extra] ^ first[extra].astype(np.uint64))  # known to differ from the first, which stands for them
            yield _rows(rows, bounds, first, n, lead, content, gone, several)

    alike, at = Window.partitionBy("a"), F.struct("place", "version", "first")
    found = docs.mapInArrow(run, _ROW).select(
        "*", F.count("*").over(alike).alias("rows"), F.min(at).over(alike).alias("least"),
        (F.max("open").over(alike) | (F.min("b").over(alike) != F.max("b").over(alike))).alias("several"))
    repeats = F.col("gone") | (~F.col("several") & (at > F.col("least")))
    return found.where(repeats | F.col("several")).select("place", "version", "first", "n", repeats.alias("gone"))


def _compare_windows(docs: DataFrame, size: int) -> DataFrame:
    """Of the windows in each document's spans, those that occur earlier in any span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batches(batches):
            words, bounds = split_words(rows.column(2))
            hashes, spans = hash_words(words), rows.column(3)
            span = spans.flatten()
            starts = span.field(0).to_numpy() + np.repeat(bounds[:-1], pc.list_value_length(spans).to_numpy())
            n = span.field(1).to_numpy()
            first = np.sort(np.repeat(starts - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum()))
            a, b = windows(hashes, size)[first], windows(mixed(hashes ^ _NONE), size)[first]
            gone = _later(b, a)
            yield _rows(rows, bounds, first, np.ones(len(first), np.int64), a, b, gone, np.zeros(len(first), bool))

    at = F.struct("place", "version", "first")
    found = docs.mapInArrow(run, _ROW).withColumn("least", F.min(at).over(Window.partitionBy("a", "b")))
    return found.where(F.col("gone") | (at > F.col("least"))).select("place", "version", "first", "n")


def remove_repeated_passages(docs: DataFrame, size: int = 20, levels: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that is part of ``size`` consecutive words which also
    start earlier: in a document of smaller id, or before in the same one.

    Words are runs of anything but blanks, tabs and line ends; all are judged
    on the input, not on what is left. Returns per input row (doc_id, n_words,
    n_removed, text), the kept words joined by one blank. Null texts have no
    words. Rows equal in id and text count as one document, of which each row
    gets the result; different texts under one id follow each other in a fixed
    order; rows without an id come first. ``levels`` decides how many words
    name a cut: 2 leaves the fewest rows to compare, 3 suits corpora in which
    most runs of six words occur again.
    """
    if size < 4 * context(levels):
        raise ValueError("windows are too short for so many levels")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), F.xxhash64("text").alias("version"), "text", "doc_id")
    found = materialize(_compare_stretches(docs.select("place", "version", "text"), size, levels))
    # Both joins take the same columns of the documents, so that Spark shuffles the texts once.
    unclear = docs.join(_spans(found.where("NOT gone")), ["place", "version"]).select("place", "version", "text", "spans", "doc_id")
    repeated = _spans(found.where("gone").drop("gone").unionByName(_compare_windows(unclear, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                words, bounds = split_words(rows.column(1))
                spans = pc.fill_null(rows.column(2), pa.scalar([], _SPANS))
                span, covered = spans.flatten(), np.zeros(len(words) + 1, np.int64)
                starts = span.field(0).to_numpy() + np.repeat(bounds[:-1], pc.list_value_length(spans).to_numpy())
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + span.field(1).to_numpy() + size - 1, -1)
                kept = np.cumsum(covered)[:-1] == 0
                left = np.append(0, np.cumsum(kept))[bounds]
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
                total = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(total), pa.array(total - np.diff(left)), texts], names=["doc_id", "n_words", "n_removed", "text"])

    marked = docs.join(repeated, ["place", "version"], "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
