"""Exact deduplication of texts by counting quotient filters.

Every text gets a 64-bit fingerprint. Each task builds counting quotient
filters of its own fingerprints, one per shard (the leading fingerprint bits).
A quotient filter keeps a fingerprint's next bits as its place (the quotient)
and only the rest (the remainder), sorted within the place, with a count. The
sorted order is the order of the fingerprints, so the filters of a shard merge
without loss into one, whatever their sizes. Only fingerprints counted more
than once can belong to copies; their texts are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import materialize

#: White space that does not tell texts apart.
IGNORED = b" \t\n\x0b\x0c\r"
#: Fingerprints that one shard should hold.
SHARD_SIZE = 1 << 18


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, shard_bits: int) -> dict:
    """A counting quotient filter of distinct sorted fingerprints of one shard.

    ``occupied`` has a bit for each quotient, ``run_ends`` a bit for each
    remainder that is the last of its quotient, ``repeated`` a bit for each
    remainder with a count above one; ``counts`` holds those counts.
    """
    quotient_bits = max(3, math.ceil(math.log2(len(fingerprints) + 1)))
    rest = 64 - shard_bits - quotient_bits
    quotients = (fingerprints >> np.uint64(rest)) & np.uint64((1 << quotient_bits) - 1)
    width = -(-rest // 8)
    remainders = (fingerprints & np.uint64((1 << rest) - 1)).astype(">u8").view("u1").reshape(-1, 8)[:, 8 - width:]
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients.astype(np.int64)] = True
    return {
        "quotient_bits": quotient_bits, "n": len(fingerprints), "occupied": np.packbits(occupied).tobytes(),
        "run_ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
        "remainders": remainders.tobytes(), "repeated": np.packbits(counts > 1).tobytes(),
        "counts": counts[counts > 1].astype("<u8").tobytes(),
    }


def read_filter(stored, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that a filter holds."""
    n, quotient_bits = int(stored["n"]), int(stored["quotient_bits"])
    bits = lambda name, size: np.unpackbits(np.frombuffer(stored[name], "u1"), count=size).astype(bool)
    rest = 64 - shard_bits - quotient_bits
    width = -(-rest // 8)
    whole = np.zeros((n, 8), "u1")
    whole[:, 8 - width:] = np.frombuffer(stored["remainders"], "u1").reshape(n, width)
    run = np.concatenate([[0], np.cumsum(bits("run_ends", n))[:-1]])
    quotients = np.flatnonzero(bits("occupied", 1 << quotient_bits)).astype(np.uint64)[run]
    top = np.uint64((shard << (64 - shard_bits)) & (2**64 - 1))
    counts = np.ones(n, np.int64)
    counts[bits("repeated", n)] = np.frombuffer(stored["counts"], "<u8")
    return top | (quotients << np.uint64(rest)) | whole.reshape(-1).view(">u8").astype(np.uint64), counts


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of filters of one shard; each comes in sorted order."""
    fingerprints = np.concatenate([f for f, _ in filters])
    order = np.argsort(fingerprints, kind="stable")  # merges the sorted runs
    fingerprints, counts = fingerprints[order], np.concatenate([c for _, c in filters])[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def _texts(batch: pa.RecordBatch) -> tuple[list[bytes], pa.Array]:
    """Texts as compared, and the code points of the original ones."""
    text = pc.fill_null(batch.column(1), "")
    return [t.as_py().translate(None, IGNORED) for t in text.cast(pa.binary())], pc.utf8_length(text).cast(pa.int64())


def digest_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, chars, digest): SHA-256 of every text as it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, chars = _texts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), chars, pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], names=["doc_id", "chars", "digest"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, chars long, digest binary")


def repeated_fingerprints(digests: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Fingerprints (the first eight bytes of a digest) that occur more than once."""
    shard_bits = max(4, math.ceil(math.log2(digests.count() / shard_size + 1)))
    stored = "shard long, quotient_bits int, n long, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [np.frombuffer(b"".join(d[:8] for d in batch["digest"]), ">u8").astype(np.uint64) for batch in batches]
        if not sum(map(len, own)):
            return
        fingerprints, counts = np.unique(np.concatenate(own), return_counts=True)
        shards = (fingerprints >> np.uint64(64 - shard_bits)).astype(np.int64)
        cuts = np.append(np.flatnonzero(np.append(True, shards[1:] != shards[:-1])), len(shards))
        yield pd.DataFrame([{"shard": shards[a], **build_filter(fingerprints[a:b], counts[a:b], shard_bits)} for a, b in zip(cuts, cuts[1:])])

    def merge(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        fingerprints, counts = merge_filters([read_filter(f, int(key[0]), shard_bits) for f in filters.to_dict("records")])
        return pd.DataFrame({"fingerprint": fingerprints[counts > 1].view(np.int64)})

    return digests.select("digest").mapInPandas(build, stored).groupBy("shard").applyInPandas(merge, "fingerprint long")


def copied_texts(docs: DataFrame, fingerprints: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts among those with a given fingerprint.

    Texts meet as whole bytes. A batch's copies are merged where they are read,
    so a text that a large share of the rows hold is sent once per batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[bytes, list] = {}
            texts, chars = _texts(batch)
            for text, size, doc in zip(texts, chars.to_pylist(), batch.column(0).to_pylist()):
                rank = (size, -math.inf if doc is None else -doc)
                known = best.setdefault(text, [0, rank, size, doc])
                known[0] += 1
                if rank > known[1]:
                    known[1:] = [rank, size, doc]
            digests = [hashlib.sha256(t).digest() for t in best]
            columns = [
                pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()), pa.array(digests, pa.binary()),
                pa.array(best, pa.binary()), *(pa.array([b[k] for b in best.values()], pa.int64()) for k in (0, 2, 3))]
            yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "digest", "compared", "n", "chars", "doc_id"])

    read = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "fingerprint long, digest binary, compared binary, n long, chars long, doc_id long")
    # ~doc_id orders ids downwards; a missing id comes last.
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("order"))).alias("best")
    groups = read.join(fingerprints, "fingerprint", "left_semi").groupBy("compared", "digest").agg(F.sum("n").alias("group_size"), best)
    return groups.where("group_size > 1").select(
        "digest", "group_size", F.bitwise_not("best.order").alias("keep_id"), F.col("best.chars").alias("keep_chars"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Texts are equal if they match after deleting blanks, tabs and line ends; a
    null text counts as empty. Of equal texts the one with the most code points
    stays, then the one with the smallest id; rows that repeat its id and
    length stay with it, and a row without an id stays only if no other has one.
    Returns per input row (doc_id, keep_id, group_size, kept, text_sha256).
    """
    digests = materialize(digest_texts(docs, id_col, text_col))
    groups = copied_texts(docs, repeated_fingerprints(digests), id_col, text_col)
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
