"""Exact similarity join of documents by the Jaccard similarity of word shingles.

Documents are compared only if they share a key of their prefixes. A
document's shingles are put in one global order, rare ones before frequent
ones. For a threshold t and n shingles, two similar documents share one of the
first (1 - t) n + 1. A rare shingle among these is a key by itself. Where rare
ones don't fill that prefix, a frequent one would bring unrelated documents
together, so the prefix is extended to 2 (1 - t) n + 2 shingles and the keys are
pairs of neighbours in it: a shingle that only one document has breaks two
pairs of its own and one of the other document's at most, so some pair is left
in both. No similar documents are missed, and the keys grow with the text,
however common its parts.

Documents that meet under a pair of frequent shingles and share no rare one
differ by all their rare ones. Their excess, the rare shingles above what the
threshold allows a document of that size, says whether two can still be similar.

Similarity groups need no list of all pairs. Documents that share a key are
first compared with one of them; what is linked by then is one group, and only
pairs between different groups that share a key are still compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.words import mixed, shingle_sets
from hirescope.operators.graph import linked_components
from hirescope.workspace import materialize, run_folder

#: Shingles are counted by the leading bits of their hash.
CLASS_BITS = 21
#: Classes whose counts are handed on together.
_BLOCK = 1024
_BATCH = 500
#: Slots of text hashes in which wanted texts are marked before a join.
_SLOTS = 1 << 20
#: The fewest bits of a set's sketch; it has at least one for each shingle.
LEAST_BITS = 128


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for start in range(0, len(column), _BATCH):
        yield from shingle_sets(column.slice(start, _BATCH), size)


def pack_counts(seen: np.ndarray) -> pa.RecordBatch:
    """The blocks of a table of counts that have any, compressed: most counts are
    small, and whole batches of blocks from all tasks are held in memory."""
    blocks = seen.reshape(-1, _BLOCK)
    found = np.flatnonzero(blocks.any(axis=1))
    # Equal bytes of all counts stand together: the upper ones are mostly zero.
    packed = [zlib.compress(blocks[k].view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for k in found]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], names=["block", "counts"])


def unpack_counts(packed: bytes) -> np.ndarray:
    """The counts of one block."""
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def class_counts(docs: DataFrame, size: int, text_col: str = "text") -> np.ndarray:
    """In how many documents each shingle class occurs.

    A task counts its documents in one table and hands it on in blocks, so what
    it sends has the same bound however many documents or tasks there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CLASS_BITS, np.int32)
        for batch in batches:
            for shingles in _sets(batch.column(0), size):
                seen[shingles >> np.uint64(64 - CLASS_BITS)] += 1
        yield pack_counts(seen)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[block] = total.get(block, 0) + unpack_counts(packed.as_buffer()).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([n.tobytes() for n in total.values()], pa.binary())], names=["block", "counts"])

    blocks = docs.select(text_col).mapInArrow(count, "block long, counts binary").repartition("block")
    summed = blocks.mapInArrow(add, "block long, counts binary").toArrow()  # one row per block
    total = np.zeros((1 << CLASS_BITS >> _BLOCK.bit_length() - 1, _BLOCK), np.int64)
    for block, counts in zip(summed.column(0).to_pylist(), summed.column(1)):
        total[block] = np.frombuffer(counts.as_buffer(), np.int64)
    return total.ravel()


def frequent_classes(docs: DataFrame, size: int, crowd: int, text_col: str = "text") -> np.ndarray:
    """Which shingle classes stand out by about ``crowd`` / 2 documents or more.

    A class holds many shingles, so its count is judged against the mean of all
    classes and its spread. The answer only decides how documents are indexed,
    never the result.
    """
    counts = class_counts(docs, size, text_col)
    mean = counts.mean()
    return counts >= crowd / 2 + mean + 4 * mean ** 0.5


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray, threshold: int) -> tuple[int, np.ndarray]:
    """How many of these sorted shingles are rare, and the keys under which the
    document is indexed: those of rare shingles first."""
    n = len(shingles)
    common = frequent[shingles >> np.uint64(64 - CLASS_BITS)]
    prefix = n * (100 - threshold) // 100 + 1
    extended = 2 * n * (100 - threshold) // 100 + 2
    rare, often = shingles[~common], shingles[common]
    if len(rare) >= prefix:
        return len(rare), rare[:prefix]
    often = often[:extended - len(rare)]
    return len(rare), np.concatenate([rare, mixed(often[:-1] * np.uint64(0x9E3779B97F4A7C15) + often[1:])])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each hash slot that an odd number of the shingles falls into.

    Each shingle that only one of two sets has flips one bit, so two sets
    differ by at least as many shingles as their sketches have unequal bits.
    There are as many slots as shingles or up to twice as many, a power of two.
    """
    bits = max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length())
    slots = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((slots & 1).astype(bool), bitorder="little").view(np.int64)


def _unequal_bits(a: Column, b: Column) -> Column:
    """By how many bits two sketches differ, the longer one folded to the length
    of the other. Sets that can be similar are at most one fold apart."""
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda x, other: F.when(F.size(x) > F.size(other), F.zip_with(F.slice(x, 1, F.size(other)), F.slice(x, F.size(other) + 1, F.size(other)), xor)).otherwise(x)
    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), xor), F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x))


def _can_be_similar(n_a: Column, sketch_a: Column, n_b: Column, sketch_b: Column, threshold: int) -> Column:
    """Whether sizes and sketches leave room for the threshold; never false for similar sets."""
    room = (100 + threshold) * (n_a + n_b - _unequal_bits(sketch_a, sketch_b)) >= 2 * threshold * (n_a + n_b)
    return F.when(_sizes_fit(n_a, n_b, threshold), room).otherwise(False)


def _sizes_fit(n_a: Column, n_b: Column, threshold: int) -> Column:
    return 100 * F.least(n_a, n_b) >= threshold * F.greatest(n_a, n_b)


def _describe(docs: DataFrame, size: int, threshold: int, frequent: np.ndarray) -> DataFrame:
    """Per document its set's size, 128-bit signature and sketch, and its keys."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent))  # a bit for each class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                sets = shingle_sets(rows.column(1), size)
                signed = [np.array([mixed(s ^ np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2)]).tobytes() if len(s) else None for s in sets]
                rare, keys = zip(*(prefix_keys(s, often, threshold) for s in sets))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(2), pa.array(map(len, sets), pa.int64()), pa.array(rare, pa.int64()), pa.array(signed, pa.binary()),
                    pa.array(map(parity_sketch, sets), pa.list_(pa.int64())),
                    pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())),
                ], names=["doc_id", "version", "n_shingles", "n_rare", "signature", "sketch", "keys"])

    return docs.mapInArrow(run, "doc_id long, version long, n_shingles long, n_rare long, signature binary, sketch array<long>, keys array<long>")


def _shingles_of(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the wanted (node, doc_id, version) texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(rows.column(1), size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), sets], names=["node", "shingles"])

    slot = F.pmod("version", F.lit(_SLOTS))
    taken = np.zeros(_SLOTS, bool)
    taken[[r[0] for r in wanted.select(slot).distinct().collect()]] = True  # at most one row per slot
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(taken))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows in a taken slot, so that few other texts are shuffled."""
        held = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(held[batch.column(2).to_numpy() % _SLOTS]))

    docs = docs.mapInArrow(pick, "doc_id long, text string, version long")
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["version"] == wanted["version"])
    texts = docs.join(wanted, same).select("node", "text").dropDuplicates(["node"])  # repeated rows once
    return texts.mapInArrow(run, "node long, shingles array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, threshold: int) -> DataFrame:
    """The distinct (a, b) pairs that reach the threshold, by their whole sets."""
    of = lambda end: nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    possible = pairs.join(of("a"), "a").join(of("b"), "b").where(
        _can_be_similar(F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b"), threshold))
    pairs = materialize(possible.select("a", "b"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(_shingles_of(docs, size, nodes.join(ends, "node").select("node", "first.doc_id", "first.version")))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("both", both)
    return compared.where(100 * F.col("both") >= threshold * (F.size("of_a") + F.size("of_b") - F.col("both"))).select("a", "b")


def _between_groups(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose ends the links don't bring together."""
    found = materialize(linked_components(links))
    of = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    grouped = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return grouped.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _grouped(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Keys that still hold several groups, with the group of each document."""
    found = linked_components(links)
    grouped = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_keys = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("key")
    return materialize(grouped.join(mixed_keys, "key"))


def similar_groups(
    docs: DataFrame, size: int = 5, threshold: int = 80, crowd: int = 40, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``threshold`` percent and name the group that each belongs to.

    A set is the distinct runs of ``size`` lower-cased words (A-Z) of the whole
    text; a shorter text is one run. Texts without words and null texts are
    linked with nothing. Returns per input row (doc_id, n_shingles,
    component_id), the smallest id that links lead to. Rows of the same id may
    repeat; a group without any id has a null component.
    """
    if not 67 <= threshold <= 100:
        raise ValueError("threshold must be from 67 to 100 percent; below, similar sets may share no key")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    folder = run_folder(spark, "shingle-join")
    _describe(docs, size, threshold, frequent_classes(docs, size, crowd)).write.parquet(folder)
    described = spark.read.parquet(folder)

    # Equal sets are one node.
    nodes = described.where("signature IS NOT NULL").groupBy("signature").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first"), F.first("n_shingles").alias("n"), F.first("n_rare").alias("n_rare"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    excess = (100 + threshold) * F.col("n_rare") - (100 - threshold) * F.col("n")
    index = nodes.select(F.posexplode("keys").alias("at", "key"), "node", "n", "n_rare", excess.alias("excess"))
    index = index.select("key", "node", "n", F.when(F.col("at") < F.col("n_rare"), -(1 << 50)).otherwise(F.col("excess")).alias("excess"))  # rare keys have room for all
    crowded = index.groupBy("key").agg(F.count("*").alias("rows"), F.min_by("node", F.struct("excess", "node")).alias("centre"), F.min("excess").alias("room"))
    crowded = crowded.where("rows > 1").drop("rows")
    shared = materialize(index.join(crowded, "key").where("excess + room <= 0").drop("room"))
    # A node first meets the centre that it shares most keys with, then the others that are not in its group by then.
    met = shared.where("node != centre").groupBy("node", "centre").agg(F.count("*").alias("keys"))
    met = materialize(met.withColumnsRenamed({"node": "a", "centre": "b"}))
    links = materialize(_similar(met.groupBy("a").agg(F.max_by("b", F.struct("keys", "b")).alias("b")), docs, nodes, size, threshold))
    links = materialize(links.unionByName(_similar(_between_groups(met.select("a", "b"), links), docs, nodes, size, threshold)))
    apart = _grouped(shared, links)

    # Between groups: the largest group of a key meets only the rest of the key.
    largest = apart.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    others = apart.join(largest, "key").where("component != largest").select(
        "key", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("excess").alias("excess_a"), F.col("component").alias("of_a"), "largest")
    every = apart.select("key", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("excess").alias("excess_b"), F.col("component").alias("of_b"))
    met = others.join(every, "key").where(_sizes_fit(F.col("n_a"), F.col("n_b"), threshold) & (F.col("excess_a") + F.col("excess_b") <= 0) & (F.col("of_a") != F.col("of_b")) & ((F.col("of_b") == F.col("largest")) | (F.col("a") < F.col("b"))))
    rest = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(links.unionByName(_similar(rest, docs, nodes, size, threshold)))

    grouped = nodes.join(linked_components(links), "node", "left").select("signature", "first.doc_id", F.coalesce("component", "node").alias("component"))
    named = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.join(named, "component").select("signature", "component_id")
    return described.select("doc_id", "n_shingles", "signature").join(by_set, "signature", "left").select(
        "doc_id", "n_shingles", F.when(F.col("signature").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
