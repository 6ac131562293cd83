"""Centroid clustering of vectors with integer components, exact at any size.

Vectors are put in the order of a Hilbert curve and stored in blocks with the
least and greatest value of each component. A block's box bounds the distance
of all its vectors to a centroid from both sides, so most centroids are ruled
out for the whole block; only those left are compared with each vector. Blocks
that a single centroid is left for are assigned by their stored sums. Each
round brings one row of sums per centroid and task together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import materialize

BLOCK = 256
#: Components stay below this, so that distances fit 64 bits.
LARGEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve, as bytes, of rows of ``bits``-bit coordinates."""
    axes = cells.T.astype(np.int64)
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):  # turn the finer grid of each cell to the way the curve passes it
        finer = (1 << bit) - 1
        for i in range(len(axes)):
            high = (axes[i] >> bit) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axes[i]) & finer)
            axes[0] ^= np.where(high, finer, swapped)
            axes[i] ^= swapped
    axes = np.bitwise_xor.accumulate(axes)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    planes = np.concatenate([(axes >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.astype(np.uint8).T, axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors that lie together: ids, components, their box and sums."""
    spread = vectors.agg(
        F.array(*[F.avg(F.col("vector")[i]) for i in range(size)]), F.array(*[F.stddev_pop(F.col("vector")[i]) for i in range(size)])).first()
    mean, width = (np.array(x, np.float64) for x in spread)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip(np.floor((_matrix(batch.column(1), size) - mean) / np.maximum(width, 1e-9)) + 2, 0, 3).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in hilbert_keys(cells, 2)], pa.binary())], names=["id", "vector", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                own = _matrix(rows.column(1), size)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows.column(0)], pa.list_(pa.int64())), pa.array([own.astype(np.int32).tobytes()], pa.binary()),
                    *(pa.array([x], pa.list_(pa.int64())) for x in (own.min(0), own.max(0), own.sum(0))),
                ], names=["ids", "vectors", "low", "high", "total"])

    placed = vectors.mapInArrow(place, "id long, vector array<long>, key binary")
    tie = F.xxhash64("id")  # equal vectors spread over partitions
    laid = placed.repartitionByRange("key", tie).sortWithinPartitions("key", tie).select("id", "vector")
    return materialize(laid.mapInArrow(pack, "ids array<long>, vectors binary, low array<long>, high array<long>, total array<long>"))


def _candidates(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block, its vectors and the centroids that its box leaves for them."""
    for batch in batches:
        for row in batch.to_pylist():
            low, high = np.array(row["low"]), np.array(row["high"])
            nearest = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
            farthest = (np.maximum(np.abs(centroids - low), np.abs(high - centroids)) ** 2).sum(1)
            own = np.frombuffer(row["vectors"], np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
            yield row, own, np.flatnonzero(nearest <= farthest.min())


def _nearest(own: np.ndarray, left: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.stack([((own - centroids[c]) ** 2).sum(1) for c in left], 1)
    best = distances.argmin(1)  # the smallest number of equals
    return left[best], distances[np.arange(len(own)), best]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's componentwise mean, rounded down, of the vectors nearest to it."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for row, own, left in _candidates(batches, centroids):
            if len(left) == 1:
                count[left[0]] += len(own)
                total[left[0]] += np.array(row["total"])
                continue
            cluster, _ = _nearest(own, left, centroids)
            count += np.bincount(cluster, minlength=k)
            for c in left:
                total[c] += own[cluster == c].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    whole = lambda c: F.sum(c.cast("decimal(38,0)"))
    sums = blocks.mapInArrow(run, "cluster int, n long, total array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[whole(F.col("total")[i]) for i in range(size)]).alias("total"))
    moved = centroids.copy()
    for cluster, n, total in sums.where("n > 0").collect():  # one row for each centroid
        moved[cluster] = [int(x) // n for x in total]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of the centroids that so many rounds of
    averaging lead to.

    Vectors with another number of components or a null or non-finite one are
    left out. Components count as floor(scale * x), below 2^27 in size; others
    are an error. The first centroids are the vectors with the smallest
    SHA-256 of ``<seed>:<id>``; a missing id counts as empty, and the lesser
    vector comes first of equal ids. Fewer vectors than clusters give as many
    centroids as vectors. Distances are squared; of equally near centroids the
    first counts. Returns (id, cluster, distance) per vector and the centroids.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # Spark orders NaN above all numbers
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where((F.size("vector") == size) & F.forall("vector", finite))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(scale * batch.column(1).flatten().to_numpy())
            if len(values) and np.abs(values).max() >= LARGEST:
                raise ValueError("components are too large for exact distances; choose a smaller scale")
            offsets = pa.array(np.arange(batch.num_rows + 1) * size, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int64)))], names=["id", "vector"])

    kept = kept.mapInArrow(whole, "id long, vector array<long>")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    if not first:
        return vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long"), centroids
    blocks = _blocks(kept, size)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, own, left in _candidates(batches, centroids):
            cluster, distance = _nearest(own, left, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    return blocks.mapInArrow(run, "id long, cluster int, distance long"), centroids
