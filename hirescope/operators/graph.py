"""Connected components of links between rows.

Links are rewired in rounds towards the smallest id that each end can see: a
large step hands a node's larger neighbours to its smallest neighbour, a small
step does the same for the smaller ones. Both keep the components and halve
long chains, so the rounds grow with the logarithm of the longest chain. Each
step aggregates on the map side before it shuffles, so a node that a large
share of the links meet in is no bottleneck, and each round is checkpointed in
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import materialize


def _rewire(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hand the far ends of each node's links to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    handed = links.join(least, "a").where("b > a" if larger_only else "b != least")
    moved = handed.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved if larger_only else moved.unionByName(least.select("a", F.col("least").alias("b")))


def linked_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; a component is
    named by its smallest node. Links have no direction and may repeat; a
    missing end links nothing."""
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    links = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _rewire(both, larger_only=True).where("a != b").distinct()
        links = materialize(_rewire(large, larger_only=False).where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now


def connected_components(edges: DataFrame, nodes: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """Component label (the smallest id in the component) of every node.

    ``edges`` holds (id, key) pairs: two ids belong together when they share a
    key, transitively. ``nodes`` holds every id, also those without a key.
    Returns (id, component).
    """
    pairs = edges.select(F.col(id_col).alias("id"), F.col(key_col).alias("key"))
    first = pairs.groupBy("key").agg(F.min("id").alias("first"))
    found = linked_components(pairs.join(first, "key"), "id", "first")
    every = nodes.select(F.col(id_col).alias("id")).distinct()
    labelled = every.join(found, every["id"] == found["node"], "left")
    return labelled.select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("component"))
