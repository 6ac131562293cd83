"""Similarity groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hirescope.llm import shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _brute(rows, size, threshold):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set())
    group = list(range(len(rows)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    ids = {}
    for k, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[root(k)] = min(doc, ids.get(root(k), doc))
    return sorted(((doc, len(sets[k]), ids.get(root(k))) for k, (doc, _) in enumerate(rows)), key=str)


@pytest.mark.parametrize("size, threshold", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, threshold):
    rng = random.Random(size)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 6, 12, 40, 90, 200]))
        for _ in range(rng.choice([1, 2, 5, 60])):
            copy = list(words)
            for _ in range(rng.randrange(4) * len(copy) // 60 + rng.randrange(2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) + 5, rng.choice([" ", "\n", " \t"]).join(copy)))
    notice = " ".join(rng.choices(vocabulary, k=80))  # a passage that many documents share
    rows += [(len(rows) + 5, notice + " " + " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 14, 18, 60])))) for _ in range(120)]
    rows += [(None, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (4, "É é"), (None, "one two"), (rows[0][0], rows[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(3)
    got = shingle_join.similar_groups(docs, size, threshold)
    assert sorted(map(tuple, got.collect()), key=str) == _brute(rows, size, threshold)


def test_classes_are_counted_alike_over_any_number_of_tasks(spark):
    common = "one notice that every document carries"  # three runs of four words
    rows = [(f"{common} a{k} b{k} c{k} d{k} e{k}",) for k in range(600)]
    docs = spark.createDataFrame(rows, "text string")
    few, many = (shingle_join.class_counts(docs.repartition(n), 4) for n in (1, 40))
    assert (few == many).all() and few.sum() == 600 * 8
    frequent = shingle_join.frequent_classes(docs.repartition(40), 4, 40)
    assert frequent.sum() == 3 and (few[frequent] >= 600).all()


def test_counts_are_handed_on_in_little_memory():
    seen = np.random.default_rng(5).poisson(1.2, 1 << shingle_join.CLASS_BITS).astype(np.int32)
    seen[:5000], seen[7000] = 0, 70_000
    blocks = shingle_join.pack_counts(seen)
    assert blocks.nbytes < seen.nbytes / 5
    found = np.zeros_like(seen).reshape(-1, 1024)
    for block, packed in zip(*(c.to_pylist() for c in blocks.columns)):
        found[block] = shingle_join.unpack_counts(packed)
    assert (found.ravel() == seen).all()


def test_empty_table(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_part_unrelated_sets_of_any_size_only(spark):
    from pyspark.sql import functions as F
    rng = np.random.default_rng(3)
    rows = []
    for n in (20, 127, 250, 3200, 20000):
        base = rng.integers(0, 2**63, n, np.uint64)
        near = np.concatenate([base[n // 11:], rng.integers(0, 2**63, n // 9, np.uint64)])  # just above 80 percent, at times of twice the bits
        for other, similar in ((near, True), (rng.integers(0, 2**63, n, np.uint64), False)):
            shared = len(set(base.tolist()) & set(other.tolist()))
            assert (100 * shared >= 80 * (len(base) + len(other) - shared)) == similar
            rows.append((len(base), shingle_join.parity_sketch(base).tolist(), len(other), shingle_join.parity_sketch(other).tolist(), similar))
    found = spark.createDataFrame(rows, "n long, a array<long>, m long, b array<long>, similar boolean")
    judged = found.select("similar", shingle_join._can_be_similar(F.col("n"), F.col("a"), F.col("m"), F.col("b"), 80)).collect()
    assert all(possible == similar for similar, possible in judged)


def test_too_low_a_threshold_is_refused(spark):
    with pytest.raises(ValueError):
        shingle_join.similar_groups(spark.createDataFrame([], "doc_id long, text string"), threshold=60)
