"""Exact copies against a dictionary of whole texts; filters against counters."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

from hirescope.llm import exact_dedup


def test_merged_filters_hold_every_count():
    rng = np.random.default_rng(2)
    for bits in (0, 4):
        drawn = [rng.integers(0, 900, size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for size in (1, 700, 3000)]
        if bits:
            drawn = [(d & np.uint64(2**60 - 1)) | np.uint64(11 << 60) for d in drawn]
        stored = [exact_dedup.build_filter(*np.unique(d, return_counts=True), bits) for d in drawn]
        read = [exact_dedup.read_filter(s, 11 if bits else 0, bits) for s in stored]
        fingerprints, counts = exact_dedup.merge_filters(read)
        assert dict(zip(fingerprints.tolist(), counts.tolist())) == Counter(np.concatenate(drawn).tolist())
        assert (np.diff(fingerprints.astype(object)) > 0).all()


def test_groups_equal_a_dictionary_of_texts(spark):
    texts = ["a b", "ab", "a\tb\n", None, "", " \r\n\x0b\x0c", "a b", "A b", "é", "é", "x" * 100_000, "x" * 100_000 + " ", "alone"]
    rows = [(k, t, "z") for k, t in enumerate(texts)] + [(100 + k, "hot text", "z") for k in range(300)] + [(None, "ab", "z"), (1, "ab", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    groups = defaultdict(list)
    squeeze = lambda t: (t or "").encode().translate(None, b" \t\n\x0b\x0c\r")
    for doc, text, _ in rows:
        groups[squeeze(text)].append((-len(text or ""), doc is None, doc))
    expected = []
    for doc, text, _ in rows:
        group = groups[squeeze(text)]
        size, _, keep = min(group, key=lambda g: (g[0], g[1], g[2] or 0))
        expected.append((doc, keep, len(group), doc == keep and -len(text or "") == size, hashlib.sha256(squeeze(text)).hexdigest()))
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()), key=str) == sorted(expected, key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
