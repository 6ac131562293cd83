"""Components against union-find, and long chains in few rounds."""

from __future__ import annotations

import random

from hirescope.operators import graph


def _union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_random_links_and_a_long_chain(spark, monkeypatch):
    rng = random.Random(6)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(0, 1), (1, 0), (500, 501)] + [(700, k) for k in range(701, 900)]
    order = list(range(1000, 2000))
    rng.shuffle(order)
    links += list(zip(order, order[1:]))
    rounds = []
    whole = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: rounds.append(1) or whole(df))
    found = graph.linked_components(spark.createDataFrame(links + [(None, 3)], "a long, b long"))
    linked = _union_find([(a, b) for a, b in links if a != b])
    assert {r.node: r.component for r in found.collect()} == linked
    assert len(rounds) < 20
    assert graph.linked_components(spark.createDataFrame([], "a long, b long")).count() == 0
