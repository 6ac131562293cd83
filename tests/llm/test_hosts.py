"""Host rules and url verdicts on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm import host_graph, host_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text or "")
    triples = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_plain_reading(spark):
    texts = [None, "", " \n ", "a b c a b c", "a b c\na b c\n\n\n", "é x ü\x1cy $$ <b>", "x" * 90_000, "q w " * 3000, "one\x0btwo\x0cthree\r\nfour\tfive", "A a b A a b"]
    docs = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: tuple(r)[2:] for r in host_rules.text_statistics(docs).collect()}
    assert got == {k: _plain(t) for k, t in enumerate(texts)}


def test_bad_hosts_lose_all_their_documents(spark):
    good = " ".join(f"w{k}" for k in range(60))
    rows = [(host * 1000 + k, "short" if k < failing else good, f"h{host}")
            for host, (failing, n) in enumerate([(2, 40), (1, 40), (39, 40), (1, 1), (3, 40)]) for k in range(n)]
    rows += [(None, good, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = Counter((r.host, r.kept) for r in host_rules.judge_documents(docs).collect())
    assert kept == {("h0", True): 38, ("h0", False): 2, ("h1", True): 39, ("h1", False): 1, ("h2", False): 40, ("h3", False): 1,
                    ("h4", True): 37, ("h4", False): 3, (None, True): 1, (None, False): 1}
    assert host_rules.judge_documents(docs.limit(0)).count() == 0


def test_rules_and_links_decide(spark):
    link = '<a HREF="http://{}/x">'.format
    rows = [
        (1, "https://Good.com/a?b#c", link("friend.org")), (2, "http://www.example.com/en/x", None), (3, "http://example.com/en/x", ""),
        (4, "http://friend.org/", link("friend2.org")), (5, "http://friend2.org", ""), (6, "http://farm.org/p", link("bad.net") + link("example.net")),
        (7, "http://bad.net/es/", ""), (8, "http://x.example.net/fr/1", ""), (9, None, ""), (10, "no url", ""), (11, "http://alone.org/q", ""),
        (12, "http://bad.net/es/", ""), (13, "http://com", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_graph.judge_pages(pages, rules).collect()}
    assert got == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("example.com", "/en/x", "example.com/en/", "block"), 4: ("friend.org", "/", None, "allow"), 5: ("friend2.org", "", None, "allow"),
        6: ("farm.org", "/p", None, "block"), 7: ("bad.net", "/es/", "net/es/", "block"), 8: ("x.example.net", "/fr/1", "net/fr/", "block"),
        9: ("", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("alone.org", "/q", None, "allow"), 12: ("bad.net", "/es/", "net/es/", "block"),
        13: ("com", "", None, "allow")}
    assert host_graph.judge_pages(pages.limit(0), rules).count() == 0


def test_a_blocked_path_leaves_the_other_pages_of_its_host(spark):
    link = '<a href="http://{}/">'.format
    rows = [
        (1, "http://part.net/es/", ""), (2, "http://part.net/en/", ""), (3, "http://farm.net/es/", ""), (4, "http://farm.net/en/", link("part.net")),
        (5, "http://liked.net/es/", ""), (6, "http://liked.net/en/", ""), (7, "http://good.com/", link("liked.net"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("allow", "com/"), ("block", "net/es/")]
    blocked = {1, 3, 5, 4}  # 4: its host points at another one with a blocked page
    assert {r.page_id for r in host_graph.judge_pages(pages, rules).where("verdict = 'block'").collect()} == blocked
    without_links = host_graph.judge_pages(pages.withColumn("html", F.lit("")), rules)
    assert {r.page_id for r in without_links.where("verdict = 'block'").collect()} == {1, 3, 5}


def test_scores_equal_power_iteration(spark):
    rng = np.random.default_rng(4)
    n = 12
    dense = rng.random((n, n)) * (rng.random((n, n)) < 0.3)
    dense[:, dense.sum(0) == 0] = 0
    weights = dense / np.maximum(dense.sum(1, keepdims=True), 1e-12)
    links = spark.createDataFrame([(f"h{a}", f"h{b}", float(weights[a, b])) for a, b in zip(*np.nonzero(weights))], "source string, target string, weight double")
    seeds = spark.createDataFrame([("h0",), ("h3",)], "host string")
    start = np.zeros(n)
    start[[0, 3]] = 0.15 / 2
    expected = np.linalg.solve(np.eye(n) - 0.85 * weights.T, start)
    got = {r.host: r.score for r in host_graph.spread_from(seeds, links, tolerance=1e-3).collect()}
    assert all(abs(got.get(f"h{k}", 0) - expected[k]) < 0.01 for k in range(n))
