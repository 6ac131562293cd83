"""Company identity resolution and near-duplicate descriptions against
brute-force versions computed in plain Python on small tables."""

from __future__ import annotations

import itertools

import pytest
import regex

from hirescope import entrypoints as E
from hirescope.operators.graph import connected_components
from hirescope.operators import similarity
from hirescope.operators.similarity import near_duplicate_pairs
from hirescope.sources.tables import Tables

# Unicode white space: the same set the library trims.
WS = regex.compile(r"[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def name_key(s: str) -> str:
    return WS.sub(" ", s).strip(" ").lower()


def brute_components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in links:
        by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_resolution_matches_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    names = {}
    for r in t.companies.select("company_id", "name").collect():
        names.setdefault(r[0], set()).add(r[1])
    for r in t.job_postings.where("company_id is not null and company_name is not null") \
            .select("company_id", "company_name").distinct().collect():
        names.setdefault(int(r[0]), set()).add(r[1])
    links = [(i, name_key(n)) for i, ns in names.items() for n in ns if n is not None]
    expected = brute_components(links, list(names))
    directory = dict(t.companies.select("company_id", "name").collect())
    sizes = {}
    for n, c in expected.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["company_id"]: r for r in E.company_identity_resolution(spark, root).collect()}
    assert set(got) == set(expected)
    for n, c in expected.items():
        assert got[n]["entity_id"] == c
        assert got[n]["entity_size"] == sizes[c]
        assert got[n]["canonical_name"] == directory.get(c)


def test_components_follow_long_chains(spark):
    # A chain 1-a-2-b-3-...-40 needs many rounds of propagation.
    links = [(i, f"k{i}") for i in range(1, 41)] + [(i + 1, f"k{i}") for i in range(1, 40)]
    edges = spark.createDataFrame(links, "id long, key string")
    nodes = spark.createDataFrame([(i,) for i in range(1, 43)], "id long")
    got = dict(connected_components(edges, nodes).collect())
    assert all(got[i] == 1 for i in range(1, 41)) and got[41] == 41 and got[42] == 42


WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def shingles(text: str, width: int = 5) -> set:
    words = WORD.findall(text.lower())
    return {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_pairs(rows, min_words=50):
    sets = {}
    for job_id, text in rows:
        if text is None or len(WORD.findall(text.lower())) < min_words:
            continue
        sets.setdefault(job_id, []).append(shingles(text))
    best = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        for x in sa:
            for y in sb:
                sim = len(x & y) / len(x | y)
                key = (a, b)
                best[key] = max(best.get(key, 0.0), sim)
    return best


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_near_duplicates_exact_and_recall(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    clean = E.clean_postings(spark, root)
    rows = [(r[0], r[1]) for r in clean.select("job_id", "job_description").collect()]
    truth = brute_pairs(rows)
    got = {(r[0], r[1]): r[2] for r in E.description_near_duplicate_postings(spark, root).collect()}
    for pair, sim in got.items():
        assert sim >= 0.8 and abs(truth[pair] - sim) < 1e-12, pair
    strong = [p for p, s in truth.items() if s >= 0.9]
    assert strong, "the odd tables hold near copies"
    found = sum(1 for p in strong if p in got)
    assert found >= 0.9 * len(strong)


def test_exact_copies_pair_up(spark):
    # Made-up descriptions for the test: three copies of one text, one near copy.
    base = " ".join(f"w{i}" for i in range(60))
    near = base.replace("w59", "x59")
    other = " ".join(f"z{i}" for i in range(60))
    df = spark.createDataFrame([(1, base), (2, base), (3, base), (4, near), (5, other), (5, base)],
                               "job_id long, job_description string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df, "job_id", "job_description").collect()}
    sim_near = 55 / 57
    assert got == {(1, 2): 1.0, (1, 3): 1.0, (2, 3): 1.0, (1, 5): 1.0, (2, 5): 1.0, (3, 5): 1.0,
                   (1, 4): sim_near, (2, 4): sim_near, (3, 4): sim_near, (4, 5): sim_near}


def test_one_id_with_two_different_texts(spark):
    # Made-up descriptions for the test: job 1 has two unrelated texts, each
    # copied by another job; both copies must pair with job 1 only.
    first = " ".join(f"a{i}" for i in range(60))
    second = " ".join(f"b{i}" for i in range(60))
    df = spark.createDataFrame([(1, first), (1, second), (2, first), (3, second)],
                               "job_id long, job_description string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df, "job_id", "job_description").collect()}
    assert got == {(1, 2): 1.0, (1, 3): 1.0}


def test_copy_groups_are_exact_and_nearly_complete(spark, data_dir):
    rows = {}
    raw = E.Tables(spark, f"{data_dir}/sf0.01").job_postings.where("job_id IS NOT NULL")
    for r in raw.select("job_id", "listed_time", "description").collect():
        order = (-(r[1] if r[1] is not None else float("-inf")), r[2] is None, (r[2] or "").encode())
        rows[r[0]] = min(rows.get(r[0], (order, r[2])), (order, r[2]), key=lambda x: x[0])
    texts = {job: text for job, (_, text) in rows.items()}
    truth = brute_pairs(texts.items())
    got = {r.job_id: (r.representative_job_id, r.similarity) for r in E.description_copy_groups(spark, f"{data_dir}/sf0.01").collect()}
    for job, (first, similarity) in got.items():
        assert got[first] == (first, 1.0) and similarity >= 0.8
        assert job == first or truth[min(job, first), max(job, first)] == similarity
    close = {pair for pair, similarity in truth.items() if similarity >= 0.9}
    copied = {job for pair in close for job in pair}
    assert copied and len(copied & got.keys()) >= 0.9 * len(copied)
    firsts = {first for first, _ in got.values()}
    assert len({a for pair in close if set(pair) <= firsts for a in pair}) <= 0.1 * len(firsts)


@pytest.mark.parametrize("search", [similarity.near_duplicate_pairs, similarity.copy_groups])
def test_shingle_sets_are_never_broadcast(spark, search, monkeypatch):
    # Made-up descriptions for the test: near copies of one text.
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(k, " ".join([*words, f"x{k}"])) for k in range(5)], "job_id long, description string")
    frames, store = [], similarity.materialize
    monkeypatch.setattr(similarity, "materialize", lambda df: frames.append(df) or store(df))
    frames.append(search(docs, "job_id", "description"))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in frames]
    compared = [plan for plan in plans if "array_intersect" in plan]
    assert compared
    for plan in compared:
        below = plan[plan.index("array_intersect"):].splitlines()[1:]
        joins = [line for line in below if "Join" in line]
        assert all("SortMergeJoin" in line for line in joins[:2]), joins
