"""Posting profiles, trend breaks, missed title terms and the two-way layout against plain computations."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
import regex

from hirescope import entrypoints as E
from hirescope import rules
from hirescope.plans import profiles, trend_breaks
from hirescope.sinks import two_way_layout

from comparisons import duckdb_rows, rows_of

RAW = ["job_postings", "job_skills", "job_industries", "companies", "skill_names", "industry_names"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_duckdb_statement(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert rows_of(E.full_posting_profiles(spark, root)) == duckdb_rows(profiles.FULL_POSTING_PROFILES_SQL, root, RAW)


def _cost(values, starts, penalty):
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


def test_cheapest_cut_equals_exhaustive_search():
    rng = np.random.default_rng(5)
    for trial in range(150):
        values = rng.integers(0, 2 + trial % 9, size=1 + trial % 11).astype(float)
        penalty = trend_breaks.penalty_per_segment(values) * (1, 0.2)[trial % 2]
        cuts = [(0, *c) for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k)]
        costs = [_cost(values, c, penalty) for c in cuts]
        equal = [len(c) for c, cost in zip(cuts, costs) if cost <= min(costs) * (1 + 1e-9) + 1e-12]
        found = trend_breaks.best_cut(values, penalty)
        assert _cost(values, found, penalty) == pytest.approx(min(costs), rel=1e-9, abs=1e-9)
        assert len(found) == min(equal)


def test_lasting_shifts_are_found_and_surges_are_not():
    values = np.array([20, 21] * 30 + [40, 41] * 30 + [10, 11] * 30, dtype=float)
    values[75] += 5  # a surge of one day
    assert trend_breaks.best_cut(values, trend_breaks.penalty_per_segment(values)) == [0, 60, 120]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_cover_the_calendar(spark, data_dir, folder):
    daily = defaultdict(dict)
    for r in E.rolling_7day_postings(spark, f"{data_dir}/{folder}").collect():
        daily[r.seniority_category][r.posted_date] = float(r.daily_postings)
    found = defaultdict(list)
    for r in E.posting_trend_breaks(spark, f"{data_dir}/{folder}").orderBy("first_day").collect():
        found[r.seniority_category].append(r)
    assert found.keys() == daily.keys()
    for category, segments in found.items():
        days = sorted(daily[category])
        values = np.array([daily[category][d] for d in days])
        assert [d for s in segments for d in days if s.first_day <= d <= s.last_day] == days
        assert sum(s.days for s in segments) == len(days)
        starts = [days.index(s.first_day) for s in segments]
        cost = _cost(values, starts, trend_breaks.penalty_per_segment(values))
        assert all(s.total_cost == pytest.approx(cost, rel=1e-9) for s in segments)


def _terms(title):
    words = [w for w in regex.findall(r"[\p{L}\p{M}\p{Nd}-]+", title) if regex.search(r"\p{L}", w)]
    return set(words) | {f"{a} {b}" for a, b in zip(words, words[1:])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_title_terms_equal_a_plain_count(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    known = rules.TECH_INCLUDE_TERMS + rules.TECH_EXCLUDE_TERMS
    pairs = {(r.job_id, r.job_title.lower()) for r in E.clean_postings(spark, root).select("job_id", "job_title").collect()}
    pairs = {p for p in pairs if not any(t in p[1] for t in known)}
    links = spark.read.parquet(f"{root}/job_skills.parquet").where("skill_abr IS NOT NULL").collect()
    technical = {r.job_id for r in links if "IT" in [c.strip().upper() for c in r.skill_abr.split(";")]}
    counts = defaultdict(lambda: [0, 0])
    for job_id, title in pairs:
        for term in _terms(title):
            counts[term][job_id not in technical] += 1
    tech = sum(job_id in technical for job_id, _ in pairs)
    found = {r.term: r for r in E.missed_tech_title_terms(spark, root).collect()}
    assert {t: [r.tech_postings, r.other_postings] for t, r in found.items()} == counts
    for term, (a, b) in counts.items():
        a, b, c, d = a + 0.5, b + 0.5, tech - a + 0.5, len(pairs) - tech - b + 0.5
        log_odds = math.log(a * d / (b * c))
        assert found[term].log_odds == pytest.approx(log_odds, rel=1e-9, abs=1e-12)
        assert found[term].score == pytest.approx(log_odds / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d), rel=1e-9, abs=1e-12)


def _share_read(files, rows, first, last, column):
    """Mean share of all rows in the files that a filter on one value has to read."""
    values = [r[0] for r in rows.select(column).where(f"{column} IS NOT NULL").distinct().collect()]
    total = sum(f.row_count for f in files)
    return sum(f.row_count for v in values for f in files if f[first] is not None and f[first] <= v <= f[last]) / total / len(values)


def test_either_filter_reads_few_files(spark, tmp_path):
    # A third of the rows belong to one company and a third to one day.
    rows = spark.range(20_000).selectExpr(
        "id", "date_add(DATE'2024-01-01', int(if(id % 3 = 0, 40, hash(id) % 60))) AS day",
        "CASE WHEN id % 3 = 1 THEN 'company 77' WHEN id % 50 = 0 THEN NULL ELSE 'company ' || abs(hash(id, 1) % 300) END AS name").repartition(6)
    table = two_way_layout.replace_laid_out(rows, str(tmp_path / "laid_out"), "day", "name")
    assert table.exceptAll(rows).isEmpty() and rows.exceptAll(table).isEmpty()
    files = two_way_layout.file_ranges(table, "day", "name").collect()
    assert 32 <= len(files) <= 64 and sum(f.row_count for f in files) == 20_000
    assert max(f.row_count for f in files) < 2_000
    assert _share_read(files, rows, "first_day", "last_day", "day") < 0.3
    assert _share_read(files, rows, "first_name", "last_name", "name") < 0.3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_postings_layout(spark, data_dir, folder):
    jobs = E.unified_jobs(spark, f"{data_dir}/{folder}")
    files = E.postings_layout_by_day_and_company(spark, f"{data_dir}/{folder}").collect()
    assert len(files) <= 64 and sum(f.row_count for f in files) == jobs.count()
    assert _share_read(files, jobs, "first_day", "last_day", "posted_date") <= 0.5
    assert _share_read(files, jobs, "first_company", "last_company", "company_name") <= 0.5


def test_layout_of_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "day date, name string")
    table = two_way_layout.replace_laid_out(rows, str(tmp_path / "empty"), "day", "name")
    assert table.isEmpty() and two_way_layout.file_ranges(table, "day", "name").isEmpty()
