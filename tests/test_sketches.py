"""Approximate aggregates and sampling checked against exact brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hirescope import entrypoints as E


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_companies_within_bound(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {r["posted_date"]: r for r in E.approx_distinct_companies_by_day(spark, root).collect()}
    clean = E.clean_postings(spark, root).where("posted_date is not null and company_name is not null")
    exact = clean.groupBy("posted_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("company_name").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        a = approx[r["posted_date"]]
        assert a["postings"] == r["n"]
        assert abs(a["approx_companies"] - r["d"]) <= 0.05 * r["d"] + 1
        assert a["approx_companies"] <= a["postings"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_applicant_quantiles_are_actual_values_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    jobs = E.unified_jobs(spark, root).where("is_tech_role and applicant_count is not null")
    values = {}
    for r in jobs.select("seniority_category", "applicant_count").collect():
        values.setdefault(r[0], []).append(r[1])
    out = E.approx_applicant_quantiles_by_seniority(spark, root).collect()
    assert len(out) == len(values)
    for r in out:
        vs = sorted(values[r["seniority_category"]])
        n = len(vs)
        assert r["postings"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, v
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_sample_is_reproducible_and_near_rate(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    f = 0.05
    a = E.stratified_posting_sample(spark, root, fraction=f, seed=7)
    b = E.stratified_posting_sample(spark, root, fraction=f, seed=7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    clean = E.clean_postings(spark, root)
    n_by = dict(clean.groupBy("seniority_category").count().collect())
    k_by = dict(a.groupBy("seniority_category").count().collect())
    for cat, n in n_by.items():
        k = k_by.get(cat, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    keys = ["job_id", "company_name", "job_title", "seniority_category", "applicant_count"]
    assert a.exceptAll(clean.select(*keys)).count() == 0
