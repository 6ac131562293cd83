"""Outcome reports against DuckDB statements, and the version history by its laws."""

from __future__ import annotations

import pytest

from hirescope import entrypoints as E
from hirescope.plans import industries, outcomes

from comparisons import assert_same_rows, duckdb_rows, rows_of

RAW = ["job_postings", "job_skills", "job_industries", "industry_names", "skill_names", "posting_closures"]

CASES = [
    ("unfilled_ghost_postings", outcomes.UNFILLED_GHOST_POSTINGS_SQL),
    ("ghost_rule_backtest", outcomes.GHOST_RULE_BACKTEST_SQL),
    ("open_postings_by_day", outcomes.OPEN_POSTINGS_BY_DAY_SQL),
    ("time_to_fill_curve", outcomes.TIME_TO_FILL_CURVE_SQL),
    ("skill_gap_by_industry", industries.SKILL_GAP_BY_INDUSTRY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb_statement(spark, data_dir, name, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(rows_of(getattr(E, name)(spark, root)), duckdb_rows(sql, root, RAW), tolerance=2e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_version_holds_at_any_time(spark, data_dir, folder):
    history = E.posting_version_history(spark, f"{data_dir}/{folder}").cache()
    raw = spark.read.parquet(f"{data_dir}/{folder}/job_postings.parquet")
    assert history.count() == raw.select("job_id", "listed_time").distinct().count()
    assert history.select(*raw.columns).exceptAll(raw.distinct()).isEmpty()  # whole records only
    moment = raw.selectExpr("percentile_approx(listed_time, 0.5)").first()[0]
    held = outcomes.postings_as_of(history, moment)
    assert held.count() == held.select("job_id").distinct().count() == raw.where(raw.listed_time <= moment).select("job_id").distinct().count()
