"""Core models against DuckDB statements of the same questions on the test tables and the odd rows."""

from __future__ import annotations

import pytest

from hirescope import entrypoints as E
from hirescope.plans import models as M

from comparisons import assert_same_rows, duckdb_rows, rows_of

RAW = ["job_postings", "job_skills", "survey_responses"]

CASES = [
    ("clean_postings", M.CLEAN_POSTINGS_SQL),
    ("clean_job_skills", M.CLEAN_JOB_SKILLS_SQL),
    ("developer_survey", M.DEVELOPER_SURVEY_SQL),
    ("unified_jobs", M.UNIFIED_JOBS_SQL),
    ("seniority_trends", M.SENIORITY_TRENDS_SQL),
    ("ghost_postings", M.GHOST_POSTINGS_SQL),
    ("entry_level_competition", M.ENTRY_LEVEL_COMPETITION_SQL),
    ("long_listed_ghost_postings", M.LONG_LISTED_GHOST_POSTINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_duckdb_statement(spark, data_dir, name, sql, folder):
    root = f"{data_dir}/{folder}"
    actual = rows_of(getattr(E, name)(spark, root))
    expected = duckdb_rows(sql, root, RAW)
    assert_same_rows(actual, expected)
