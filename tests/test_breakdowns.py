"""Quality checks, skill, industry and survey reports against DuckDB
DuckDB statements on the test tables and the odd rows."""

from __future__ import annotations

import pytest

from hirescope import entrypoints as E
from hirescope.plans import industries as I
from hirescope.plans import quality as Q
from hirescope.plans import skills as S
from hirescope.plans import survey as V

from comparisons import assert_same_rows, duckdb_rows, rows_of

RAW = ["job_postings", "job_skills", "job_industries", "industry_names", "skill_names", "companies",
       "survey_responses"]

CASES = [
    ("posting_validation_quarantine", Q.POSTING_VALIDATION_QUARANTINE_SQL),
    ("duplicate_posting_report", Q.DUPLICATE_POSTING_REPORT_SQL),
    ("column_null_profile", Q.COLUMN_NULL_PROFILE_SQL),
    ("negative_listing_duration_check", Q.NEGATIVE_LISTING_DURATION_CHECK_SQL),
    ("orphan_skill_rows", Q.ORPHAN_SKILL_ROWS_SQL),
    ("posting_day_gaps", Q.POSTING_DAY_GAPS_SQL),
    ("posting_link_coverage", Q.POSTING_LINK_COVERAGE_SQL),
    ("company_name_variants", Q.COMPANY_NAME_VARIANTS_SQL),
    ("repost_detection", Q.REPOST_DETECTION_SQL),
    ("skill_code_normalization", S.SKILL_CODE_NORMALIZATION_SQL),
    ("skill_demand_by_seniority", S.SKILL_DEMAND_BY_SENIORITY_SQL),
    ("skill_pair_cooccurrence", S.SKILL_PAIR_COOCCURRENCE_SQL),
    ("approx_top_skills", S.APPROX_TOP_SKILLS_EXACT_SQL),
    ("skill_gap_by_seniority", S.SKILL_GAP_BY_SENIORITY_SQL),
    ("industry_mix_of_tech_postings", I.INDUSTRY_MIX_OF_TECH_POSTINGS_SQL),
    ("industry_entry_competition", I.INDUSTRY_ENTRY_COMPETITION_SQL),
    ("company_size_ghost_rate", I.COMPANY_SIZE_GHOST_RATE_SQL),
    ("ai_adoption_by_year", V.AI_ADOPTION_BY_YEAR_SQL),
    ("ai_sentiment_by_experience", V.AI_SENTIMENT_BY_EXPERIENCE_SQL),
    ("survey_language_popularity", V.SURVEY_LANGUAGE_POPULARITY_SQL),
    ("survey_webframe_popularity", V.SURVEY_WEBFRAME_POPULARITY_SQL),
    ("ai_tools_usage_by_country", V.AI_TOOLS_USAGE_BY_COUNTRY_SQL),
    ("survey_country_profile", V.SURVEY_COUNTRY_PROFILE_SQL),
    ("framework_demand_vs_usage", V.FRAMEWORK_DEMAND_VS_USAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breakdown_matches_duckdb_statement(spark, data_dir, name, sql, folder):
    root = f"{data_dir}/{folder}"
    actual = rows_of(getattr(E, name)(spark, root))
    expected = duckdb_rows(sql, root, RAW)
    assert_same_rows(actual, expected)
