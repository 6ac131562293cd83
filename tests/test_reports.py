"""Reports against DuckDB statements of the same questions on the test tables and the odd rows."""

from __future__ import annotations

import pytest

from hirescope import entrypoints as E
from hirescope.plans import reports as R

from comparisons import assert_same_rows, duckdb_rows, rows_of

RAW = ["job_postings", "job_skills"]

CASES = [
    ("daily_postings_by_seniority", R.DAILY_POSTINGS_BY_SENIORITY_SQL),
    ("seniority_distribution", R.SENIORITY_DISTRIBUTION_SQL),
    ("ghost_rate_ranking", R.GHOST_RATE_RANKING_SQL),
    ("entry_competition_ranking", R.ENTRY_COMPETITION_RANKING_SQL),
    ("peak_day_mix", R.PEAK_DAY_MIX_SQL),
    ("overall_ghost_rate", R.OVERALL_GHOST_RATE_SQL),
    ("tech_role_coverage", R.TECH_ROLE_COVERAGE_SQL),
    ("experience_label_profile", R.EXPERIENCE_LABEL_PROFILE_SQL),
    ("tech_title_classification", R.TECH_TITLE_CLASSIFICATION_SQL),
    ("seniority_share_within_day", R.SENIORITY_SHARE_WITHIN_DAY_SQL),
    ("weekly_seniority_trend", R.WEEKLY_SENIORITY_TREND_SQL),
    ("rolling_7day_postings", R.ROLLING_7DAY_POSTINGS_SQL),
    ("company_posting_leaderboard", R.COMPANY_POSTING_LEADERBOARD_SQL),
    ("days_listed_distribution", R.DAYS_LISTED_DISTRIBUTION_SQL),
    ("ghost_rate_by_week", R.GHOST_RATE_BY_WEEK_SQL),
    ("title_level_mismatch", R.TITLE_LEVEL_MISMATCH_SQL),
    ("company_seniority_mix", R.COMPANY_SENIORITY_MIX_SQL),
    ("views_to_applies_conversion", R.VIEWS_TO_APPLIES_CONVERSION_SQL),
    ("entry_roles_requiring_experience", R.ENTRY_ROLES_REQUIRING_EXPERIENCE_SQL),
    ("monthly_company_hiring", R.MONTHLY_COMPANY_HIRING_SQL),
    ("new_company_cohorts", R.NEW_COMPANY_COHORTS_SQL),
    ("work_type_remote_share", R.WORK_TYPE_REMOTE_SHARE_SQL),
    ("state_entry_share", R.STATE_ENTRY_SHARE_SQL),
    ("skill_count_by_seniority", R.SKILL_COUNT_BY_SENIORITY_SQL),
    ("applicants_per_listing_day", R.APPLICANTS_PER_LISTING_DAY_SQL),
    ("repost_cadence", R.REPOST_CADENCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb_statement(spark, data_dir, name, sql, folder):
    root = f"{data_dir}/{folder}"
    actual = rows_of(getattr(E, name)(spark, root))
    expected = duckdb_rows(sql, root, RAW)
    assert_same_rows(actual, expected)


def test_daily_range_is_inclusive(spark, sf001):
    full = E.daily_postings_by_seniority(spark, sf001)
    part = E.daily_postings_by_seniority(spark, sf001, "2024-01-10", "2024-01-20")
    dates = {r[0].isoformat() for r in part.select("posted_date").collect()}
    assert dates and min(dates) >= "2024-01-10" and max(dates) <= "2024-01-20"
    edges = full.where("posted_date in ('2024-01-10', '2024-01-20')").count()
    assert part.where("posted_date in ('2024-01-10', '2024-01-20')").count() == edges
    expected = full.where("posted_date between '2024-01-10' and '2024-01-20'").count()
    assert part.count() == expected
