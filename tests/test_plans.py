"""Plan shape: pruning, pushdown and join removal that keep the marts cheap."""

from __future__ import annotations

from hirescope import entrypoints as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_read_neither_descriptions_nor_skills(spark, sf001):
    for name in ("seniority_trends", "ghost_postings", "entry_level_competition"):
        plan = _plan(getattr(E, name)(spark, sf001))
        assert "description" not in plan, name
        assert "skill_abr" not in plan, name
        assert "PushedFilters: [IsNotNull(title), IsNotNull(formatted_experience_level)" in plan, name


def test_unified_jobs_counts_skills_before_joining(spark, sf001):
    plan = _plan(E.unified_jobs(spark, sf001))
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[job_id" in plan[join_at:], "skills are aggregated per job id below the join"


def test_title_rule_runs_once_per_distinct_title(spark, sf001):
    plan = _plan(E.tech_title_classification(spark, sf001))
    agg_at = plan.index("HashAggregate(keys=[title")
    assert "contains" not in plan[agg_at:], "terms are matched after titles are grouped"


def test_totals_do_not_rescan_the_input(spark, sf001):
    for name in ("seniority_trends", "experience_label_profile", "survey_language_popularity",
                 "ai_tools_usage_by_country", "posting_day_gaps"):
        df = getattr(E, name)(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        assert _plan(df).count("FileScan") == 1, name
