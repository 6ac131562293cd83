"""Industry and company-directory breakdowns of tech postings.

Postings are aggregated per job id (or per company id) before they meet the
link tables, so the hot staffing firm that posts a large share of all rows
arrives at the join as one row per job id or a single row per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.classify import threshold_flag
from hirescope.functions.scalars import count_where, percent
from hirescope.plans.models import ghost_eligible
from hirescope.plans.models import UNIFIED_JOBS_SQL
from hirescope.plans.skills import SKILL_PIECES_SQL, job_codes
from hirescope.workspace import materialize


def _industry_pairs(industries: DataFrame) -> DataFrame:
    return industries.where(F.col("job_id").isNotNull() & F.col("industry_id").isNotNull()).select(
        "job_id", "industry_id").distinct()


def _named(per_industry: DataFrame, industry_names: DataFrame) -> DataFrame:
    # The industry lookup is a fixed table (150 rows) that does not grow with
    # the postings, so broadcasting it is safe at any data size.
    names = industry_names.select("industry_id", "industry_name")
    return per_industry.join(F.broadcast(names), "industry_id", "left")


def industry_mix_of_tech_postings(jobs: DataFrame, industries: DataFrame, industry_names: DataFrame) -> DataFrame:
    """Tech postings and their entry-level share per industry."""
    per_job = jobs.where(F.col("is_tech_role")).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(F.col("seniority_category") == rules.ENTRY_LEVEL).alias("_entry"),
    )
    per_industry = per_job.join(_industry_pairs(industries), "job_id").groupBy("industry_id").agg(
        F.sum("_rows").cast("long").alias("tech_postings"), F.sum("_entry").cast("long").alias("entry_postings")
    )
    return _named(per_industry, industry_names).select(
        "industry_id", "industry_name", "tech_postings", "entry_postings",
        percent("entry_postings", "tech_postings").alias("entry_pct"),
    )


def skill_gap_by_industry(jobs: DataFrame, skills: DataFrame, industries: DataFrame, industry_names: DataFrame, skill_names: DataFrame) -> DataFrame:
    """Per industry and skill code, the share of entry-level and of mid-level
    tech postings that ask for it, and the gap in percentage points."""
    per_job = jobs.where(F.col("is_tech_role") & F.col("seniority_category").isin(rules.ENTRY_LEVEL, rules.MID_LEVEL)).groupBy("job_id").agg(
        count_where(F.col("seniority_category") == rules.ENTRY_LEVEL).alias("_entry"),
        count_where(F.col("seniority_category") == rules.MID_LEVEL).alias("_mid"))
    linked = materialize(per_job.join(_industry_pairs(industries), "job_id"))
    totals = linked.groupBy("industry_id").agg(
        F.sum("_entry").cast("long").alias("entry_postings"), F.sum("_mid").cast("long").alias("mid_postings"))
    asking = linked.join(job_codes(skills), "job_id").groupBy("industry_id", F.col("code").alias("skill_abr")).agg(
        F.sum("_entry").alias("_entry"), F.sum("_mid").alias("_mid"))
    shares = asking.join(totals, "industry_id").withColumns({
        "entry_pct": F.try_divide(F.col("_entry") * 100, "entry_postings"), "mid_pct": F.try_divide(F.col("_mid") * 100, "mid_postings")})
    named = _named(shares, industry_names).join(F.broadcast(skill_names.select("skill_abr", "skill_name")), "skill_abr", "left")  # a fixed lookup
    return named.select(
        "industry_id", "industry_name", "skill_abr", "skill_name", "entry_postings", "mid_postings", "entry_pct", "mid_pct",
        (F.col("entry_pct") - F.col("mid_pct")).alias("gap_points"))


def industry_entry_competition(
    jobs: DataFrame, industries: DataFrame, industry_names: DataFrame,
    min_postings: int = rules.MIN_COMPANY_POSTINGS, min_applicants: int = rules.GHOST_MIN_APPLICANTS,
) -> DataFrame:
    """Average applicants and possible-ghost share of entry-level tech
    postings per industry."""
    rows = jobs.where(
        F.col("is_tech_role") & (F.col("seniority_category") == rules.ENTRY_LEVEL) & F.col("applicant_count").isNotNull()
    )
    per_job = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("applicant_count").alias("_apps"),
        count_where(threshold_flag("applicant_count", min_applicants)).alias("_ghost"),
    )
    per_industry = per_job.join(_industry_pairs(industries), "job_id").groupBy("industry_id").agg(
        F.sum("_rows").cast("long").alias("entry_postings"),
        F.sum("_apps").alias("_apps"),
        F.sum("_ghost").alias("_ghost"),
    ).where(F.col("entry_postings") >= min_postings)
    return _named(per_industry, industry_names).select(
        "industry_id", "industry_name", "entry_postings",
        F.round(F.col("_apps").cast("double") / F.col("entry_postings").cast("double"), 1).alias("avg_applicants"),
        percent("_ghost", "entry_postings").alias("ghost_pct"),
    )


def company_size_ghost_rate(jobs: DataFrame, companies: DataFrame, min_applicants: int = rules.GHOST_MIN_APPLICANTS) -> DataFrame:
    """Possible-ghost rate per company size band, joining postings to the
    directory by company id.

    Eligible postings are first counted per company id; the directory join
    then sees one row per company, which keeps a company holding a large
    share of postings out of any single join task.
    """
    per_company = ghost_eligible(jobs).groupBy(F.col("company_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(threshold_flag("applicant_count", min_applicants)).alias("_ghost"),
    )
    directory = companies.select(
        F.col("company_id").cast("double").alias("_cid"), F.col("company_id").alias("_matched"), "company_size"
    )
    joined = per_company.join(directory, "_cid", "left")
    per_band = joined.groupBy("company_size").agg(
        F.sum("_rows").cast("long").alias("eligible_postings"),
        F.sum("_ghost").cast("long").alias("ghost_postings"),
        F.countDistinct("_matched").alias("companies"),
    )
    return per_band.select(
        "company_size", "eligible_postings", "ghost_postings",
        percent("ghost_postings", "eligible_postings").alias("ghost_pct"), "companies",
    )


# --- DuckDB statements of the same questions over the raw tables, used to test the reports ---


INDUSTRY_MIX_OF_TECH_POSTINGS_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     i AS (SELECT DISTINCT job_id, industry_id FROM job_industries)
SELECT i.industry_id, n.industry_name, count(*) AS tech_postings,
       count(*) FILTER (WHERE seniority_category = 'Entry Level') AS entry_postings,
       round(count(*) FILTER (WHERE seniority_category = 'Entry Level') / count(*) * 100, 1) AS entry_pct
FROM j JOIN i USING (job_id) LEFT JOIN industry_names n ON n.industry_id = i.industry_id
GROUP BY i.industry_id, n.industry_name
"""

INDUSTRY_ENTRY_COMPETITION_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL})
           WHERE is_tech_role AND seniority_category = 'Entry Level' AND applicant_count IS NOT NULL),
     i AS (SELECT DISTINCT job_id, industry_id FROM job_industries)
SELECT i.industry_id, n.industry_name, count(*) AS entry_postings, round(avg(applicant_count), 1) AS avg_applicants,
       round(count(*) FILTER (WHERE applicant_count >= 50) / count(*) * 100, 1) AS ghost_pct
FROM j JOIN i USING (job_id) LEFT JOIN industry_names n ON n.industry_id = i.industry_id
GROUP BY i.industry_id, n.industry_name HAVING count(*) >= 2
"""

COMPANY_SIZE_GHOST_RATE_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL})
           WHERE is_tech_role AND data_source = 'linkedin_2023_2024' AND applicant_count IS NOT NULL)
SELECT c.company_size, count(*) AS eligible_postings, count(*) FILTER (WHERE applicant_count >= 50) AS ghost_postings,
       round(count(*) FILTER (WHERE applicant_count >= 50) / count(*) * 100, 1) AS ghost_pct,
       count(DISTINCT c.company_id) AS companies
FROM j LEFT JOIN companies c ON CAST(c.company_id AS DOUBLE) = j.company_id
GROUP BY c.company_size
"""

SKILL_GAP_BY_INDUSTRY_SQL = f"""
WITH j AS (SELECT job_id, seniority_category = 'Entry Level' AS entry FROM ({UNIFIED_JOBS_SQL})
           WHERE is_tech_role AND seniority_category IN ('Entry Level', 'Mid Level')),
     i AS (SELECT DISTINCT job_id, industry_id FROM job_industries WHERE industry_id IS NOT NULL),
     c AS (SELECT DISTINCT job_id, code FROM ({SKILL_PIECES_SQL})),
     t AS (SELECT industry_id, count(*) FILTER (WHERE entry) AS e, count(*) FILTER (WHERE NOT entry) AS m FROM j JOIN i USING (job_id) GROUP BY ALL),
     a AS (SELECT industry_id, code, count(*) FILTER (WHERE entry) AS e, count(*) FILTER (WHERE NOT entry) AS m
           FROM j JOIN i USING (job_id) JOIN c USING (job_id) GROUP BY ALL)
SELECT a.industry_id, n.industry_name, a.code AS skill_abr, s.skill_name, t.e AS entry_postings, t.m AS mid_postings,
       a.e * 100 / nullif(t.e, 0) AS entry_pct, a.m * 100 / nullif(t.m, 0) AS mid_pct, a.e * 100 / nullif(t.e, 0) - a.m * 100 / nullif(t.m, 0) AS gap_points
FROM a JOIN t USING (industry_id) LEFT JOIN industry_names n USING (industry_id) LEFT JOIN skill_names s ON s.skill_abr = a.code
"""
