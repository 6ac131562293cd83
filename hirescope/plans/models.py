"""The seven core models: staging, the unified postings view and three marts.

Staging and unified models are lazy DataFrames; the marts are aggregates over
them. Every function takes DataFrames and rule parameters and returns a
DataFrame, so the same code serves batch runs, tests and streaming batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.classify import false_or_null, keyword_classify, map_categories, threshold_flag
from hirescope.functions.scalars import (
    count_where,
    days_between,
    epoch_millis_to_date,
    float_to_bool,
    float_to_long,
    percent,
    rounded_mean,
)
from hirescope.operators.relational import (
    filter_not_null,
    having_min_count,
    left_join_child_count,
    project_rename,
    share_of_total,
)

CLEAN_POSTING_COLUMNS = (
    "job_id", "company_id", "company_name", "job_title", "seniority_level", "work_type",
    "is_remote", "location", "applicant_count", "listing_views", "job_description",
    "posted_date", "expiry_date", "data_source", "post_year", "is_tech_role", "seniority_category",
)
UNIFIED_COLUMNS = CLEAN_POSTING_COLUMNS + ("skill_count", "days_listed")


def cleaned_columns(
    include=rules.TECH_INCLUDE_TERMS, exclude=rules.TECH_EXCLUDE_TERMS, label_map=rules.SENIORITY_BY_LABEL, data_source: str = rules.DATA_SOURCE,
) -> list[Column]:
    """The columns of a clean posting, from those of the raw export."""
    posted = epoch_millis_to_date("original_listed_time")
    return [
        F.col("job_id").cast("long").alias("job_id"),
        F.col("company_id").cast("double").alias("company_id"),
        F.col("company_name"),
        F.col("title").alias("job_title"),
        F.col("formatted_experience_level").alias("seniority_level"),
        F.col("formatted_work_type").alias("work_type"),
        float_to_bool("remote_allowed").alias("is_remote"),
        F.col("location"),
        float_to_long("applies").alias("applicant_count"),
        float_to_long("views").alias("listing_views"),
        F.col("description").alias("job_description"),
        posted.alias("posted_date"),
        epoch_millis_to_date("expiry").alias("expiry_date"),
        F.lit(data_source).alias("data_source"),
        F.year(posted).cast("long").alias("post_year"),
        keyword_classify("title", include, exclude).alias("is_tech_role"),
        map_categories("formatted_experience_level", label_map).alias("seniority_category"),
    ]


def clean_postings(
    raw: DataFrame,
    include=rules.TECH_INCLUDE_TERMS,
    exclude=rules.TECH_EXCLUDE_TERMS,
    label_map=rules.SENIORITY_BY_LABEL,
    data_source: str = rules.DATA_SOURCE,
) -> DataFrame:
    """Drop postings without a title or experience label, rename and cast the
    raw columns, and add dates, the tech flag and the seniority category.

    Repeated rows and non-tech rows stay. An empty-string label is kept and
    becomes 'Unknown'.
    """
    return filter_not_null(raw, ["title", "formatted_experience_level"]).select(*cleaned_columns(include, exclude, label_map, data_source))


def clean_job_skills(raw: DataFrame) -> DataFrame:
    """Keep skill links with both a job id and a code; the code is renamed
    ``skill_id`` and kept exactly as written (no split, trim or dedup)."""
    return filter_not_null(raw, ["job_id", "skill_abr"]).select(
        F.col("job_id").cast("long").alias("job_id"), F.col("skill_abr").alias("skill_id")
    )


def developer_survey(raw: DataFrame, branch: str = rules.PROFESSIONAL_BRANCH) -> DataFrame:
    """Professional developers' answers with the AI columns renamed."""
    kept = raw.where(F.col("MainBranch") == F.lit(branch))
    return project_rename(kept, {
        "ResponseId": F.col("ResponseId").cast("long"),
        "Country": "Country",
        "YearsCodePro": "YearsCodePro",
        "MainBranch": "MainBranch",
        "LanguageHaveWorkedWith": "LanguageHaveWorkedWith",
        "WebframeHaveWorkedWith": "WebframeHaveWorkedWith",
        "ai_use_currently": "AISelect",
        "ai_sentiment": "AISent",
        "ai_tools_used": "AIToolCurrently_Using",
    })


def unified_jobs(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Cleaned postings with a listing date, plus their skill-row count and the
    days between posting and expiry.

    ``postings`` is the output of :func:`clean_postings`, ``skills`` that of
    :func:`clean_job_skills`. Skills are counted per job id before the join,
    so every repeat of a posting gets the full count and nothing fans out.
    When a caller never reads ``skill_count``, Catalyst removes the join.
    """
    dated = filter_not_null(postings, ["posted_date"])
    with_counts = left_join_child_count(dated, skills.select("job_id"), "job_id", "skill_count")
    return with_counts.withColumn("days_listed", days_between("expiry_date", "posted_date")).select(*UNIFIED_COLUMNS)


def tech_with_known_seniority(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("is_tech_role") & (F.col("seniority_category") != F.lit(rules.UNKNOWN_LEVEL)))


def seniority_trends(jobs: DataFrame) -> DataFrame:
    """Daily tech postings per seniority category and source, with the grand
    total of tech postings of known seniority and each row's share of it."""
    grouped = (
        tech_with_known_seniority(jobs)
        .groupBy("posted_date", "post_year", "seniority_category", "data_source")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    out = share_of_total(grouped, "job_count", "total_tech_jobs", "pct_of_total", digits=4)
    return out.select(
        "posted_date", "post_year", "seniority_category", "data_source", "job_count", "total_tech_jobs", "pct_of_total"
    )


def ghost_eligible(jobs: DataFrame, data_source: str = rules.DATA_SOURCE) -> DataFrame:
    """Tech postings of the source with a known applicant count, any seniority."""
    return jobs.where(
        F.col("is_tech_role")
        & (F.col("data_source") == F.lit(data_source))
        & F.col("applicant_count").isNotNull()
    )


def ghost_postings(
    jobs: DataFrame,
    min_applicants: int = rules.GHOST_MIN_APPLICANTS,
    min_postings: int = rules.MIN_COMPANY_POSTINGS,
    data_source: str = rules.DATA_SOURCE,
) -> DataFrame:
    """Per company name, tech postings that drew ``min_applicants`` or more
    applicants, with the flagged share and mean applicants and days listed."""
    flagged = threshold_flag("applicant_count", min_applicants)
    grouped = ghost_eligible(jobs, data_source).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("total_tech_postings"),
        count_where(flagged).alias("ghost_posting_count"),
        rounded_mean("applicant_count").alias("avg_applicants"),
        rounded_mean("days_listed").alias("avg_days_listed"),
    )
    return having_min_count(grouped, "total_tech_postings", min_postings).select(
        "company_name",
        "total_tech_postings",
        "ghost_posting_count",
        percent("ghost_posting_count", "total_tech_postings").alias("ghost_pct"),
        "avg_applicants",
        "avg_days_listed",
    )


def long_listed_ghost_postings(
    jobs: DataFrame,
    min_applicants: int = rules.GHOST_MIN_APPLICANTS,
    min_days: int = rules.GHOST_MIN_DAYS_LISTED,
    min_postings: int = rules.MIN_COMPANY_POSTINGS,
    data_source: str = rules.DATA_SOURCE,
) -> DataFrame:
    """The ghost-postings mart with the stricter definition: 50 or more
    applicants and listed for at least 30 days (an unknown listing span does
    not count), next to the applicants-only count of the standard mart."""
    many = threshold_flag("applicant_count", min_applicants)
    long_listed = many & F.coalesce(F.col("days_listed") >= F.lit(min_days), F.lit(False))
    grouped = ghost_eligible(jobs, data_source).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("total_tech_postings"),
        count_where(many).alias("ghost_posting_count"),
        count_where(long_listed).alias("long_listed_ghosts"),
    )
    return having_min_count(grouped, "total_tech_postings", min_postings).select(
        "company_name", "total_tech_postings", "ghost_posting_count",
        percent("ghost_posting_count", "total_tech_postings").alias("ghost_pct"),
        "long_listed_ghosts",
        percent("long_listed_ghosts", "total_tech_postings").alias("long_listed_ghost_pct"),
    )


def entry_level_competition(jobs: DataFrame, min_postings: int = rules.MIN_COMPANY_POSTINGS) -> DataFrame:
    """Per company name, entry-level tech postings with a known applicant count:
    mean applicants and days listed and the remote versus on-site split."""
    rows = jobs.where(
        F.col("is_tech_role")
        & (F.col("seniority_category") == F.lit(rules.ENTRY_LEVEL))
        & F.col("applicant_count").isNotNull()
    )
    grouped = rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("entry_level_postings"),
        rounded_mean("applicant_count").alias("avg_applicants"),
        rounded_mean("days_listed").alias("avg_days_listed"),
        count_where(F.col("is_remote").eqNullSafe(F.lit(True))).alias("remote_count"),
        count_where(false_or_null("is_remote")).alias("onsite_count"),
    )
    return having_min_count(grouped, "entry_level_postings", min_postings).select(
        "company_name",
        "entry_level_postings",
        "avg_applicants",
        "avg_days_listed",
        "remote_count",
        "onsite_count",
        percent("remote_count", "entry_level_postings").alias("remote_pct"),
    )


# --- DuckDB statements of the same questions over the raw tables, used to test the models ---

def _sql_terms(terms) -> str:
    return " OR ".join("contains(lower(title), '{}')".format(t.replace("'", "''")) for t in terms)


def _sql_category(col: str) -> str:
    whens = " ".join(
        "WHEN {} = '{}' THEN '{}'".format(col, label, cat) for label, cat in rules.SENIORITY_BY_LABEL.items()
    )
    return f"CASE {whens} ELSE '{rules.UNKNOWN_LEVEL}' END"


def _sql_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(CAST(round({col}) AS BIGINT) / 86400000) AS INTEGER))"


CLEAN_POSTINGS_SQL = f"""
SELECT job_id, company_id, company_name, title AS job_title,
       formatted_experience_level AS seniority_level, formatted_work_type AS work_type,
       CAST(CAST(round(remote_allowed) AS BIGINT) AS BOOLEAN) AS is_remote, location,
       CAST(round(applies) AS BIGINT) AS applicant_count,
       CAST(round(views) AS BIGINT) AS listing_views, description AS job_description,
       {_sql_date('original_listed_time')} AS posted_date, {_sql_date('expiry')} AS expiry_date,
       '{rules.DATA_SOURCE}' AS data_source,
       CAST(year({_sql_date('original_listed_time')}) AS BIGINT) AS post_year,
       coalesce(({_sql_terms(rules.TECH_INCLUDE_TERMS)}) AND NOT ({_sql_terms(rules.TECH_EXCLUDE_TERMS)}), false)
         AS is_tech_role,
       {_sql_category('formatted_experience_level')} AS seniority_category
FROM job_postings
WHERE title IS NOT NULL AND formatted_experience_level IS NOT NULL
"""

CLEAN_JOB_SKILLS_SQL = """
SELECT job_id, skill_abr AS skill_id FROM job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL
"""

DEVELOPER_SURVEY_SQL = f"""
SELECT ResponseId, Country, YearsCodePro, MainBranch, LanguageHaveWorkedWith, WebframeHaveWorkedWith,
       AISelect AS ai_use_currently, AISent AS ai_sentiment, AIToolCurrently_Using AS ai_tools_used
FROM survey_responses WHERE MainBranch = '{rules.PROFESSIONAL_BRANCH}'
"""

UNIFIED_JOBS_SQL = f"""
WITH p AS ({CLEAN_POSTINGS_SQL}),
     s AS (SELECT job_id, count(*) AS n FROM ({CLEAN_JOB_SKILLS_SQL}) GROUP BY job_id)
SELECT p.*, CAST(coalesce(s.n, 0) AS BIGINT) AS skill_count,
       CAST(p.expiry_date - p.posted_date AS BIGINT) AS days_listed
FROM p LEFT JOIN s USING (job_id)
WHERE p.posted_date IS NOT NULL
"""

SENIORITY_TRENDS_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role AND seniority_category <> 'Unknown'),
     g AS (SELECT posted_date, post_year, seniority_category, data_source, count(*) AS job_count
           FROM j GROUP BY ALL),
     t AS (SELECT CAST(count(*) AS BIGINT) AS total FROM j)
SELECT posted_date, post_year, seniority_category, data_source, job_count, total AS total_tech_jobs,
       round(job_count / total * 100, 4) AS pct_of_total
FROM g, t
"""

GHOST_POSTINGS_SQL = f"""
SELECT company_name, count(*) AS total_tech_postings,
       count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}) AS ghost_posting_count,
       round(count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}) / count(*) * 100, 1) AS ghost_pct,
       round(avg(applicant_count), 1) AS avg_applicants, round(avg(days_listed), 1) AS avg_days_listed
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND data_source = '{rules.DATA_SOURCE}' AND applicant_count IS NOT NULL
GROUP BY company_name HAVING count(*) >= {rules.MIN_COMPANY_POSTINGS}
"""

ENTRY_LEVEL_COMPETITION_SQL = f"""
SELECT company_name, count(*) AS entry_level_postings,
       round(avg(applicant_count), 1) AS avg_applicants, round(avg(days_listed), 1) AS avg_days_listed,
       count(*) FILTER (WHERE is_remote) AS remote_count,
       count(*) FILTER (WHERE is_remote IS NOT TRUE) AS onsite_count,
       round(count(*) FILTER (WHERE is_remote) / count(*) * 100, 1) AS remote_pct
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND seniority_category = 'Entry Level' AND applicant_count IS NOT NULL
GROUP BY company_name HAVING count(*) >= {rules.MIN_COMPANY_POSTINGS}
"""

LONG_LISTED_GHOST_POSTINGS_SQL = f"""
SELECT company_name, count(*) AS total_tech_postings,
       count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}) AS ghost_posting_count,
       round(count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}) / count(*) * 100, 1) AS ghost_pct,
       count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}
                          AND days_listed >= {rules.GHOST_MIN_DAYS_LISTED}) AS long_listed_ghosts,
       round(count(*) FILTER (WHERE applicant_count >= {rules.GHOST_MIN_APPLICANTS}
                                AND days_listed >= {rules.GHOST_MIN_DAYS_LISTED}) / count(*) * 100, 1)
         AS long_listed_ghost_pct
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND data_source = '{rules.DATA_SOURCE}' AND applicant_count IS NOT NULL
GROUP BY company_name HAVING count(*) >= {rules.MIN_COMPANY_POSTINGS}
"""
