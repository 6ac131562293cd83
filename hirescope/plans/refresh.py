"""Refreshing the three written marts from raw postings and skills, and the
end-to-end run from landed files to marts.

All three marts read only tech postings and a handful of columns. Those
narrow rows are computed once (scan, title rule, dates) and cut from their
lineage with a reliable checkpoint in the session's checkpoint folder, so the
three aggregates neither rescan the raw table nor recompute the title rule,
and a lost executor recomputes from the checkpoint rather than the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.plans import ingest, models
from hirescope.sinks.writers import write_partitioned_sorted, write_sorted
from hirescope.workspace import materialize

MART_COLUMNS = {
    "seniority_trends": (
        "posted_date", "post_year", "seniority_category", "data_source", "job_count", "total_tech_jobs", "pct_of_total",
    ),
    "ghost_postings": (
        "company_name", "total_tech_postings", "ghost_posting_count", "ghost_pct", "avg_applicants", "avg_days_listed",
    ),
    "entry_level_competition": (
        "company_name", "entry_level_postings", "avg_applicants", "avg_days_listed", "remote_count", "onsite_count",
        "remote_pct",
    ),
}

_MART_INPUT = (
    "company_name", "is_remote", "applicant_count", "posted_date", "post_year", "seniority_category", "data_source",
    "days_listed", "is_tech_role",
)


def build_marts(postings_raw: DataFrame, skills_raw: DataFrame) -> dict[str, DataFrame]:
    """The three marts as DataFrames over one shared, checkpointed set of
    narrow tech rows."""
    clean = models.clean_postings(postings_raw)
    jobs = models.unified_jobs(clean, models.clean_job_skills(skills_raw))
    narrow = materialize(jobs.where(F.col("is_tech_role")).select(*_MART_INPUT))
    return {
        "seniority_trends": models.seniority_trends(narrow),
        "ghost_postings": models.ghost_postings(narrow),
        "entry_level_competition": models.entry_level_competition(narrow),
    }


def read_mart(spark: SparkSession, marts_root: str, name: str) -> DataFrame:
    """A written mart in its documented column order (the partition column of
    the trends mart is read back last by Spark and moved into place)."""
    return spark.read.parquet(f"{marts_root.rstrip('/')}/{name}").select(*MART_COLUMNS[name])


def refresh_job_market_marts(postings_raw: DataFrame, skills_raw: DataFrame, marts_root: str) -> DataFrame:
    """Rebuild and replace the three marts; returns each mart's row count.

    The trends mart is partitioned by posted_date with rows sorted by
    seniority_category and data_source inside files; the company marts are
    range-partitioned and sorted by company_name. Every write replaces the
    whole mart, so a rerun covering fewer dates leaves no stale partition.
    """
    spark = postings_raw.sparkSession
    root = marts_root.rstrip("/")
    marts = build_marts(postings_raw, skills_raw)
    write_partitioned_sorted(
        marts["seniority_trends"], f"{root}/seniority_trends", "posted_date", ["seniority_category", "data_source"]
    )
    write_sorted(marts["ghost_postings"], f"{root}/ghost_postings", ["company_name"])
    write_sorted(marts["entry_level_competition"], f"{root}/entry_level_competition", ["company_name"])
    counts = [(name, read_mart(spark, root, name).count()) for name in MART_COLUMNS]
    return spark.createDataFrame(counts, "mart_name string, row_count long")


def end_to_end_files_to_marts(spark: SparkSession, files: DataFrame, lake_root: str, warehouse_root: str) -> DataFrame:
    """Land and parse the postings, skills and survey exports, replace the raw
    tables, then refresh the marts from the freshly parsed postings and
    skills. Any ingest failure stops the run before a mart is written."""
    root = warehouse_root.rstrip("/")
    postings = ingest.ingest_postings_export(
        spark, files, lake_root, f"{root}/raw/job_postings", audit_table=f"{root}/audit/job_postings")
    skills = ingest.ingest_skills_export(
        spark, files, lake_root, f"{root}/raw/job_skills", audit_table=f"{root}/audit/job_skills")
    ingest.ingest_survey_archives(
        spark, files, lake_root, f"{root}/raw/survey_responses", expected_years=rules.SURVEY_YEARS, audit_table=f"{root}/audit/survey_responses")
    return refresh_job_market_marts(postings, skills, f"{root}/marts")
