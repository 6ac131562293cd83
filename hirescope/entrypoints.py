"""Runnable jobs: each takes a SparkSession and the folder that holds the input
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the functions a scheduler or notebook calls. Jobs that write
(marts, lake copies, keyed tables, streams) keep their folders under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.plans import (
    companies,
    deliveries,
    industries,
    ingest,
    learning,
    models,
    outcomes,
    profiles,
    quality,
    refresh,
    reports,
    sketches,
    skills,
    survey,
    title_terms,
    trend_breaks,
)
from hirescope.sinks import two_way_layout
from hirescope.sources.tables import Tables
from hirescope.streaming import changed_marts, file_ingest, live_marts, posting_outcomes
from hirescope.workspace import materialize, run_folder


def _staged(spark: SparkSession, root: str):
    t = Tables(spark, root)
    postings = models.clean_postings(t.job_postings)
    links = models.clean_job_skills(t.job_skills)
    return t, postings, models.unified_jobs(postings, links)


# --- core models -----------------------------------------------------------

def clean_postings(spark: SparkSession, root: str) -> DataFrame:
    return models.clean_postings(Tables(spark, root).job_postings)


def clean_job_skills(spark: SparkSession, root: str) -> DataFrame:
    return models.clean_job_skills(Tables(spark, root).job_skills)


def developer_survey(spark: SparkSession, root: str) -> DataFrame:
    return models.developer_survey(Tables(spark, root).survey_responses)


def unified_jobs(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root)[2]


def seniority_trends(spark: SparkSession, root: str) -> DataFrame:
    return models.seniority_trends(_staged(spark, root)[2])


def ghost_postings(spark: SparkSession, root: str) -> DataFrame:
    return models.ghost_postings(_staged(spark, root)[2])


def entry_level_competition(spark: SparkSession, root: str) -> DataFrame:
    return models.entry_level_competition(_staged(spark, root)[2])


def long_listed_ghost_postings(spark: SparkSession, root: str) -> DataFrame:
    return models.long_listed_ghost_postings(_staged(spark, root)[2])


# --- dashboard tiles and findings --------------------------------------------

def _trends(spark: SparkSession, root: str) -> DataFrame:
    # The reports below read the trends mart, a table of days x categories,
    # several times; it is computed once, as a written mart would be.
    return materialize(models.seniority_trends(_staged(spark, root)[2]))


def daily_postings_by_seniority(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    return reports.daily_postings_by_seniority(_trends(spark, root), start_date, end_date)


def seniority_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.seniority_distribution(_trends(spark, root))


def ghost_rate_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.ghost_rate_ranking(ghost_postings(spark, root), k)


def entry_competition_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.entry_competition_ranking(entry_level_competition(spark, root), k)


def peak_day_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_day_mix(_trends(spark, root))


def overall_ghost_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.overall_ghost_rate(_staged(spark, root)[2])


def tech_role_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.tech_role_coverage(Tables(spark, root).job_postings)


def experience_label_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.experience_label_profile(Tables(spark, root).job_postings)


def tech_title_classification(spark: SparkSession, root: str) -> DataFrame:
    return reports.tech_title_classification(Tables(spark, root).job_postings)


def seniority_share_within_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.seniority_share_within_day(_trends(spark, root))


def weekly_seniority_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_seniority_trend(_trends(spark, root))


def rolling_7day_postings(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_7day_postings(_trends(spark, root))


def company_posting_leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.company_posting_leaderboard(clean_postings(spark, root), k)


def days_listed_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.days_listed_distribution(unified_jobs(spark, root))


def ghost_rate_by_week(spark: SparkSession, root: str) -> DataFrame:
    return reports.ghost_rate_by_week(unified_jobs(spark, root))


def title_level_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.title_level_mismatch(clean_postings(spark, root))


def company_seniority_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.company_seniority_mix(clean_postings(spark, root))


def views_to_applies_conversion(spark: SparkSession, root: str) -> DataFrame:
    return reports.views_to_applies_conversion(clean_postings(spark, root))


def entry_roles_requiring_experience(spark: SparkSession, root: str) -> DataFrame:
    return reports.entry_roles_requiring_experience(clean_postings(spark, root))


def monthly_company_hiring(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_company_hiring(clean_postings(spark, root))


def new_company_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_company_cohorts(clean_postings(spark, root))


def work_type_remote_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.work_type_remote_share(clean_postings(spark, root))


def state_entry_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_entry_share(clean_postings(spark, root))


def skill_count_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return reports.skill_count_by_seniority(unified_jobs(spark, root))


# --- data quality ------------------------------------------------------------

def posting_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined postings and the rows per broken rule to
    their tables; every posting with the rules it breaks."""
    run = run_folder(spark, "posting_quarantine")
    tagged = quality.posting_validation(Tables(spark, root).job_postings)
    quality.write_validated(tagged, f"{run}/valid", f"{run}/quarantine").write.parquet(f"{run}/reasons")
    return tagged


def duplicate_posting_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_posting_report(Tables(spark, root).job_postings)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_null_profile(Tables(spark, root).job_postings)


def negative_listing_duration_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_listing_duration_check(unified_jobs(spark, root))


def orphan_skill_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.orphan_skill_rows(t.job_skills, t.job_postings)


def posting_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.posting_day_gaps(clean_postings(spark, root))


def posting_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.posting_link_coverage(t.job_postings, t.job_skills, t.job_industries)


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_name_variants(Tables(spark, root).job_postings)


def repost_detection(spark: SparkSession, root: str) -> DataFrame:
    return quality.repost_detection(clean_postings(spark, root))


# --- skills, industries and companies ---------------------------------------------

def skill_code_normalization(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return skills.skill_code_normalization(t.job_skills, t.skill_names)


def skill_demand_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return skills.skill_demand_by_seniority(jobs, t.job_skills, t.skill_names)


def skill_gap_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return skills.skill_gap_by_seniority(jobs, t.job_skills, t.skill_names)


def skill_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return skills.skill_pair_cooccurrence(jobs, t.job_skills)


def approx_top_skills(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return skills.approx_top_skills(Tables(spark, root).job_skills, k)


def industry_mix_of_tech_postings(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return industries.industry_mix_of_tech_postings(jobs, t.job_industries, t.industry_names)


def industry_entry_competition(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return industries.industry_entry_competition(jobs, t.job_industries, t.industry_names)


def company_size_ghost_rate(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return industries.company_size_ghost_rate(jobs, t.companies)


# --- developer survey ----------------------------------------------------------

def ai_adoption_by_year(spark: SparkSession, root: str) -> DataFrame:
    return survey.ai_adoption_by_year(Tables(spark, root).survey_responses)


def ai_sentiment_by_experience(spark: SparkSession, root: str) -> DataFrame:
    return survey.ai_sentiment_by_experience(Tables(spark, root).survey_responses)


def survey_language_popularity(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_language_popularity(Tables(spark, root).survey_responses)


def survey_webframe_popularity(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_webframe_popularity(Tables(spark, root).survey_responses)


def ai_tools_usage_by_country(spark: SparkSession, root: str) -> DataFrame:
    return survey.ai_tools_usage_by_country(Tables(spark, root).survey_responses)


def survey_country_profile(spark: SparkSession, root: str) -> DataFrame:
    return survey.survey_country_profile(Tables(spark, root).survey_responses)


def framework_demand_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    return survey.framework_demand_vs_usage(jobs, t.survey_responses)


# --- sketches and samples -------------------------------------------------------

def approx_distinct_companies_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_companies_by_day(clean_postings(spark, root))


def approx_applicant_quantiles_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_applicant_quantiles_by_seniority(unified_jobs(spark, root))


def stratified_posting_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sketches.stratified_posting_sample(clean_postings(spark, root), fraction, seed)


# --- ingest, lake copies and written marts -----------------------------------------
# These jobs write; each call gets a fresh folder under the shared root.

def ingest_postings_export(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "ingest_postings")
    return ingest.ingest_postings_export(
        spark, Tables(spark, root).landed_files, f"{run}/lake", f"{run}/raw_postings", f"{run}/audit")


def ingest_skills_export(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "ingest_skills")
    return ingest.ingest_skills_export(
        spark, Tables(spark, root).landed_files, f"{run}/lake", f"{run}/raw_skills", f"{run}/audit")


def ingest_company_directory(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivered company files and keep each company's latest record."""
    run = run_folder(spark, "ingest_companies")
    return ingest.ingest_company_directory(spark, Tables(spark, root).read("landed_company_files"), f"{run}/lake", f"{run}/companies")


def landed_postings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which records of every landed postings file arrived, differ or are missing."""
    t = Tables(spark, root)
    return ingest.landed_postings_reconciliation(spark, t.landed_files, t.job_postings, f"{run_folder(spark, 'reconciliation')}/lake")


def ingest_survey_archives(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "ingest_survey")
    return ingest.ingest_survey_archives(
        spark, Tables(spark, root).landed_files, f"{run}/lake", f"{run}/raw_survey", expected_years=rules.SURVEY_YEARS, audit_table=f"{run}/audit")


def ingest_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_file_audit(Tables(spark, root).landed_files)


def postings_with_company_at_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each posting with its company's record as delivered last before the listing."""
    t = Tables(spark, root)
    companies_then = ingest.delivered_companies(spark, t.read("landed_company_files"), f"{run_folder(spark, 'company_history')}/lake")
    return ingest.postings_with_company_at_listing(t.job_postings, companies_then)


def open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Tech postings that open, close and stand open per day and seniority category."""
    return outcomes.open_postings_by_day(unified_jobs(spark, root), Tables(spark, root).read("posting_closures"))


def load_new_deliveries_once(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed file whose content is new into the raw tables; one row per delivery."""
    run = run_folder(spark, "deliveries")
    return deliveries.load_new_deliveries(spark, Tables(spark, root).landed_files, f"{run}/lake", f"{run}/raw")


def infer_raw_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Names and types of the landed exports' columns, from all their values."""
    return deliveries.infer_raw_schemas(spark, Tables(spark, root).landed_files, f"{run_folder(spark, 'schemas')}/lake")


def source_freshness_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    when = F.current_timestamp() if as_of is None else as_of
    return ingest.source_freshness_check(Tables(spark, root).job_postings, when)


def land_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tables = {"job_postings": t.job_postings, "job_skills": t.job_skills, "job_industries": t.job_industries}
    return ingest.land_raw_exports(tables, f"{run_folder(spark, 'land_raw')}/lake")


def refresh_job_market_marts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refresh.refresh_job_market_marts(t.job_postings, t.job_skills, f"{run_folder(spark, 'marts')}/marts")


def end_to_end_files_to_marts(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "end_to_end")
    return refresh.end_to_end_files_to_marts(spark, Tables(spark, root).landed_files, f"{run}/lake", f"{run}/warehouse")


def postings_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the postings month by month of listing (their arrival order), then
    merge the first month again, which changes nothing."""
    raw = Tables(spark, root).job_postings
    month = F.date_trunc("month", F.timestamp_millis(F.col("listed_time").cast("long")))
    starts = raw.select(month.alias("start")).where("start IS NOT NULL").distinct()
    months = starts.select(F.unix_millis("start"), F.unix_millis(F.col("start") + F.expr("INTERVAL 1 MONTH"))).orderBy("start").collect()
    batches = [("unlisted", raw.where("listed_time IS NULL"))]
    batches += [(f"listed-{a}", raw.where((F.col("listed_time") >= float(a)) & (F.col("listed_time") < float(b)))) for a, b in months]
    table = f"{run_folder(spark, 'current_postings')}/current_postings"
    return ingest.postings_upsert_merge(spark, batches + batches[1:2], table)


# --- streaming ---------------------------------------------------------------------
# Each call streams the given table (or landed files) to completion with an
# available-now trigger and returns the served result.

def streaming_daily_tech_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the postings table through the live daily tech counts and return the served counts."""
    run = run_folder(spark, "stream_daily_counts")
    q = live_marts.start_daily_tech_counts(spark, Tables(spark, root).path("job_postings"),
                                           f"{run}/checkpoint", f"{run}/served")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/served")


def streaming_company_ghost_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the postings table through the per-company ghost state and return the ghost mart from it."""
    run = run_folder(spark, "stream_ghost_state")
    q = live_marts.start_company_ghost_state(spark, Tables(spark, root).path("job_postings"),
                                             f"{run}/checkpoint", f"{run}/state")
    q.awaitTermination()
    return live_marts.ghost_mart_from_state(live_marts.read_state(spark, f"{run}/state"))


def streaming_posting_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stream postings and closures to their end and return every posting's latest outcome."""
    run, t = run_folder(spark, "stream_outcomes"), Tables(spark, root)
    posting_outcomes.start_posting_outcomes(
        spark, t.path("job_postings"), t.path("posting_closures"), f"{run}/checkpoint", f"{run}/served").awaitTermination()
    return posting_outcomes.read_outcomes(spark, f"{run}/served")


def marts_from_posting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stream the postings as changes and return the three marts of their current records."""
    run = run_folder(spark, "changed_marts")
    changed_marts.start_changed_marts(
        spark, Tables(spark, root).path("job_postings"), f"{run}/checkpoint", f"{run}/sums", f"{run}/marts").awaitTermination()
    return changed_marts.read_marts(spark, f"{run}/marts")


def stream_postings_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Land the postings exports and ingest them with the restartable file stream; returns the raw rows."""
    from hirescope.sources import landing

    run = run_folder(spark, "stream_postings_ingest")
    files = Tables(spark, root).landed_files.where(F.col("path").rlike(ingest.POSTINGS_FILES))
    landing.land_files(files, f"{run}/landing").collect()
    q = file_ingest.start_postings_file_ingest(spark, f"{run}/landing", f"{run}/checkpoint", f"{run}/raw")
    q.awaitTermination()
    return file_ingest.read_ingested(spark, f"{run}/raw")


# --- companies, near copies and learned models ----------------------------------

def company_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return companies.company_identity_resolution(t.job_postings, t.companies)


def description_near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return companies.description_near_duplicate_postings(clean_postings(spark, root))


def description_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every mass-copied posting with its group's representative."""
    return companies.description_copy_groups(Tables(spark, root).job_postings)


def seniority_label_imputation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    model_path = f"{run_folder(spark, 'seniority_model')}/model"
    return learning.seniority_label_imputation(clean_postings(spark, root), Tables(spark, root).read("posting_reviews"), seed, model_path)


def applicant_demand_model(spark: SparkSession, root: str) -> DataFrame:
    t, _, jobs = _staged(spark, root)
    model_path = f"{run_folder(spark, 'demand_model')}/model"
    return learning.applicant_demand_model(jobs, t.companies, model_path)


def survey_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.survey_schema_drift_report(Tables(spark, root).landed_files)


# --- reports that accompany the jobs above ------------------------------------

def validation_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined postings to their tables; rows per reason."""
    run = run_folder(spark, "validated_postings")
    tagged = quality.posting_validation(Tables(spark, root).job_postings)
    return quality.write_validated(tagged, f"{run}/valid", f"{run}/quarantine")


def seniority_model_evaluation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out accuracy of the seniority model next to the majority-category share."""
    return learning.seniority_model_report(clean_postings(spark, root), Tables(spark, root).read("posting_reviews"), seed)


def applicant_demand_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out ROC AUC and base rate of the applicant demand model."""
    return learning.applicant_demand_report(applicant_demand_model(spark, root))


def applicants_per_listing_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.applicants_per_listing_day(unified_jobs(spark, root))


def repost_cadence(spark: SparkSession, root: str) -> DataFrame:
    return reports.repost_cadence(clean_postings(spark, root))


# --- outcomes and history ------------------------------------------------------

def _jobs_and_closures(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tables, _, jobs = _staged(spark, root)
    return jobs, tables.read("posting_closures")


def unfilled_ghost_postings(spark: SparkSession, root: str) -> DataFrame:
    """Per company, postings in high demand that expired without a hire."""
    return outcomes.unfilled_ghost_postings(*_jobs_and_closures(spark, root))


def ghost_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each applicant threshold finds postings that expired unfilled."""
    return outcomes.ghost_rule_backtest(*_jobs_and_closures(spark, root))


def time_to_fill_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of tech postings still unfilled by days since posting."""
    return outcomes.time_to_fill_curve(*_jobs_and_closures(spark, root))


def posting_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each posting with its validity period; the table
    can be read as of any time with ``outcomes.postings_as_of``."""
    folder = run_folder(spark, "posting-history")
    outcomes.posting_version_history(Tables(spark, root).job_postings).write.parquet(folder)
    return spark.read.parquet(folder)


def skill_gap_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Per industry, how often entry-level and mid-level postings ask for each skill."""
    tables, _, jobs = _staged(spark, root)
    return industries.skill_gap_by_industry(jobs, tables.job_skills, tables.job_industries, tables.industry_names, tables.skill_names)


# --- whole postings, their layout, and what the daily trend and the title rule miss ---

def full_posting_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's current record with its company, skills and industries."""
    t = Tables(spark, root)
    return profiles.full_posting_profiles(t.job_postings, t.job_skills, t.job_industries, t.companies, t.skill_names, t.industry_names)


def posting_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Spans of constant daily postings per seniority category; a new one starts where the level shifted."""
    return trend_breaks.posting_trend_breaks(rolling_7day_postings(spark, root))


def missed_tech_title_terms(spark: SparkSession, root: str, code: str = "IT") -> DataFrame:
    """Title words typical of postings that ask for IT skills but that the tech-title rule doesn't know."""
    return title_terms.missed_tech_title_terms(clean_postings(spark, root), Tables(spark, root).job_skills, code)


def postings_layout_by_day_and_company(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Write the unified postings so that one day and one company each lie in few files; the files' ranges."""
    table = two_way_layout.replace_laid_out(
        unified_jobs(spark, root), f"{run_folder(spark, 'postings_by_day_and_company')}/postings", "posted_date", "company_name", files)
    return two_way_layout.file_ranges(table, "posted_date", "company_name").withColumnsRenamed(
        {"first_name": "first_company", "last_name": "last_company"})
