"""Dashboard tiles, published findings and trend reports over the models.

Reports over ``seniority_trends`` work on a mart whose size is bounded by
days x categories, so their windows and calendars stay small however large
the postings grow. Reports over postings aggregate first and only then apply
windows or ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.classify import map_categories, threshold_flag
from hirescope.functions.scalars import count_where, month_start, percent, rounded_mean, week_start
from hirescope.functions.text import contains_any, matched_terms, trimmed_lower
from hirescope.operators.relational import top_k, with_grand_total
from hirescope.plans.models import (
    CLEAN_POSTINGS_SQL,
    ENTRY_LEVEL_COMPETITION_SQL,
    GHOST_POSTINGS_SQL,
    SENIORITY_TRENDS_SQL,
    UNIFIED_JOBS_SQL,
    _sql_category,
    _sql_terms,
    ghost_eligible,
)


# --- dashboard tiles -------------------------------------------------------

def daily_postings_by_seniority(trends: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Tech postings per day and seniority category in an inclusive date range
    (either end may be open), summed over data sources."""
    rows = trends
    if start_date is not None:
        rows = rows.where(F.col("posted_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(F.col("posted_date") <= F.lit(end_date).cast("date"))
    return rows.groupBy("posted_date", "seniority_category").agg(F.sum("job_count").cast("long").alias("postings"))


def seniority_distribution(trends: DataFrame) -> DataFrame:
    """Postings per seniority category and the category's percentage of all,
    recomputed from counts rather than from rounded shares."""
    per = trends.groupBy("seniority_category").agg(F.sum("job_count").cast("long").alias("postings"))
    return with_grand_total(per, "postings", "_total").select(
        "seniority_category", "postings", percent("postings", "_total", 1).alias("pct")
    )


def ghost_rate_ranking(ghost: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with the highest possible-ghost rate."""
    order = [F.col("ghost_pct").desc(), F.col("company_name").asc_nulls_last()]
    return top_k(ghost, order, k).select(
        "rank", "company_name", "ghost_pct", "ghost_posting_count", "total_tech_postings"
    )


def entry_competition_ranking(entry: DataFrame, k: int = 10) -> DataFrame:
    """The k companies whose entry-level tech postings draw the most applicants."""
    order = [F.col("avg_applicants").desc(), F.col("company_name").asc_nulls_last()]
    return top_k(entry, order, k).select(
        "rank", "company_name", "avg_applicants", "entry_level_postings", "remote_pct"
    )


# --- published findings ----------------------------------------------------

def peak_day_mix(trends: DataFrame) -> DataFrame:
    """The busiest day (earliest on ties), its total and its Mid-to-Entry ratio."""
    days = trends.groupBy("posted_date").agg(
        F.sum("job_count").cast("long").alias("postings"),
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.ENTRY_LEVEL, F.col("job_count"))), F.lit(0))
        .cast("long").alias("entry_postings"),
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.MID_LEVEL, F.col("job_count"))), F.lit(0))
        .cast("long").alias("mid_postings"),
    )
    peak = days.orderBy(F.col("postings").desc(), F.col("posted_date").asc()).limit(1)
    return peak.select(
        F.col("posted_date").alias("peak_date"),
        "postings",
        "entry_postings",
        "mid_postings",
        F.try_divide(F.col("mid_postings").cast("double"), F.col("entry_postings").cast("double"))
        .alias("mid_to_entry_ratio"),
    )


def overall_ghost_rate(jobs: DataFrame, min_applicants: int = rules.GHOST_MIN_APPLICANTS) -> DataFrame:
    """Flagged over eligible tech postings, single-posting companies included."""
    return ghost_eligible(jobs).agg(
        F.count(F.lit(1)).alias("eligible_postings"),
        count_where(threshold_flag("applicant_count", min_applicants)).alias("ghost_postings"),
    ).select("eligible_postings", "ghost_postings", percent("ghost_postings", "eligible_postings").alias("ghost_pct"))


def tech_role_coverage(raw: DataFrame, include=rules.TECH_INCLUDE_TERMS, exclude=rules.TECH_EXCLUDE_TERMS) -> DataFrame:
    """One-row funnel from raw postings to tech postings, in a single scan.

    Cleaning keeps rows with a title and a label, unification further needs
    a listing date and never fans out, so every stage is a conditional count.
    """
    from hirescope.functions.classify import keyword_classify
    from hirescope.functions.scalars import epoch_millis_to_date

    kept = F.col("title").isNotNull() & F.col("formatted_experience_level").isNotNull()
    dated = kept & epoch_millis_to_date("original_listed_time").isNotNull()
    tech = kept & keyword_classify("title", include, exclude)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_postings"),
        count_where(kept).alias("clean_postings"),
        count_where(dated).alias("unified_postings"),
        count_where(tech).alias("tech_postings"),
    )
    return counts.select(
        "raw_postings", "clean_postings", "unified_postings", "tech_postings",
        percent("tech_postings", "raw_postings").alias("tech_pct"),
    )


def experience_label_profile(raw: DataFrame) -> DataFrame:
    """Raw postings per raw experience label with its seniority category."""
    per = raw.groupBy(F.col("formatted_experience_level").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    return with_grand_total(per, "postings", "_total").select(
        "raw_label",
        "postings",
        F.when(F.col("raw_label").isNotNull(), map_categories("raw_label")).alias("seniority_category"),
        percent("postings", "_total").alias("pct_of_raw"),
    )


def tech_title_classification(raw: DataFrame, include=rules.TECH_INCLUDE_TERMS, exclude=rules.TECH_EXCLUDE_TERMS) -> DataFrame:
    """Every distinct raw title with its row count, the include and exclude
    terms it hits and the resulting tech flag. Titles are counted first, so
    the term matching runs once per distinct title."""
    titles = raw.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("postings"))
    lowered = F.lower(F.col("title"))
    hits = titles.select(
        "title", "postings",
        matched_terms(lowered, include).alias("matched_include"),
        matched_terms(lowered, exclude).alias("matched_exclude"),
    )
    return hits.select(
        "title", "postings",
        ((F.size("matched_include") > 0) & (F.size("matched_exclude") == 0)).alias("is_tech_role"),
        "matched_include", "matched_exclude",
    )


# --- trends over the seniority mart ----------------------------------------

def seniority_share_within_day(trends: DataFrame) -> DataFrame:
    """Each category's share of its day's tech postings."""
    per = trends.groupBy("posted_date", "seniority_category").agg(F.sum("job_count").cast("long").alias("postings"))
    day = Window.partitionBy("posted_date")
    return per.select(
        "posted_date", "seniority_category", "postings",
        F.sum("postings").over(day).cast("long").alias("day_postings"),
    ).withColumn("day_share_pct", percent("postings", "day_postings", 2))


def weekly_seniority_trend(trends: DataFrame) -> DataFrame:
    """Weekly postings per category with the change against the week before."""
    weekly = trends.groupBy(week_start("posted_date").alias("week_start"), "seniority_category").agg(
        F.sum("job_count").cast("long").alias("postings")
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "seniority_category",
        F.col("postings").alias("prev_week_postings"),
    )
    joined = weekly.join(prev, ["week_start", "seniority_category"], "left")
    prev_n = F.coalesce(F.col("prev_week_postings"), F.lit(0)).cast("long")
    return joined.select(
        "week_start", "seniority_category", "postings", prev_n.alias("prev_week_postings"),
        percent(F.col("postings") - prev_n, prev_n).alias("change_pct"),
    )


def rolling_7day_postings(trends: DataFrame) -> DataFrame:
    """Trailing seven-day postings per category on every day of the covered
    span, with days without postings filled with zero.

    The calendar is built from one aggregate row (span bounds and the set of
    categories, at most a handful), so no join is needed to cross them.
    """
    bounds = trends.agg(
        F.min("posted_date").alias("lo"), F.max("posted_date").alias("hi"),
        F.array_sort(F.collect_set("seniority_category")).alias("cats"),
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("posted_date"), "cats").select(
        "posted_date", F.explode("cats").alias("seniority_category")
    )
    daily = trends.groupBy("posted_date", "seniority_category").agg(F.sum("job_count").alias("_n"))
    filled = calendar.join(daily, ["posted_date", "seniority_category"], "left").select(
        "posted_date", "seniority_category", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("daily_postings")
    )
    trailing = Window.partitionBy("seniority_category").orderBy("posted_date").rowsBetween(-6, 0)
    return filled.withColumn("rolling_7d_postings", F.sum("daily_postings").over(trailing).cast("long"))


# --- reports over cleaned and unified postings ------------------------------

def _tech(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_tech_role"))


def company_posting_leaderboard(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most cleaned tech postings and their
    entry-level share."""
    per = _tech(clean).where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        count_where(F.col("seniority_category") == rules.ENTRY_LEVEL).alias("entry_postings"),
    ).withColumn("entry_pct", percent("entry_postings", "postings"))
    order = [F.col("postings").desc(), F.col("company_name").asc()]
    return top_k(per, order, k).select("rank", "company_name", "postings", "entry_postings", "entry_pct")


def days_listed_distribution(jobs: DataFrame) -> DataFrame:
    """Listing durations of tech postings in buckets, per seniority category."""
    d = F.col("days_listed")
    bucket = None
    for label, lo, hi in rules.DAYS_LISTED_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    per = _tech(jobs).where(d.isNotNull()).groupBy("seniority_category", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    cat = Window.partitionBy("seniority_category")
    return per.withColumn("pct_of_category", percent(F.col("postings"), F.sum("postings").over(cat)))


def ghost_rate_by_week(jobs: DataFrame, min_applicants: int = rules.GHOST_MIN_APPLICANTS) -> DataFrame:
    """Weekly possible-ghost rate among eligible tech postings."""
    return ghost_eligible(jobs).groupBy(week_start("posted_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("eligible_postings"),
        count_where(threshold_flag("applicant_count", min_applicants)).alias("ghost_postings"),
    ).withColumn("ghost_pct", percent("ghost_postings", "eligible_postings"))


def _title_level(lowered: Column) -> Column:
    return F.when(contains_any(lowered, rules.SENIOR_TITLE_TERMS), F.lit("senior")).when(
        contains_any(lowered, rules.JUNIOR_TITLE_TERMS), F.lit("junior")
    )


def title_level_mismatch(clean: DataFrame) -> DataFrame:
    """Tech postings whose title wording contradicts their experience label."""
    rows = _tech(clean).select(
        _title_level(F.lower(F.col("job_title"))).alias("title_level"), "seniority_category", "company_name"
    )
    mismatch = ((F.col("title_level") == "senior") & (F.col("seniority_category") == rules.ENTRY_LEVEL)) | (
        (F.col("title_level") == "junior") & F.col("seniority_category").isin(rules.MID_LEVEL, rules.SENIOR_LEVEL)
    )
    return rows.where(mismatch).groupBy("title_level", "seniority_category").agg(
        F.count(F.lit(1)).alias("postings"), F.countDistinct("company_name").alias("companies")
    )


def company_seniority_mix(clean: DataFrame) -> DataFrame:
    """One row per company with its tech postings split by seniority category."""
    cat = F.col("seniority_category")
    per = _tech(clean).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(cat == rules.ENTRY_LEVEL).alias("entry_level"),
        count_where(cat == rules.MID_LEVEL).alias("mid_level"),
        count_where(cat == rules.SENIOR_LEVEL).alias("senior_level"),
        count_where(cat == rules.UNKNOWN_LEVEL).alias("unknown_level"),
    )
    known = F.col("entry_level") + F.col("mid_level") + F.col("senior_level")
    return per.select(
        "company_name", "total", "entry_level", "mid_level", "senior_level", "unknown_level",
        percent(F.col("entry_level"), known).alias("entry_share_pct"),
    )


def views_to_applies_conversion(clean: DataFrame, min_postings: int = 5) -> DataFrame:
    """Per company, the share of tech posting views that became applications."""
    rows = _tech(clean).where(F.col("listing_views").isNotNull() & F.col("applicant_count").isNotNull())
    per = rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("listing_views").cast("long").alias("total_views"),
        F.sum("applicant_count").cast("long").alias("total_applicants"),
    )
    return per.where((F.col("postings") >= min_postings) & (F.col("total_views") > 0)).withColumn(
        "apply_rate_pct", percent("total_applicants", "total_views", 2)
    )


# A stated experience requirement: digits, an optional '+', spaces, 'year'.
EXPERIENCE_REQUIREMENT = r"([0-9]+)\+? +[Yy][Ee][Aa][Rr]"


def required_years(description: Column | str) -> Column:
    """Largest number of years a description demands, NULL when none."""
    d = F.col(description) if isinstance(description, str) else description
    found = F.regexp_extract_all(d, F.lit(EXPERIENCE_REQUIREMENT), 1)
    years = F.transform(found, lambda x: x.try_cast("long"))
    return F.when(F.size(years) > 0, F.array_max(years))


def entry_roles_requiring_experience(clean: DataFrame, minimum_years: int = 2) -> DataFrame:
    """Entry-level tech postings whose description asks for years of experience."""
    rows = _tech(clean).where(F.col("seniority_category") == rules.ENTRY_LEVEL).select(
        "job_id", "company_name", "job_title", required_years("job_description").alias("required_years")
    )
    return rows.where(F.col("required_years") >= minimum_years)


def monthly_company_hiring(clean: DataFrame) -> DataFrame:
    """Tech postings per company and month with the change against the month
    before. The window runs over one row per company and month, so even a
    company that posts a large share of all rows has only a few rows in it."""
    per = _tech(clean).where(F.col("posted_date").isNotNull()).groupBy(
        "company_name", month_start("posted_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("postings"))
    w = Window.partitionBy("company_name").orderBy("month")
    prev_month, prev_n = F.lag("month").over(w), F.lag("postings").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), prev_n).otherwise(F.lit(0)).cast("long")
    return per.select("company_name", "month", "postings", prev.alias("prev_month_postings")).withColumn(
        "change", F.col("postings") - F.col("prev_month_postings")
    )


def new_company_cohorts(clean: DataFrame) -> DataFrame:
    """Companies posting for the first time each week and all their postings."""
    per = clean.where(F.col("company_name").isNotNull() & F.col("posted_date").isNotNull()).groupBy(
        "company_name"
    ).agg(F.min("posted_date").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return per.groupBy(week_start("_first").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_companies"), F.sum("_n").cast("long").alias("their_postings")
    )


def work_type_remote_share(clean: DataFrame) -> DataFrame:
    """Remote share and mean views of tech postings per work type and category."""
    return _tech(clean).groupBy("work_type", "seniority_category").agg(
        F.count(F.lit(1)).alias("postings"),
        count_where(F.col("is_remote").eqNullSafe(F.lit(True))).alias("remote_postings"),
        rounded_mean("listing_views").alias("avg_views"),
    ).select(
        "work_type", "seniority_category", "postings", "remote_postings",
        percent("remote_postings", "postings").alias("remote_pct"), "avg_views",
    )


def us_state(location: Column | str) -> Column:
    """Two upper-case letters after the last ', ' of a location, else NULL."""
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.substring_index(loc, ", ", -1)
    return F.when(loc.contains(", ") & tail.rlike(r"\A[A-Z]{2}\z"), tail)


def state_entry_share(clean: DataFrame) -> DataFrame:
    """Entry-level share of tech postings of known seniority per US state."""
    rows = _tech(clean).where(F.col("seniority_category") != rules.UNKNOWN_LEVEL)
    return rows.groupBy(us_state("location").alias("state")).agg(
        F.count(F.lit(1)).alias("postings"),
        count_where(F.col("seniority_category") == rules.ENTRY_LEVEL).alias("entry_postings"),
    ).withColumn("entry_pct", percent("entry_postings", "postings"))


def skill_count_by_seniority(jobs: DataFrame) -> DataFrame:
    """How many skills tech postings list, per seniority category, with the
    exact lower median (the value at position ceil(n/2))."""
    return _tech(jobs).groupBy("seniority_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.round(F.avg(F.col("skill_count").cast("double")), 2).alias("avg_skill_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY skill_count)").cast("long").alias("median_skill_count"),
        count_where(F.col("skill_count") == 0).alias("postings_without_skills"),
    )


# --- DuckDB statements of the same questions over the raw tables, used to test the reports ---


_WEEK = "CAST(date_trunc('week', {}) AS DATE)"
# Unicode white space, spelled out so DuckDB trims the same set as Spark.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip_lower(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"

DAILY_POSTINGS_BY_SENIORITY_SQL = f"""
SELECT posted_date, seniority_category, CAST(sum(job_count) AS BIGINT) AS postings
FROM ({SENIORITY_TRENDS_SQL}) GROUP BY ALL
"""

SENIORITY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT seniority_category, CAST(sum(job_count) AS BIGINT) AS postings
           FROM ({SENIORITY_TRENDS_SQL}) GROUP BY ALL)
SELECT seniority_category, postings, round(postings / (SELECT sum(postings) FROM c) * 100, 1) AS pct FROM c
"""

GHOST_RATE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ghost_pct DESC, company_name ASC NULLS LAST) AS BIGINT) AS rank,
       company_name, ghost_pct, ghost_posting_count, total_tech_postings
FROM ({GHOST_POSTINGS_SQL}) ORDER BY rank LIMIT 10
"""

ENTRY_COMPETITION_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_applicants DESC, company_name ASC NULLS LAST) AS BIGINT) AS rank,
       company_name, avg_applicants, entry_level_postings, remote_pct
FROM ({ENTRY_LEVEL_COMPETITION_SQL}) ORDER BY rank LIMIT 10
"""

PEAK_DAY_MIX_SQL = f"""
WITH d AS (SELECT posted_date, CAST(sum(job_count) AS BIGINT) AS postings,
                  CAST(coalesce(sum(job_count) FILTER (WHERE seniority_category = 'Entry Level'), 0) AS BIGINT) AS e,
                  CAST(coalesce(sum(job_count) FILTER (WHERE seniority_category = 'Mid Level'), 0) AS BIGINT) AS m
           FROM ({SENIORITY_TRENDS_SQL}) GROUP BY posted_date)
SELECT posted_date AS peak_date, postings, e AS entry_postings, m AS mid_postings,
       CASE WHEN e = 0 THEN NULL ELSE m / e END AS mid_to_entry_ratio
FROM d ORDER BY postings DESC, posted_date LIMIT 1
"""

OVERALL_GHOST_RATE_SQL = f"""
SELECT count(*) AS eligible_postings, count(*) FILTER (WHERE applicant_count >= 50) AS ghost_postings,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round(count(*) FILTER (WHERE applicant_count >= 50) / count(*) * 100, 1) END AS ghost_pct
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND data_source = '{rules.DATA_SOURCE}' AND applicant_count IS NOT NULL
"""

TECH_ROLE_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM job_postings) AS raw_postings,
       (SELECT count(*) FROM ({CLEAN_POSTINGS_SQL})) AS clean_postings,
       (SELECT count(*) FROM ({UNIFIED_JOBS_SQL})) AS unified_postings,
       (SELECT count(*) FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role) AS tech_postings,
       round((SELECT count(*) FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role)
             / nullif((SELECT count(*) FROM job_postings), 0) * 100, 1) AS tech_pct
"""

EXPERIENCE_LABEL_PROFILE_SQL = f"""
SELECT formatted_experience_level AS raw_label, count(*) AS postings,
       CASE WHEN formatted_experience_level IS NULL THEN NULL
            ELSE {_sql_category('formatted_experience_level')} END AS seniority_category,
       round(count(*) / (SELECT count(*) FROM job_postings) * 100, 1) AS pct_of_raw
FROM job_postings GROUP BY formatted_experience_level
"""

SENIORITY_SHARE_WITHIN_DAY_SQL = f"""
WITH p AS (SELECT posted_date, seniority_category, CAST(sum(job_count) AS BIGINT) AS postings
           FROM ({SENIORITY_TRENDS_SQL}) GROUP BY ALL)
SELECT posted_date, seniority_category, postings,
       CAST(sum(postings) OVER (PARTITION BY posted_date) AS BIGINT) AS day_postings,
       round(postings / sum(postings) OVER (PARTITION BY posted_date) * 100, 2) AS day_share_pct
FROM p
"""

WEEKLY_SENIORITY_TREND_SQL = f"""
WITH w AS (SELECT {_WEEK.format('posted_date')} AS week_start, seniority_category,
                  CAST(sum(job_count) AS BIGINT) AS postings
           FROM ({SENIORITY_TRENDS_SQL}) GROUP BY ALL)
SELECT a.week_start, a.seniority_category, a.postings, coalesce(b.postings, 0) AS prev_week_postings,
       CASE WHEN coalesce(b.postings, 0) = 0 THEN NULL
            ELSE round((a.postings - b.postings) / b.postings * 100, 1) END AS change_pct
FROM w a LEFT JOIN w b ON b.seniority_category = a.seniority_category AND b.week_start = a.week_start - 7
"""

ROLLING_7DAY_POSTINGS_SQL = f"""
WITH t AS ({SENIORITY_TRENDS_SQL}),
     cal AS (SELECT CAST(d AS DATE) AS posted_date, c.seniority_category
             FROM range((SELECT min(posted_date) FROM t), (SELECT max(posted_date) FROM t) + 1, INTERVAL 1 DAY) r(d),
                  (SELECT DISTINCT seniority_category FROM t) c),
     f AS (SELECT cal.posted_date, cal.seniority_category,
                  CAST(coalesce((SELECT sum(job_count) FROM t WHERE t.posted_date = cal.posted_date
                                 AND t.seniority_category = cal.seniority_category), 0) AS BIGINT) AS daily_postings
           FROM cal)
SELECT posted_date, seniority_category, daily_postings,
       CAST(sum(daily_postings) OVER (PARTITION BY seniority_category ORDER BY posted_date
                                      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d_postings
FROM f
"""

COMPANY_POSTING_LEADERBOARD_SQL = f"""
WITH c AS (SELECT company_name, count(*) AS postings,
                  count(*) FILTER (WHERE seniority_category = 'Entry Level') AS entry_postings
           FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role AND company_name IS NOT NULL GROUP BY company_name)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS BIGINT) AS rank, company_name, postings,
       entry_postings, round(entry_postings / postings * 100, 1) AS entry_pct
FROM c ORDER BY rank LIMIT 20
"""

DAYS_LISTED_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT seniority_category,
                  CASE WHEN days_listed < 0 THEN '<0' WHEN days_listed <= 7 THEN '0-7'
                       WHEN days_listed <= 14 THEN '8-14' WHEN days_listed <= 30 THEN '15-30'
                       WHEN days_listed <= 60 THEN '31-60' WHEN days_listed <= 90 THEN '61-90' ELSE '>90' END AS bucket
           FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role AND days_listed IS NOT NULL)
SELECT seniority_category, bucket, postings,
       round(postings / sum(postings) OVER (PARTITION BY seniority_category) * 100, 1) AS pct_of_category
FROM (SELECT seniority_category, bucket, count(*) AS postings FROM b GROUP BY ALL)
"""

GHOST_RATE_BY_WEEK_SQL = f"""
SELECT {_WEEK.format('posted_date')} AS week_start, count(*) AS eligible_postings,
       count(*) FILTER (WHERE applicant_count >= 50) AS ghost_postings,
       round(count(*) FILTER (WHERE applicant_count >= 50) / count(*) * 100, 1) AS ghost_pct
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND data_source = '{rules.DATA_SOURCE}' AND applicant_count IS NOT NULL
GROUP BY ALL
"""

_SENIOR_SQL = " OR ".join(f"contains(lower(job_title), '{t}')" for t in rules.SENIOR_TITLE_TERMS)
_JUNIOR_SQL = " OR ".join(f"contains(lower(job_title), '{t}')" for t in rules.JUNIOR_TITLE_TERMS)

TITLE_LEVEL_MISMATCH_SQL = f"""
WITH t AS (SELECT CASE WHEN {_SENIOR_SQL} THEN 'senior' WHEN {_JUNIOR_SQL} THEN 'junior' END AS title_level,
                  seniority_category, company_name
           FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role)
SELECT title_level, seniority_category, count(*) AS postings, count(DISTINCT company_name) AS companies
FROM t
WHERE (title_level = 'senior' AND seniority_category = 'Entry Level')
   OR (title_level = 'junior' AND seniority_category IN ('Mid Level', 'Senior Level'))
GROUP BY ALL
"""

COMPANY_SENIORITY_MIX_SQL = f"""
SELECT company_name, count(*) AS total,
       count(*) FILTER (WHERE seniority_category = 'Entry Level') AS entry_level,
       count(*) FILTER (WHERE seniority_category = 'Mid Level') AS mid_level,
       count(*) FILTER (WHERE seniority_category = 'Senior Level') AS senior_level,
       count(*) FILTER (WHERE seniority_category = 'Unknown') AS unknown_level,
       round(count(*) FILTER (WHERE seniority_category = 'Entry Level')
             / nullif(count(*) FILTER (WHERE seniority_category <> 'Unknown'), 0) * 100, 1) AS entry_share_pct
FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role GROUP BY company_name
"""

VIEWS_TO_APPLIES_CONVERSION_SQL = f"""
SELECT company_name, count(*) AS postings, CAST(sum(listing_views) AS BIGINT) AS total_views,
       CAST(sum(applicant_count) AS BIGINT) AS total_applicants,
       round(sum(applicant_count) / sum(listing_views) * 100, 2) AS apply_rate_pct
FROM ({CLEAN_POSTINGS_SQL})
WHERE is_tech_role AND listing_views IS NOT NULL AND applicant_count IS NOT NULL
GROUP BY company_name HAVING count(*) >= 5 AND sum(listing_views) > 0
"""

ENTRY_ROLES_REQUIRING_EXPERIENCE_SQL = f"""
WITH r AS (SELECT job_id, company_name, job_title,
                  list_max(list_transform(regexp_extract_all(job_description, '([0-9]+)\\+? +[Yy][Ee][Aa][Rr]', 1),
                                          lambda x: TRY_CAST(x AS BIGINT))) AS required_years
           FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role AND seniority_category = 'Entry Level')
SELECT * FROM r WHERE required_years >= 2
"""

MONTHLY_COMPANY_HIRING_SQL = f"""
WITH m AS (SELECT company_name, CAST(date_trunc('month', posted_date) AS DATE) AS month, count(*) AS postings
           FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role AND posted_date IS NOT NULL GROUP BY ALL)
SELECT a.company_name, a.month, a.postings, coalesce(b.postings, 0) AS prev_month_postings,
       a.postings - coalesce(b.postings, 0) AS change
FROM m a LEFT JOIN m b ON b.company_name IS NOT DISTINCT FROM a.company_name
                      AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

NEW_COMPANY_COHORTS_SQL = f"""
WITH c AS (SELECT company_name, min(posted_date) AS first_date, count(*) AS n
           FROM ({CLEAN_POSTINGS_SQL}) WHERE company_name IS NOT NULL AND posted_date IS NOT NULL
           GROUP BY company_name)
SELECT {_WEEK.format('first_date')} AS week_start, count(*) AS new_companies, CAST(sum(n) AS BIGINT) AS their_postings
FROM c GROUP BY ALL
"""

WORK_TYPE_REMOTE_SHARE_SQL = f"""
SELECT work_type, seniority_category, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings,
       round(count(*) FILTER (WHERE is_remote) / count(*) * 100, 1) AS remote_pct,
       round(avg(listing_views), 1) AS avg_views
FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role GROUP BY ALL
"""

STATE_ENTRY_SHARE_SQL = f"""
WITH s AS (SELECT CASE WHEN contains(location, ', ')
                        AND regexp_full_match(split_part(location, ', ', -1), '[A-Z]{{2}}')
                       THEN split_part(location, ', ', -1) END AS state, seniority_category
           FROM ({CLEAN_POSTINGS_SQL}) WHERE is_tech_role AND seniority_category <> 'Unknown')
SELECT state, count(*) AS postings, count(*) FILTER (WHERE seniority_category = 'Entry Level') AS entry_postings,
       round(count(*) FILTER (WHERE seniority_category = 'Entry Level') / count(*) * 100, 1) AS entry_pct
FROM s GROUP BY state
"""

SKILL_COUNT_BY_SENIORITY_SQL = f"""
SELECT seniority_category, count(*) AS postings, round(avg(skill_count), 2) AS avg_skill_count,
       CAST(quantile_disc(skill_count, 0.5) AS BIGINT) AS median_skill_count,
       count(*) FILTER (WHERE skill_count = 0) AS postings_without_skills
FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role GROUP BY ALL
"""

TECH_TITLE_CLASSIFICATION_SQL = f"""
SELECT title, count(*) AS postings,
       coalesce(({_sql_terms(rules.TECH_INCLUDE_TERMS)}) AND NOT ({_sql_terms(rules.TECH_EXCLUDE_TERMS)}), false)
         AS is_tech_role,
       list_sort(list_filter([{', '.join(f"'{t}'" for t in sorted(rules.TECH_INCLUDE_TERMS))}],
                             lambda x: contains(lower(title), x))) AS matched_include,
       list_sort(list_filter([{', '.join(f"'{t}'" for t in sorted(rules.TECH_EXCLUDE_TERMS))}],
                             lambda x: contains(lower(title), x))) AS matched_exclude
FROM job_postings WHERE title IS NOT NULL GROUP BY title
"""


# --- competition normalized by listing time and repost cadence ---------------

def applicants_per_listing_day(jobs: DataFrame) -> DataFrame:
    """Per company and seniority category, applicants per day of listing for
    tech postings with a known applicant count and a positive listing span.

    Long listings gather more applicants; dividing by the days listed puts
    short and long listings on one scale.
    """
    rows = _tech(jobs).where(F.col("applicant_count").isNotNull() & (F.col("days_listed") > 0))
    per = rows.groupBy("company_name", "seniority_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("applicant_count").cast("long").alias("applicants"),
        F.sum("days_listed").cast("long").alias("listing_days"),
    )
    return per.withColumn(
        "applicants_per_day", F.round(F.col("applicants").cast("double") / F.col("listing_days").cast("double"), 2)
    )


def repost_cadence(clean: DataFrame) -> DataFrame:
    """How often a company reposts the same role (company, title and location,
    trimmed and lower-cased): the distinct job ids, the first and last first
    posting dates, and the mean days between consecutive reposts.

    The mean of consecutive gaps telescopes to (last - first) / (jobs - 1),
    so two partially aggregated ``groupBy`` steps give it without ordering
    the job ids of a role in one task.
    """
    keys = ["company_key", "title_key", "location_key"]
    rows = clean.where(F.col("company_name").isNotNull() & F.col("posted_date").isNotNull()).select(
        trimmed_lower("company_name").alias("company_key"),
        trimmed_lower("job_title").alias("title_key"),
        trimmed_lower("location").alias("location_key"),
        "job_id", "posted_date",
    )
    per_job = rows.groupBy(*keys, "job_id").agg(F.min("posted_date").alias("_first"))
    per_role = per_job.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("distinct_jobs"),
        F.min("_first").alias("first_posted"),
        F.max("_first").alias("last_posted"),
    ).where(F.col("distinct_jobs") >= 2)
    span = F.datediff("last_posted", "first_posted").cast("long")
    return per_role.select(
        *keys, "distinct_jobs", "first_posted", "last_posted", span.alias("span_days"),
        F.round(span.cast("double") / (F.col("distinct_jobs") - 1).cast("double"), 1).alias("avg_days_between"),
    )


APPLICANTS_PER_LISTING_DAY_SQL = f"""
SELECT company_name, seniority_category, count(*) AS postings, CAST(sum(applicant_count) AS BIGINT) AS applicants,
       CAST(sum(days_listed) AS BIGINT) AS listing_days,
       round(sum(applicant_count) / sum(days_listed), 2) AS applicants_per_day
FROM ({UNIFIED_JOBS_SQL})
WHERE is_tech_role AND applicant_count IS NOT NULL AND days_listed > 0
GROUP BY ALL
"""

REPOST_CADENCE_SQL = f"""
WITH r AS (SELECT {_sql_strip_lower('company_name')} AS company_key, {_sql_strip_lower('job_title')} AS title_key,
                  {_sql_strip_lower('location')} AS location_key, job_id, posted_date
           FROM ({CLEAN_POSTINGS_SQL}) WHERE company_name IS NOT NULL AND posted_date IS NOT NULL),
     j AS (SELECT company_key, title_key, location_key, job_id, min(posted_date) AS first_posted FROM r GROUP BY ALL),
     g AS (SELECT company_key, title_key, location_key, first_posted,
                  first_posted - lag(first_posted) OVER (PARTITION BY company_key, title_key, location_key
                                                          ORDER BY first_posted, job_id) AS gap
           FROM j)
SELECT company_key, title_key, location_key, count(*) AS distinct_jobs, min(first_posted) AS first_posted,
       max(first_posted) AS last_posted, CAST(max(first_posted) - min(first_posted) AS BIGINT) AS span_days,
       round(avg(gap), 1) AS avg_days_between
FROM g GROUP BY ALL HAVING count(*) >= 2
"""
