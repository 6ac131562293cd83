"""How postings ended, and what that says about the possible-ghost rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.scalars import count_where, days_between, epoch_millis_to_date, percent
from hirescope.plans.models import UNIFIED_JOBS_SQL, ghost_eligible, tech_with_known_seniority

#: Days that a posting is listed in full.
LISTING_WINDOW = 30


def latest_outcomes(closures: DataFrame) -> DataFrame:
    """(job_id, closed_time, close_reason) of each posting's last closure; of
    several reasons given at that time the smallest counts."""
    at_time = closures.groupBy("job_id", "closed_time").agg(F.min("close_reason").alias("close_reason"))
    return at_time.groupBy("job_id").agg(
        F.max("closed_time").alias("closed_time"), F.max_by("close_reason", "closed_time").alias("close_reason"))


def _closed_for_a_reason(jobs: DataFrame, closures: DataFrame) -> DataFrame:
    known = latest_outcomes(closures).where("close_reason IS NOT NULL")
    return ghost_eligible(jobs).join(known, "job_id")


def unfilled_ghost_postings(
    jobs: DataFrame, closures: DataFrame, min_applicants: int = rules.GHOST_MIN_APPLICANTS, min_postings: int = rules.MIN_COMPANY_POSTINGS,
) -> DataFrame:
    """Per company, tech postings in high demand that were listed in full and
    still expired without a hire."""
    high = F.col("applicant_count") >= min_applicants
    listed = days_between(epoch_millis_to_date("closed_time"), "posted_date")
    ghost = high & (F.col("close_reason") == "expired") & (listed >= LISTING_WINDOW)
    grouped = _closed_for_a_reason(jobs, closures).groupBy("company_name").agg(
        F.count("*").alias("closed_postings"), count_where(high).alias("high_demand_postings"), count_where(ghost).alias("unfilled_ghosts"))
    return grouped.where(F.col("closed_postings") >= min_postings).withColumn(
        "unfilled_ghost_pct", percent("unfilled_ghosts", "closed_postings"))


def ghost_rule_backtest(jobs: DataFrame, closures: DataFrame, rule: int = rules.GHOST_MIN_APPLICANTS) -> DataFrame:
    """Precision and recall of every applicant threshold, and of the one in use,
    in finding postings that expired unfilled."""
    counted = _closed_for_a_reason(jobs, closures).groupBy(F.col("applicant_count").cast("long").alias("min_applicants")).agg(
        F.count("*").alias("n"), count_where(F.col("close_reason") == "expired").cast("long").alias("unfilled"))
    in_use = jobs.sparkSession.range(1).select(F.lit(rule).cast("long").alias("min_applicants"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("unfilled"))
    counted = counted.unionByName(in_use).groupBy("min_applicants").agg(F.sum("n").alias("n"), F.sum("unfilled").alias("unfilled"))
    # One row per distinct applicant count, however many postings there are.
    from_here = Window.orderBy(F.col("min_applicants").desc())
    summed = counted.select(
        "min_applicants", F.sum("n").over(from_here).alias("flagged"), F.sum("unfilled").over(from_here).alias("unfilled_flagged"),
        F.sum("unfilled").over(Window.partitionBy()).alias("_all"))
    return summed.select(
        "min_applicants", "flagged", "unfilled_flagged", F.try_divide("unfilled_flagged", "flagged").alias("precision"),
        F.try_divide("unfilled_flagged", "_all").alias("recall"))


def time_to_fill_curve(jobs: DataFrame, closures: DataFrame) -> DataFrame:
    """Share of tech postings still unfilled after each number of days, per
    seniority category, by the Kaplan-Meier estimate: postings that are open or
    closed otherwise count for as long as they were seen unfilled."""
    postings = jobs.where("is_tech_role").select("job_id", "posted_date", "seniority_category").distinct()
    last_seen = closures.agg(F.max(epoch_millis_to_date("closed_time"))).scalar()
    seen = postings.join(latest_outcomes(closures), "job_id", "left").withColumn(
        "day", days_between(F.coalesce(epoch_millis_to_date("closed_time"), last_seen), "posted_date").cast("long")).where("day >= 0")
    # From here on there is one row per category and day.
    days = seen.groupBy("seniority_category", "day").agg(F.count("*").alias("n"), count_where(F.col("close_reason") == "filled").cast("long").alias("filled"))
    later = Window.partitionBy("seniority_category").orderBy(F.col("day").desc())
    at_risk = days.withColumn("at_risk", F.sum("n").over(later)).where("filled > 0")
    so_far = Window.partitionBy("seniority_category").orderBy("day")
    left = F.product(1 - F.col("filled") / F.col("at_risk")).over(so_far)
    return at_risk.select("seniority_category", "day", "at_risk", "filled", left.alias("unfilled_share"))


def open_postings_by_day(jobs: DataFrame, closures: DataFrame) -> DataFrame:
    """Per seniority category, on each day on which tech postings open or close,
    how many do and how many stand open at its end.

    A posting opens on its earliest posting date and closes with its last
    closure; one that would close before it opens is left out. Openings and
    closings are counted per day first, so the running sums cover days, not
    postings, and no day without events is made.
    """
    opened = tech_with_known_seniority(jobs).groupBy("job_id", "seniority_category").agg(F.min("posted_date").alias("opened"))
    spans = opened.join(latest_outcomes(closures).select("job_id", epoch_millis_to_date("closed_time").alias("closed")), "job_id", "left")
    spans = spans.where("closed IS NULL OR closed >= opened")
    event = lambda day, opens: F.struct(F.col(day).alias("day"), F.lit(opens).alias("opened"), F.lit(1 - opens).alias("closed"))
    events = spans.select("seniority_category", F.inline(F.array(event("opened", 1), event("closed", 0)))).where("day IS NOT NULL")
    daily = events.groupBy("seniority_category", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("seniority_category").orderBy("day")
    return daily.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def posting_version_history(postings: DataFrame) -> DataFrame:
    """Every listed version of each posting with the time it was replaced.

    A version is one (job_id, listed_time). Where records of a version differ,
    one of them is taken as a whole.
    """
    others = [c for c in postings.columns if c not in ("job_id", "listed_time")]
    versions = postings.groupBy("job_id", "listed_time").agg(F.max(F.struct(*others)).alias("_record"))
    by_time = Window.partitionBy("job_id").orderBy("listed_time")
    following = F.lead("listed_time").over(by_time)
    numbered = versions.select(
        "job_id", "listed_time", "_record.*", F.row_number().over(by_time).cast("long").alias("version"), following.alias("next_listed_time"))
    return numbered.select(*postings.columns, "version", "next_listed_time", F.col("next_listed_time").isNull().alias("is_current"))


def postings_as_of(history: DataFrame, moment: float) -> DataFrame:
    """The version of each posting that held at ``moment`` (epoch milliseconds)."""
    return history.where((F.col("listed_time") <= moment) & (F.col("next_listed_time").isNull() | (F.col("next_listed_time") > moment)))


# --- DuckDB statements of the same questions over the raw tables, used to test the reports ---

LATEST_OUTCOMES_SQL = """
SELECT job_id, closed_time, min(close_reason) AS close_reason, CAST(epoch_ms(CAST(closed_time AS BIGINT)) AS DATE) AS closed_date
FROM posting_closures WHERE (job_id, closed_time) IN (SELECT (job_id, max(closed_time)) FROM posting_closures GROUP BY job_id)
GROUP BY job_id, closed_time
"""

_CLOSED_SQL = f"""
SELECT * FROM ({UNIFIED_JOBS_SQL}) JOIN ({LATEST_OUTCOMES_SQL}) USING (job_id)
WHERE is_tech_role AND data_source = '{rules.DATA_SOURCE}' AND applicant_count IS NOT NULL AND close_reason IS NOT NULL
"""

UNFILLED_GHOST_POSTINGS_SQL = f"""
SELECT company_name, count(*) AS closed_postings, count(*) FILTER (WHERE applicant_count >= 50) AS high_demand_postings,
       count(*) FILTER (WHERE applicant_count >= 50 AND close_reason = 'expired' AND closed_date - posted_date >= 30) AS unfilled_ghosts,
       round(count(*) FILTER (WHERE applicant_count >= 50 AND close_reason = 'expired' AND closed_date - posted_date >= 30)
             / count(*) * 100, 1) AS unfilled_ghost_pct
FROM ({_CLOSED_SQL}) GROUP BY company_name HAVING count(*) >= 2
"""

GHOST_RULE_BACKTEST_SQL = f"""
WITH c AS ({_CLOSED_SQL}), t AS (SELECT CAST(applicant_count AS BIGINT) AS least FROM c UNION SELECT 50)
SELECT least AS min_applicants, count(c.job_id) AS flagged, count(*) FILTER (WHERE close_reason = 'expired') AS unfilled_flagged,
       count(*) FILTER (WHERE close_reason = 'expired') / nullif(count(c.job_id), 0) AS precision,
       count(*) FILTER (WHERE close_reason = 'expired') / nullif((SELECT count(*) FROM c WHERE close_reason = 'expired'), 0) AS recall
FROM t LEFT JOIN c ON c.applicant_count >= t.least GROUP BY least
"""

TIME_TO_FILL_CURVE_SQL = f"""
WITH p AS (SELECT DISTINCT job_id, posted_date, seniority_category FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     d AS (SELECT seniority_category, close_reason,
                  coalesce(closed_date, (SELECT max(closed_date) FROM ({LATEST_OUTCOMES_SQL}))) - posted_date AS day
           FROM p LEFT JOIN ({LATEST_OUTCOMES_SQL}) USING (job_id)),
     f AS (SELECT seniority_category, day, count(*) AS filled FROM d WHERE day >= 0 AND close_reason = 'filled' GROUP BY ALL),
     r AS (SELECT f.seniority_category, f.day, f.filled, count(*) AS at_risk FROM f JOIN d
           ON d.seniority_category = f.seniority_category AND d.day >= f.day GROUP BY ALL)
SELECT seniority_category, CAST(day AS BIGINT) AS day, at_risk, filled,
       product(1 - filled / at_risk) OVER (PARTITION BY seniority_category ORDER BY day) AS unfilled_share
FROM r
"""


POSTING_OUTCOMES_SQL = """
WITH closed AS (SELECT DISTINCT job_id, closed_time, close_reason FROM posting_closures),
last AS (SELECT job_id, count(*) AS closures, max(closed_time) AS closed_time FROM closed GROUP BY job_id),
listed AS (SELECT job_id, count(*) AS listings FROM job_postings GROUP BY job_id)
SELECT job_id, listings, coalesce(any_value(closures), 0) AS closures, any_value(last.closed_time) AS closed_time, min(close_reason) AS close_reason
FROM listed LEFT JOIN last USING (job_id) LEFT JOIN closed USING (job_id, closed_time)
GROUP BY job_id, listings
"""

OPEN_POSTINGS_BY_DAY_SQL = f"""
WITH ended AS (SELECT job_id, CAST(epoch_ms(CAST(max(closed_time) AS BIGINT)) AS DATE) AS closed FROM posting_closures GROUP BY job_id),
spans AS (
  SELECT seniority_category, min(posted_date) AS opened, any_value(closed) AS closed
  FROM ({UNIFIED_JOBS_SQL}) LEFT JOIN ended USING (job_id)
  WHERE is_tech_role AND seniority_category <> 'Unknown' GROUP BY job_id, seniority_category HAVING any_value(closed) IS NULL OR any_value(closed) >= min(posted_date)),
days AS (SELECT seniority_category, opened AS day FROM spans UNION SELECT seniority_category, closed FROM spans WHERE closed IS NOT NULL)
SELECT d.seniority_category, d.day, count_if(s.opened = d.day) AS opened, count_if(s.closed = d.day) AS closed,
       count_if(s.opened <= d.day AND (s.closed IS NULL OR s.closed > d.day)) AS open_at_end
FROM days d JOIN spans s USING (seniority_category) GROUP BY d.seniority_category, d.day
"""
