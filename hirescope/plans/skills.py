"""Skill-code normalization and skill demand across postings.

Skill links and postings both grow with the data and are joined on job id.
Postings are first reduced to one row per job id (with their row counts per
category), so a job id meets each of its distinct codes once and repeated
posting rows are weighted by count instead of multiplied in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.scalars import percent
from hirescope.functions.text import normalized_codes
from hirescope.workspace import materialize
from hirescope.plans.models import UNIFIED_JOBS_SQL


def skill_pieces(skills: DataFrame) -> DataFrame:
    """One row per normalized code piece of every skill link:
    (job_id, code); combined values split at ';', trimmed, upper-cased."""
    return skills.where(F.col("skill_abr").isNotNull()).select(
        "job_id", F.explode(normalized_codes("skill_abr")).alias("code")
    )


def job_codes(skills: DataFrame) -> DataFrame:
    """Distinct (job_id, code) pairs of normalized codes."""
    return skill_pieces(skills).where(F.col("job_id").isNotNull()).distinct()


def skill_code_normalization(skills: DataFrame, skill_names: DataFrame) -> DataFrame:
    """Every normalized code with its piece count, distinct postings, lookup
    name and whether the lookup knows it.

    The lookup is a fixed, small table; it is joined after the aggregate, when
    only one row per code is left.
    """
    per_code = skill_pieces(skills).groupBy("code").agg(
        F.count(F.lit(1)).alias("piece_rows"), F.countDistinct("job_id").alias("postings")
    )
    names = skill_names.select(F.col("skill_abr").alias("code"), "skill_name")
    return per_code.join(F.broadcast(names), "code", "left").select(
        "code", "piece_rows", "postings", "skill_name", F.col("skill_name").isNotNull().alias("known")
    )


def _postings_by_category_and_code(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """(seniority_category, code, postings, category_rows): tech posting rows
    of each category carrying each normalized code, and all tech rows of the
    category."""
    tech = jobs.where(F.col("is_tech_role"))
    # Read twice below (pairing and category totals): computed once.
    per_job = materialize(tech.groupBy("job_id", "seniority_category").agg(F.count(F.lit(1)).alias("_rows")))
    per_cat = per_job.groupBy("seniority_category").agg(F.sum("_rows").cast("long").alias("category_rows"))
    paired = per_job.join(job_codes(skills), "job_id")
    demand = paired.groupBy("seniority_category", "code").agg(F.sum("_rows").cast("long").alias("postings"))
    return demand.join(per_cat, "seniority_category")


def skill_demand_by_seniority(jobs: DataFrame, skills: DataFrame, skill_names: DataFrame) -> DataFrame:
    """How often tech postings of each seniority category carry each code."""
    names = skill_names.select(F.col("skill_abr").alias("code"), "skill_name")
    return (
        _postings_by_category_and_code(jobs, skills)
        .join(F.broadcast(names), "code", "left")
        .select(
            "seniority_category", F.col("code").alias("skill_abr"), "skill_name", "postings",
            percent("postings", "category_rows").alias("pct_of_category"),
        )
    )


def skill_gap_by_seniority(jobs: DataFrame, skills: DataFrame, skill_names: DataFrame) -> DataFrame:
    """Per skill code, the share of entry-level and of mid-level tech postings
    asking for it and the gap in percentage points (entry minus mid): skills
    that junior roles are asked for as often as experienced ones point to
    experience inflation.

    The pivot runs over one row per (category, code), a size bounded by the
    skill vocabulary.
    """
    rows = _postings_by_category_and_code(jobs, skills).where(
        F.col("seniority_category").isin(rules.ENTRY_LEVEL, rules.MID_LEVEL))
    share = F.col("postings").cast("double") / F.col("category_rows").cast("double") * F.lit(100.0)
    per_code = rows.groupBy("code").agg(
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.ENTRY_LEVEL, F.col("postings"))), F.lit(0))
        .cast("long").alias("entry_postings"),
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.MID_LEVEL, F.col("postings"))), F.lit(0))
        .cast("long").alias("mid_postings"),
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.ENTRY_LEVEL, share)), F.lit(0.0)).alias("_e"),
        F.coalesce(F.sum(F.when(F.col("seniority_category") == rules.MID_LEVEL, share)), F.lit(0.0)).alias("_m"),
    )
    names = skill_names.select(F.col("skill_abr").alias("code"), "skill_name")
    return per_code.join(F.broadcast(names), "code", "left").select(
        F.col("code").alias("skill_abr"), "skill_name",
        "entry_postings", F.round("_e", 1).alias("entry_pct"),
        "mid_postings", F.round("_m", 1).alias("mid_pct"),
        F.round(F.col("_e") - F.col("_m"), 1).alias("gap_pct_points"),
    )


def skill_pair_cooccurrence(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Pairs of codes asked for together on tech postings, with their lift.

    Pairs are formed inside one job id's distinct codes (a handful per
    posting); no pairs are formed across postings.
    """
    # Both are read more than once below (pairs, singles, total): computed once.
    tech_ids = materialize(jobs.where(F.col("is_tech_role")).select("job_id").distinct())
    codes = materialize(job_codes(skills).join(tech_ids, "job_id"))
    a, b = codes.alias("a"), codes.alias("b")
    pairs = a.join(b, (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.code") < F.col("b.code"))).select(
        F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")
    )
    both = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("jobs_both"))
    singles = codes.groupBy("code").agg(F.count(F.lit(1)).alias("_jobs"))
    total = tech_ids.agg(F.count(F.lit(1)).alias("_t"))
    sa = singles.select(F.col("code").alias("code_a"), F.col("_jobs").alias("jobs_a"))
    sb = singles.select(F.col("code").alias("code_b"), F.col("_jobs").alias("jobs_b"))
    out = both.join(sa, "code_a").join(sb, "code_b").join(F.broadcast(total), how="inner", on=F.lit(True))
    lift = F.col("jobs_both").cast("double") * F.col("_t").cast("double") / (
        F.col("jobs_a").cast("double") * F.col("jobs_b").cast("double")
    )
    return out.select("code_a", "code_b", "jobs_both", "jobs_a", "jobs_b", lift.alias("lift"))


def approx_top_skills(skills: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent normalized codes.

    Counts are exact: codes are counted with a partially aggregated
    ``groupBy``, which already meets the stated error bound (zero) at the cost
    of one shuffled row per code and map task; the ranking then keeps k rows
    per partition before the final merge.
    """
    from hirescope.operators.relational import top_k

    counts = skill_pieces(skills).groupBy("code").agg(F.count(F.lit(1)).alias("estimated_rows"))
    order = [F.col("estimated_rows").desc(), F.col("code").asc()]
    return top_k(counts, order, k).select("rank", "code", "estimated_rows")


# --- DuckDB statements of the same questions over the raw tables, used to test the reports ---


_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SKILL_PIECES_SQL = f"""
SELECT job_id, code FROM (
  SELECT job_id, upper(regexp_replace(unnest(string_split(skill_abr, ';')), '^{_WS}+|{_WS}+$', '', 'g')) AS code
  FROM job_skills WHERE skill_abr IS NOT NULL)
WHERE code <> ''
"""

SKILL_CODE_NORMALIZATION_SQL = f"""
SELECT p.code, count(*) AS piece_rows, count(DISTINCT p.job_id) AS postings, n.skill_name,
       n.skill_name IS NOT NULL AS known
FROM ({SKILL_PIECES_SQL}) p LEFT JOIN skill_names n ON n.skill_abr = p.code
GROUP BY p.code, n.skill_name
"""

SKILL_DEMAND_BY_SENIORITY_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     c AS (SELECT DISTINCT job_id, code FROM ({SKILL_PIECES_SQL}) WHERE job_id IS NOT NULL),
     d AS (SELECT j.seniority_category, c.code AS skill_abr, count(*) AS postings FROM j JOIN c USING (job_id)
           GROUP BY ALL),
     t AS (SELECT seniority_category, count(*) AS n FROM j GROUP BY ALL)
SELECT d.seniority_category, d.skill_abr, s.skill_name, d.postings, round(d.postings / t.n * 100, 1) AS pct_of_category
FROM d JOIN t USING (seniority_category) LEFT JOIN skill_names s ON s.skill_abr = d.skill_abr
"""

SKILL_PAIR_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT job_id FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     c AS (SELECT DISTINCT job_id, code FROM ({SKILL_PIECES_SQL}) WHERE job_id IN (SELECT job_id FROM t)),
     s AS (SELECT code, count(*) AS n FROM c GROUP BY code),
     p AS (SELECT a.code AS code_a, b.code AS code_b, count(*) AS jobs_both
           FROM c a JOIN c b ON a.job_id = b.job_id AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, jobs_both, sa.n AS jobs_a, sb.n AS jobs_b,
       jobs_both * (SELECT count(*) FROM t) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.code = code_a JOIN s sb ON sb.code = code_b
"""

APPROX_TOP_SKILLS_EXACT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, code) AS BIGINT) AS rank, code, count(*) AS estimated_rows
FROM ({SKILL_PIECES_SQL}) GROUP BY code ORDER BY rank LIMIT 10
"""

SKILL_GAP_BY_SENIORITY_SQL = f"""
WITH j AS (SELECT * FROM ({UNIFIED_JOBS_SQL}) WHERE is_tech_role),
     c AS (SELECT DISTINCT job_id, code FROM ({SKILL_PIECES_SQL}) WHERE job_id IS NOT NULL),
     n AS (SELECT seniority_category, count(*) AS rows FROM j GROUP BY ALL),
     d AS (SELECT j.seniority_category, c.code, count(*) AS postings FROM j JOIN c USING (job_id)
           WHERE j.seniority_category IN ('Entry Level', 'Mid Level') GROUP BY ALL),
     s AS (SELECT d.code, d.seniority_category, d.postings, d.postings / n.rows * 100 AS share
           FROM d JOIN n USING (seniority_category)),
     p AS (SELECT code,
                  coalesce(sum(postings) FILTER (WHERE seniority_category = 'Entry Level'), 0) AS entry_postings,
                  coalesce(sum(postings) FILTER (WHERE seniority_category = 'Mid Level'), 0) AS mid_postings,
                  coalesce(sum(share) FILTER (WHERE seniority_category = 'Entry Level'), 0) AS e,
                  coalesce(sum(share) FILTER (WHERE seniority_category = 'Mid Level'), 0) AS m
           FROM s GROUP BY code)
SELECT code AS skill_abr, k.skill_name, CAST(entry_postings AS BIGINT) AS entry_postings, round(e, 1) AS entry_pct,
       CAST(mid_postings AS BIGINT) AS mid_postings, round(m, 1) AS mid_pct, round(e - m, 1) AS gap_pct_points
FROM p LEFT JOIN skill_names k ON k.skill_abr = p.code
"""
