"""Data-quality checks on the raw and cleaned postings.

Each check is a distributed aggregate or join; none collects rows to the
driver. Checks that compare whole rows first collapse identical rows with a
partial aggregate, so a heavily repeated row costs one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions.scalars import percent
from hirescope.functions.text import is_blank, name_key, trimmed_lower
from hirescope.operators.relational import text_key
from hirescope.sources.tables import POSTING_COLUMNS
from hirescope.plans.models import CLEAN_POSTINGS_SQL, UNIFIED_JOBS_SQL

POSTING_NAMES = [n for n, _ in POSTING_COLUMNS]

# Validation rules in reporting order: reason code and the condition that
# breaks it. A NULL count or expiry breaks no rule.
def _count_rules():
    a, v = F.col("applies"), F.col("views")
    negative = F.coalesce(a < 0, F.lit(False)) | F.coalesce(v < 0, F.lit(False))
    fractional = F.coalesce(a != F.floor(a), F.lit(False)) | F.coalesce(v != F.floor(v), F.lit(False))
    return negative, fractional


def validation_reasons() -> list[tuple[str, object]]:
    negative, fractional = _count_rules()
    return [
        ("null_title", F.col("title").isNull()),
        ("null_experience_level", F.col("formatted_experience_level").isNull()),
        ("null_listed_time", F.col("original_listed_time").isNull()),
        ("expiry_before_listing", F.coalesce(F.col("expiry") < F.col("original_listed_time"), F.lit(False))),
        ("negative_count", negative),
        ("fractional_count", fractional),
    ]


def posting_validation(raw: DataFrame) -> DataFrame:
    """Every raw posting with the codes of the rules it breaks and a validity
    flag; one output row per input row."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in validation_reasons()]))
    tagged = raw.select(*POSTING_NAMES, reasons.alias("reasons"))
    return tagged.withColumn("is_valid", F.size("reasons") == 0)


def write_validated(tagged: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows and quarantined rows (with reasons) to their tables and
    return the number of rows per reason code."""
    spark = tagged.sparkSession
    tagged.where("is_valid").select(*POSTING_NAMES).write.mode("overwrite").parquet(valid_path)
    tagged.where("NOT is_valid").select(*POSTING_NAMES, "reasons").write.mode("overwrite").parquet(quarantine_path)
    order = F.create_map(*[x for i, (code, _) in enumerate(validation_reasons()) for x in (F.lit(code), F.lit(i))])
    return (
        spark.read.parquet(quarantine_path)
        .select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(order[F.col("reason")])
    )


def duplicate_posting_report(raw: DataFrame) -> DataFrame:
    """Job ids found in two or more raw rows, splitting exact repeats from
    differing versions (NULL equals NULL when comparing rows)."""
    # Long texts enter the row identity as digests, so the shuffle carries
    # 64 characters per description rather than the description.
    identity = [text_key(c).alias(c) if c == "description" else F.col(c) for c in POSTING_NAMES]
    versions = raw.groupBy(*identity).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("job_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("listed_time").alias("first_listed_time"),
        F.max("listed_time").alias("last_listed_time"),
    )
    return per_id.where(F.col("row_count") >= 2).select(
        "job_id", "row_count", "distinct_versions",
        (F.col("row_count") - F.col("distinct_versions")).alias("exact_repeats"),
        "first_listed_time", "last_listed_time",
    )


def column_null_profile(raw: DataFrame) -> DataFrame:
    """NULLs, blank strings and exact distinct values of every raw column.

    The table is unpivoted into (column, typed value) cells; the distinct
    count then groups cells by column and value, so identical values are
    combined on the map side and no column's values meet in one task unless
    they are distinct. Long strings are grouped by digest.
    """
    fields = raw.schema.fields
    cells = []
    for f in fields:
        is_str = isinstance(f.dataType, T.StringType)
        is_int = isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
        is_num = not is_str and not is_int
        c = F.col(f.name)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                (text_key(c) if is_str else F.lit(None).cast("string")).alias("s"),
                (c.cast("long") if is_int else F.lit(None).cast("long")).alias("l"),
                (c.cast("double") if is_num else F.lit(None).cast("double")).alias("d"),
                c.isNull().alias("is_null"),
                (F.coalesce(is_blank(c), F.lit(False)) if is_str else F.lit(False)).alias("is_blank"),
            )
        )
    exploded = raw.select(F.inline(F.array(*cells)))
    per_value = exploded.groupBy("column_name", "s", "l", "d", "is_null").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_blank").alias("_blank")
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("is_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
        F.sum("_blank").cast("long").alias("blank_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
    )
    # One row per column, also when the table has no rows.
    names = F.array(*[F.struct(F.lit(i).alias("_place"), F.lit(f.name).alias("column_name")) for i, f in enumerate(fields)])
    every = raw.sparkSession.range(1).select(F.inline(names)).join(F.broadcast(per_column), "column_name", "left")
    counts = ["total_rows", "null_count", "blank_count", "distinct_count"]
    return every.orderBy("_place").select("column_name", *counts).fillna(0, counts).withColumn(
        "null_pct", percent("null_count", "total_rows", 2))


def negative_listing_duration_check(jobs: DataFrame) -> DataFrame:
    """Unified postings whose expiry date falls before their posting date."""
    return jobs.where(F.col("days_listed") < 0).select(
        "job_id", "company_name", "posted_date", "expiry_date", "days_listed"
    )


def orphan_skill_rows(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Skill links whose job id matches no raw posting (anti-join)."""
    ids = postings.select("job_id").distinct()
    return skills.where(F.col("job_id").isNotNull()).join(ids, "job_id", "left_anti").select("job_id", "skill_abr")


def posting_day_gaps(clean: DataFrame) -> DataFrame:
    """Days inside the covered span on which nothing was posted."""
    days = clean.where(F.col("posted_date").isNotNull()).select("posted_date").distinct()
    # One row per calendar day with postings: a bounded set, ordered in one
    # window; each day's gap to the next posted day is expanded into dates.
    following = F.lead("posted_date").over(Window.orderBy("posted_date"))
    gaps = days.select(F.date_add("posted_date", 1).alias("lo"), F.date_sub(following, 1).alias("hi"))
    return gaps.where(F.col("hi") >= F.col("lo")).select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))


def posting_link_coverage(postings: DataFrame, skills: DataFrame, industries: DataFrame) -> DataFrame:
    """Distinct postings lacking skill links, industry links, or both.

    Each link table is reduced to its distinct job ids before the joins, so
    a posting with many links still meets each side once.
    """
    ids = postings.select("job_id").distinct()
    with_skill = skills.where(F.col("skill_abr").isNotNull() & F.col("job_id").isNotNull()).select(
        "job_id").distinct().withColumn("_s", F.lit(True))
    with_ind = industries.where(F.col("job_id").isNotNull()).select("job_id").distinct().withColumn("_i", F.lit(True))
    joined = ids.join(with_skill, "job_id", "left").join(with_ind, "job_id", "left")
    no_s, no_i = F.col("_s").isNull(), F.col("_i").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("distinct_postings"),
        F.count_if(no_s).alias("without_skills"),
        F.count_if(no_i).alias("without_industries"),
        F.count_if(no_s & no_i).alias("without_both"),
    )


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Company names that differ only in case or white space."""
    spellings = raw.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_set(F.col("company_id").cast("long"))).alias("_ids"),
    )
    per_key = spellings.groupBy(name_key("company_name").alias("normalized_name")).agg(
        F.array_sort(F.collect_list("company_name")).alias("spellings"),
        F.sum("_n").cast("long").alias("postings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("company_ids"),
    )
    return per_key.where(F.size("spellings") >= 2)


def repost_detection(clean: DataFrame) -> DataFrame:
    """The same role (company, title, location, each trimmed and lower-cased)
    posted under two or more job ids."""
    rows = clean.where(F.col("company_name").isNotNull()).select(
        trimmed_lower("company_name").alias("company_key"),
        trimmed_lower("job_title").alias("title_key"),
        trimmed_lower("location").alias("location_key"),
        "job_id", "posted_date",
    )
    per_id = rows.groupBy("company_key", "title_key", "location_key", "job_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("posted_date").alias("_lo"), F.max("posted_date").alias("_hi")
    )
    per_role = per_id.groupBy("company_key", "title_key", "location_key").agg(
        F.count(F.lit(1)).alias("distinct_jobs"),
        F.sum("_n").cast("long").alias("postings"),
        F.min("_lo").alias("first_posted"),
        F.max("_hi").alias("last_posted"),
    )
    return per_role.where(F.col("distinct_jobs") >= 2)


# --- DuckDB statements of the same questions over the raw tables, used to test the checks ---


# Unicode white space, spelled out so DuckDB trims the same set as Spark.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_key(col: str) -> str:
    return f"lower(regexp_replace({_sql_strip(col)}, '{_WS}+', ' ', 'g'))"


_COLS = ", ".join(POSTING_NAMES)

POSTING_VALIDATION_QUARANTINE_SQL = f"""
SELECT {_COLS}, r AS reasons, len(r) = 0 AS is_valid FROM (
  SELECT *, list_filter([
      CASE WHEN title IS NULL THEN 'null_title' END,
      CASE WHEN formatted_experience_level IS NULL THEN 'null_experience_level' END,
      CASE WHEN original_listed_time IS NULL THEN 'null_listed_time' END,
      CASE WHEN expiry < original_listed_time THEN 'expiry_before_listing' END,
      CASE WHEN applies < 0 OR views < 0 THEN 'negative_count' END,
      CASE WHEN applies <> floor(applies) OR views <> floor(views) THEN 'fractional_count' END],
    lambda x: x IS NOT NULL) AS r
  FROM job_postings)
"""

DUPLICATE_POSTING_REPORT_SQL = f"""
SELECT job_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM job_postings d WHERE d.job_id = p.job_id)) AS distinct_versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM job_postings d WHERE d.job_id = p.job_id))
         AS exact_repeats,
       min(listed_time) AS first_listed_time, max(listed_time) AS last_listed_time
FROM job_postings p GROUP BY job_id HAVING count(*) >= 2
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {name} IS NULL) AS null_count,
        {"count(*) FILTER (WHERE regexp_full_match(" + name + ", '" + _WS + "*'))" if isinstance(dtype, T.StringType) else "0"}
          AS blank_count,
        count(DISTINCT {name}) AS distinct_count,
        CASE WHEN count(*) = 0 THEN NULL ELSE round(count(*) FILTER (WHERE {name} IS NULL) / count(*) * 100, 2) END
          AS null_pct
      FROM job_postings"""
    for name, dtype in POSTING_COLUMNS
)

NEGATIVE_LISTING_DURATION_CHECK_SQL = f"""
SELECT job_id, company_name, posted_date, expiry_date, days_listed FROM ({UNIFIED_JOBS_SQL}) WHERE days_listed < 0
"""

ORPHAN_SKILL_ROWS_SQL = """
SELECT job_id, skill_abr FROM job_skills s
WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_id = s.job_id)
"""

POSTING_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT posted_date FROM ({CLEAN_POSTINGS_SQL}) WHERE posted_date IS NOT NULL)
SELECT CAST(x AS DATE) AS missing_date
FROM range((SELECT min(posted_date) FROM d), (SELECT max(posted_date) FROM d) + 1, INTERVAL 1 DAY) r(x)
WHERE CAST(x AS DATE) NOT IN (SELECT posted_date FROM d)
"""

POSTING_LINK_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT job_id FROM job_postings),
     f AS (SELECT job_id,
                  NOT EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = ids.job_id AND s.skill_abr IS NOT NULL) AS ns,
                  NOT EXISTS (SELECT 1 FROM job_industries i WHERE i.job_id = ids.job_id) AS ni
           FROM ids)
SELECT count(*) AS distinct_postings, count(*) FILTER (WHERE ns) AS without_skills,
       count(*) FILTER (WHERE ni) AS without_industries, count(*) FILTER (WHERE ns AND ni) AS without_both
FROM f
"""

COMPANY_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT {_sql_key('company_name')} AS k, company_name, company_id
           FROM job_postings WHERE company_name IS NOT NULL)
SELECT k AS normalized_name, list_sort(list_distinct(list(company_name))) AS spellings, count(*) AS postings,
       list_sort(list_distinct(list(CAST(company_id AS BIGINT)) FILTER (WHERE company_id IS NOT NULL))) AS company_ids
FROM r GROUP BY k HAVING count(DISTINCT company_name) >= 2
"""

REPOST_DETECTION_SQL = f"""
SELECT lower({_sql_strip('company_name')}) AS company_key, lower({_sql_strip('job_title')}) AS title_key,
       lower({_sql_strip('location')}) AS location_key, count(DISTINCT job_id) AS distinct_jobs,
       count(*) AS postings, min(posted_date) AS first_posted, max(posted_date) AS last_posted
FROM ({CLEAN_POSTINGS_SQL}) WHERE company_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT job_id) >= 2
"""
