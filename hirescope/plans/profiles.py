"""One row per posting with everything known about it, for search and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.plans.skills import SKILL_PIECES_SQL, job_codes


def _sorted_set(column: str) -> Column:
    return F.array_sort(F.collect_set(column)).alias(column)


def full_posting_profiles(
    postings: DataFrame, skills: DataFrame, industries: DataFrame, companies: DataFrame, skill_names: DataFrame, industry_names: DataFrame,
) -> DataFrame:
    """Each posting's current record with its company, skills and industries.

    Of several records with the latest listing time one is taken as a whole.
    Codes and industry ids without a name stay in their lists; a posting
    without links gets empty lists. Links are made distinct before they are
    named and gathered, so a list is never longer than its lookup's vocabulary.
    The company comes last: until then every join is on the posting's id, and
    Spark can split a company that has very many postings.
    """
    record = F.struct("listed_time", "title", "company_id", "location", "description")
    current = postings.groupBy("job_id").agg(F.max(record).alias("record")).select("job_id", "record.*")
    skill_lists = job_codes(skills).join(
        skill_names.select(F.col("skill_abr").alias("code"), F.col("skill_name").alias("skill_labels")), "code", "left",
    ).withColumnRenamed("code", "skill_codes").groupBy("job_id").agg(_sorted_set("skill_codes"), _sorted_set("skill_labels"))
    industry_lists = industries.select("job_id", "industry_id").distinct().join(
        industry_names.select("industry_id", F.col("industry_name").alias("industry_labels")), "industry_id", "left",
    ).withColumnRenamed("industry_id", "industry_ids").groupBy("job_id").agg(_sorted_set("industry_ids"), _sorted_set("industry_labels"))
    # Postings hold company ids as doubles; only whole numbers can name a company.
    whole = F.col("company_id").cast("long")
    directory = companies.groupBy(F.col("company_id").alias("_company")).agg(F.max(F.struct("name", "company_size", "city")).alias("_found"))
    linked = current.join(skill_lists, "job_id", "left").join(industry_lists, "job_id", "left").withColumn(
        "_company", F.when(whole.cast("double") == F.col("company_id"), whole))
    listed = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    return linked.join(directory, "_company", "left").select(
        "job_id", "listed_time", "title", "company_id", "location", "description",
        F.col("_found.name").alias("directory_name"), F.col("_found.company_size").alias("company_size"), F.col("_found.city").alias("company_city"),
        listed("skill_codes", "string"), listed("skill_labels", "string"), listed("industry_ids", "long"), listed("industry_labels", "string"))


# --- DuckDB statement of the same question over the raw tables, used to test the profiles ---

FULL_POSTING_PROFILES_SQL = f"""
WITH ranked AS (
  SELECT job_id, listed_time, title, company_id, location, description, row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC,
         title DESC NULLS LAST, company_id DESC NULLS LAST, location DESC NULLS LAST, description DESC NULLS LAST) AS place FROM job_postings),
s AS (SELECT job_id, list_sort(list(DISTINCT code)) AS codes, list_sort(list(DISTINCT skill_name) FILTER (WHERE skill_name IS NOT NULL)) AS labels
      FROM ({SKILL_PIECES_SQL}) LEFT JOIN skill_names ON skill_abr = code GROUP BY job_id),
i AS (SELECT job_id, list_sort(list(DISTINCT industry_id)) AS ids, list_sort(list(DISTINCT industry_name) FILTER (WHERE industry_name IS NOT NULL)) AS labels
      FROM job_industries LEFT JOIN industry_names USING (industry_id) GROUP BY job_id)
SELECT r.job_id, r.listed_time, r.title, r.company_id, r.location, r.description, c.name AS directory_name, c.company_size, c.city AS company_city,
       coalesce(s.codes, []) AS skill_codes, coalesce(s.labels, []) AS skill_labels, coalesce(i.ids, []) AS industry_ids, coalesce(i.labels, []) AS industry_labels
FROM ranked r LEFT JOIN s USING (job_id) LEFT JOIN i USING (job_id) LEFT JOIN companies c ON c.company_id = r.company_id
WHERE place = 1
"""
