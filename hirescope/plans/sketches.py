"""Approximate aggregates and sampling for quick looks at large tables.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged partially on the map side, so each group ships a
fixed-size sketch through the shuffle instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation of the distinct-count sketch. The 5 % + 1 bound
# must hold on every day; at 0.01 it is five standard deviations away, so even
# years of days stay inside it. The sketch is about 16 KB per day.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_companies_by_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Postings per day and an estimate of the distinct company names posting."""
    rows = clean.where(F.col("posted_date").isNotNull() & F.col("company_name").isNotNull())
    per_day = rows.groupBy("posted_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company_name", rsd).alias("_approx"),
    )
    return per_day.select("posted_date", "postings", F.least("_approx", "postings").cast("long").alias("approx_companies"))


def approx_applicant_quantiles_by_seniority(jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of applicants per tech
    posting, per seniority category; each is an actual applicant count."""
    rows = jobs.where(F.col("is_tech_role") & F.col("applicant_count").isNotNull())
    per = rows.groupBy("seniority_category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("applicant_count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per.select(
        "seniority_category", "postings",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def stratified_posting_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each cleaned posting independently with probability ``fraction``
    within every seniority category. The same postings and seed give the same
    sample, however the table is split: a seeded hash of a posting's values
    decides, and of its number among equal postings."""
    columns = ["job_id", "company_name", "job_title", "seniority_category", "applicant_count"]
    counted = clean.groupBy(*columns).agg(F.count("*").cast("int").alias("_n"))
    numbered = counted.select(*columns, F.explode(F.sequence(F.lit(1), "_n")).alias("_number"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_number", *columns), F.lit(1 << 53)) / float(1 << 53)
    return numbered.where(draw < fraction).select(*columns)
