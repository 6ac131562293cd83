"""Title words that the tech-title rule may be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import rules
from hirescope.functions.scalars import count_where
from hirescope.functions.text import contains_any
from hirescope.operators.relational import attach_scalar
from hirescope.plans.skills import job_codes
from hirescope.workspace import materialize


def title_terms(title: str):
    """Distinct words of a lower-cased title, and pairs of words that follow each
    other. A word is a run of letters, marks, digits and hyphens with a letter."""
    words = F.filter(F.regexp_extract_all(F.col(title), F.lit(r"[\p{L}\p{M}\p{Nd}-]+"), F.lit(0)), lambda w: w.rlike(r"\p{L}"))
    # Bound once, so that the words are not extracted anew for each use.
    return F.flatten(F.transform(F.array(words), lambda w: F.array_distinct(F.concat(
        w, F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda second, i: F.concat_ws(" ", F.get(w, i), second))))))


def missed_tech_title_terms(
    clean: DataFrame, skills: DataFrame, code: str = "IT",
    known=rules.TECH_INCLUDE_TERMS + rules.TECH_EXCLUDE_TERMS,
) -> DataFrame:
    """Terms of titles that no rule term matches, scored by how typical they are
    of postings that ask for the skill ``code``.

    The score is the logarithm of the odds ratio over its standard error, with
    half a posting added to each count: high scores are frequent and typical,
    not just rare by chance. Postings are counted per title first, so a title
    used by many is taken apart once.
    """
    titles = clean.select("job_id", F.lower("job_title").alias("title")).distinct()
    unmatched = titles.where(~F.exists(F.array("title"), lambda t: contains_any(t, known)))
    technical = job_codes(skills).where(F.col("code") == code).select("job_id", F.lit(True).alias("technical"))
    per_title = materialize(unmatched.join(technical, "job_id", "left").groupBy("title").agg(
        count_where(F.col("technical")).alias("tech"), count_where(F.col("technical").isNull()).alias("other")))
    per_term = per_title.select(F.explode(title_terms("title")).alias("term"), "tech", "other").groupBy("term").agg(
        F.sum("tech").alias("tech_postings"), F.sum("other").alias("other_postings"))
    totals = per_title.agg(F.sum("tech").alias("_tech"), F.sum("other").alias("_other"))
    a, b = F.col("tech_postings") + 0.5, F.col("other_postings") + 0.5
    c, d = F.col("_tech") - F.col("tech_postings") + 0.5, F.col("_other") - F.col("other_postings") + 0.5
    scored = attach_scalar(per_term, totals).withColumn("log_odds", F.ln(a * d / (b * c)))
    return scored.select("term", "tech_postings", "other_postings", "log_odds", (F.col("log_odds") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("score"))
