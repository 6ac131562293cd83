"""Company identity: which company ids are the same company.

Company ids are linked when a name attached to one (its directory name or a
name on one of its postings) has the same normal form (edges trimmed, inner
white space collapsed, lower-cased) as a name attached to the other; linked
ids form one entity, transitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import name_key
from hirescope.operators.graph import connected_components


def company_name_links(postings: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, key) links from directory names and posting names, and all ids."""
    directory = companies.select(F.col("company_id").cast("long").alias("id"), F.col("name").alias("_name"))
    posted = postings.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull()).select(
        F.col("company_id").cast("long").alias("id"), F.col("company_name").alias("_name")
    )
    named = directory.unionByName(posted).where(F.col("id").isNotNull())
    # Names repeat on many posting rows: reduce to distinct (id, name) before
    # computing normal forms and links.
    links = named.where(F.col("_name").isNotNull()).distinct().select("id", name_key("_name").alias("key")).distinct()
    nodes = named.select("id").distinct()
    return links, nodes


def company_identity_resolution(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per company id: its entity (smallest id in its component), the
    entity's size and the directory name of the entity id."""
    links, nodes = company_name_links(postings, companies)
    entity = connected_components(links, nodes).withColumnRenamed("component", "entity_id")
    sizes = entity.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    names = companies.select(F.col("company_id").cast("long").alias("entity_id"), F.col("name").alias("canonical_name"))
    return (
        entity.join(sizes, "entity_id")
        .join(names, "entity_id", "left")
        .select(F.col("id").alias("company_id"), "entity_id", "entity_size", "canonical_name")
    )


def description_near_duplicate_postings(clean: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different postings whose descriptions (of at least 50 words)
    are near copies: Jaccard similarity of 5-word shingles at or above
    ``threshold``."""
    from hirescope.operators.similarity import near_duplicate_pairs

    return near_duplicate_pairs(clean, "job_id", "job_description", min_words=50, width=5, threshold=threshold)


def description_copy_groups(postings: DataFrame) -> DataFrame:
    """Postings whose latest description is a near copy of another's, each with
    one representative of its group and the exact similarity to it."""
    from hirescope.operators.similarity import copy_groups

    latest = F.min(F.struct(F.coalesce(-F.col("listed_time"), F.lit(float("inf"))), F.col("description").isNull(), "description"))
    current = postings.where("job_id IS NOT NULL").groupBy("job_id").agg(latest.alias("latest")).select("job_id", "latest.description")
    return copy_groups(current, "job_id", "description").withColumnRenamed("representative", "representative_job_id")
