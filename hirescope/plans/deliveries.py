"""Raw tables kept from deliveries that may repeat, and what unknown exports hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans import ingest
from hirescope.sinks.snapshots import publish, read_published, stage
from hirescope.sources import csv_files
from hirescope.workspace import materialize


def _delivered(source_path: str = "source_path") -> Column:
    """The path under which the file behind a landed CSV file was delivered."""
    path = F.regexp_extract(source_path, r"(raw/[^/]+/.*)\z", 1)
    return F.when(path.rlike(r"\Araw/stackoverflow_survey/"), F.regexp_replace(path, r"\.csv\z", ".zip")).otherwise(path)


def load_new_deliveries(spark: SparkSession, files: DataFrame, lake_root: str, store: str) -> DataFrame:
    """Land and load the files whose content the store doesn't hold yet.

    Files are known by the SHA-256 of their content, so one that is delivered
    again under any name is neither landed nor parsed. Of several new files
    with one content the earliest is the original, the first path of equals.
    The records go to the store's tables ``postings``, ``skills`` and
    ``survey``, each with its file's path, and the contents to its ``ledger``;
    all are published together, so a failed load changes nothing and is tried
    again next time.

    Returns per delivery (path, content_digest, original_path, is_repeat,
    records): the records loaded from it, 0 for a repeat and null for a file
    that belongs to no table.
    """
    delivered = materialize(files.select("path", "modification_time", F.sha2("content", 256).alias("content_digest")))
    originals = delivered.groupBy("content_digest").agg(F.min_by("path", F.struct("modification_time", "path")).alias("original_path"))
    ledger = read_published(spark, store, "ledger")
    new = materialize(originals if ledger is None else originals.join(ledger, "content_digest", "left_anti"))
    if not new.isEmpty():
        arrived = files.join(new.select(F.col("original_path").alias("path")), "path", "left_semi")
        skills = ingest.land_matching(arrived, ingest.SKILLS_FILES, lake_root)
        parsed = {
            "postings": ingest.parse_postings(spark, ingest.land_postings(arrived, lake_root)),
            "skills": ingest.parse_skills(spark, skills, keep=["source_path"]),
            "survey": ingest.parse_survey(spark, ingest.extract_surveys(arrived, lake_root)),
        }
        loads = {name: stage(rows.withColumn("source_path", _delivered()), store, name) for name, rows in parsed.items()}
        loaded = None
        for name, load in loads.items():
            rows = spark.read.parquet(f"{store}/{name}/{load}").groupBy(F.col("source_path").alias("original_path")).agg(F.count("*").alias("records"))
            loaded = rows if loaded is None else loaded.unionByName(rows)
        known = F.lit(False)
        for pattern in (ingest.POSTINGS_FILES, ingest.SKILLS_FILES, ingest.SURVEY_ARCHIVES):
            known = known | F.col("original_path").rlike(pattern)
        counted = new.join(loaded, "original_path", "left").select(
            "content_digest", "original_path", F.when(known, F.coalesce("records", F.lit(0))).cast("long").alias("records"))
        publish(spark, store, loads | {"ledger": stage(counted, store, "ledger")}, add=True)
        ledger = read_published(spark, store, "ledger")
    elif ledger is None:
        ledger = new.withColumn("records", F.lit(None).cast("long"))
    repeat = F.col("path") != F.col("original_path")
    return delivered.join(ledger, "content_digest").select(
        "path", "content_digest", "original_path", repeat.alias("is_repeat"), F.when(repeat, 0).otherwise(F.col("records")).cast("long").alias("records"))


def _value_counts(raw: DataFrame, dataset: str) -> DataFrame:
    """Per column, the values that are filled and those that read as each type."""
    columns = [name for name in raw.columns if name != "source_path"]

    def counts(name: str) -> Column:
        value = F.col(f"`{name}`")
        whole = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("long").isNotNull()
        decimal = value.rlike(r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z")
        return F.struct(
            F.lit(name).alias("column_name"), F.count_if(value != "").alias("filled_values"),
            F.count_if(whole).alias("longs"), F.count_if(decimal).alias("doubles"))

    if not columns:
        return raw.sparkSession.createDataFrame([], "dataset string, column_name string, filled_values long, longs long, doubles long")
    return raw.agg(F.array(*map(counts, columns)).alias("columns")).select(F.lit(dataset).alias("dataset"), F.inline("columns"))


def infer_raw_schemas(spark: SparkSession, files: DataFrame, lake_root: str) -> DataFrame:
    """Names and types of every column of the landed exports, from all values.

    A column is ``long`` if all its filled values are whole numbers of 64 bits,
    else ``double`` if all are decimal numbers, else ``string``, also without
    any value. The counts behind this add up, so neither the order of files nor
    that of columns matters. Returns (dataset, column_name, inferred_type,
    filled_values).
    """
    listings = {
        "postings": ingest.land_postings(files, lake_root),
        "job_skills": ingest.land_matching(files, ingest.SKILLS_FILES, lake_root),
        "survey": ingest.extract_surveys(files, lake_root),
    }
    found = None
    for dataset, listing in listings.items():
        counts = _value_counts(csv_files.read_by_header(spark, listing, multiline=True), dataset)
        found = counts if found is None else found.unionByName(counts)
    filled = F.col("filled_values")
    kind = F.when(filled == 0, "string").when(F.col("longs") == filled, "long").when(F.col("doubles") == filled, "double").otherwise("string")
    return found.select("dataset", "column_name", kind.alias("inferred_type"), "filled_values")
