"""Marts kept current while raw postings stream in.

Both jobs clean each arriving row exactly as the batch models do and keep
running aggregates in Spark's state store under a durable checkpoint. No
watermark is set: late rows must always count, and the state is bounded by
the number of keys (days x categories, or companies), not by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirescope import rules
from hirescope.functions.classify import threshold_flag
from hirescope.functions.scalars import count_where, days_between, percent
from hirescope.operators.keyed_merge import merge_latest, read_merged
from hirescope.plans.models import clean_postings, tech_with_known_seniority
from hirescope.sources.tables import POSTING_COLUMNS, struct_of

POSTINGS_SCHEMA = struct_of(POSTING_COLUMNS)
#: The micro-batch that a company's stored sums are from.
_AS_OF = "as_of_batch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, source: str, schema: T.StructType | str, max_files_per_trigger: int = 32) -> DataFrame:
    """Rows arriving as Parquet files under the folder ``source``; a single-file
    table is streamed from its folder, filtered to its name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def posting_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 32) -> DataFrame:
    """Raw postings arriving as Parquet files."""
    return table_stream(spark, source, POSTINGS_SCHEMA, max_files_per_trigger)


# --- daily tech counts ------------------------------------------------------

def daily_tech_counts(raw: DataFrame) -> DataFrame:
    """Tech postings of known seniority per day and category (batch or stream)."""
    rows = tech_with_known_seniority(clean_postings(raw)).where(F.col("posted_date").isNotNull())
    return rows.groupBy("posted_date", "seniority_category").agg(F.count(F.lit(1)).alias("job_count"))


def start_daily_tech_counts(
    spark: SparkSession, source: str, checkpoint: str, served_table: str,
    max_files_per_trigger: int = 32, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``served_table`` equal to the daily counts of every row seen so far.

    The aggregate's full result (one row per day and category, a small,
    bounded table) replaces the served table after every micro-batch, which
    makes a replayed batch harmless.
    """
    counts = daily_tech_counts(posting_stream(spark, source, max_files_per_trigger))

    def serve(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(served_table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(serve)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- per-company ghost state ------------------------------------------------

def company_ghost_state(raw: DataFrame, min_applicants: int = rules.GHOST_MIN_APPLICANTS) -> DataFrame:
    """Running sums per company name over eligible tech postings (batch or
    stream); the ghost mart is a projection of these sums."""
    jobs = clean_postings(raw).where(F.col("posted_date").isNotNull())
    jobs = jobs.withColumn("days_listed", days_between("expiry_date", "posted_date"))
    eligible = jobs.where(
        F.col("is_tech_role") & (F.col("data_source") == rules.DATA_SOURCE) & F.col("applicant_count").isNotNull()
    )
    return eligible.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        count_where(threshold_flag("applicant_count", min_applicants)).alias("ghosts"),
        F.sum("applicant_count").alias("applicants_sum"),
        F.sum("days_listed").alias("days_sum"),
        F.count("days_listed").alias("days_n"),
    )


def ghost_mart_from_state(state: DataFrame, min_postings: int = rules.MIN_COMPANY_POSTINGS) -> DataFrame:
    """The ghost-postings mart from per-company running sums, with the same
    minimum, ratios and rounding as the batch mart."""
    return state.where(F.col("postings") >= min_postings).select(
        "company_name",
        F.col("postings").alias("total_tech_postings"),
        F.col("ghosts").alias("ghost_posting_count"),
        percent("ghosts", "postings").alias("ghost_pct"),
        F.round(F.col("applicants_sum").cast("double") / F.col("postings").cast("double"), 1).alias("avg_applicants"),
        F.round(F.try_divide(F.col("days_sum").cast("double"), F.col("days_n").cast("double")), 1)
        .alias("avg_days_listed"),
    )


def start_company_ghost_state(
    spark: SparkSession, source: str, checkpoint: str, state_table: str,
    max_files_per_trigger: int = 32, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``state_table`` holding each company's running sums.

    Only companies touched by a micro-batch are emitted (update mode) and
    stored, so a batch costs work in proportion to the companies it touches.
    """
    state = company_ghost_state(posting_stream(spark, source, max_files_per_trigger))

    def serve(batch: DataFrame, batch_id: int) -> None:
        merge_latest(state_table, batch.withColumn(_AS_OF, F.lit(batch_id).cast("long")), str(batch_id), "company_name", _AS_OF)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(serve)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Each company's sums as of the last micro-batch that touched it."""
    sums = company_ghost_state(spark.createDataFrame([], POSTINGS_SCHEMA)).schema
    return read_merged(spark, state_table, "company_name", _AS_OF, sums.add(_AS_OF, "long")).drop(_AS_OF, "versions")
