"""The three marts kept current while postings change.

A posting counts by its current records: the distinct ones with its latest
listing time. State per job id remembers what each of its records contributes
and when it arrived. When a newer version arrives, the contribution of the one
before is taken back and the new one added; versions older than the current one
and exact repeats change nothing. Each micro-batch stores only these
differences, as sums per mart row, and the marts are made anew from the sums,
never from the postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope import rules
from hirescope.functions.classify import threshold_flag
from hirescope.functions.scalars import days_between, percent
from hirescope.operators.relational import row_digest, share_of_total
from hirescope.plans.models import cleaned_columns
from hirescope.sinks.snapshots import publish, read_published, stage
from hirescope.streaming.live_marts import posting_stream

MARTS = ("seniority_trends", "ghost_postings", "entry_level_competition")
_KEYS = ["mart_name", "posted_date", "seniority_category", "company_name"]


def _contributions(raw: DataFrame) -> DataFrame:
    """Per raw posting its digest and the mart rows it counts in."""
    rows = raw.select(row_digest(raw).alias("digest"), "listed_time", (F.col("title").isNotNull() & F.col("formatted_experience_level").isNotNull()).alias("kept"), *cleaned_columns())
    tech = F.col("kept") & F.col("is_tech_role") & F.col("posted_date").isNotNull()
    by_company = tech & F.col("applicant_count").isNotNull()

    def part(mart, when, by_day, flagged):
        none = F.lit(None)
        return F.when(when, F.struct(
            F.lit(mart).alias("mart_name"), (F.col("posted_date") if by_day else none.cast("date")).alias("posted_date"),
            (F.col("seniority_category") if by_day else none.cast("string")).alias("seniority_category"),
            (none.cast("string") if by_day else F.col("company_name")).alias("company_name"), flagged.cast("int").alias("flagged"),
            (none.cast("long") if by_day else F.col("applicant_count")).alias("applicants"),
            (none.cast("long") if by_day else days_between("expiry_date", "posted_date")).alias("days")))

    parts = F.array_compact(F.array(
        part(MARTS[0], tech & (F.col("seniority_category") != rules.UNKNOWN_LEVEL), True, F.lit(False)),
        part(MARTS[1], by_company, False, threshold_flag("applicant_count", rules.GHOST_MIN_APPLICANTS)),
        part(MARTS[2], by_company & (F.col("seniority_category") == rules.ENTRY_LEVEL), False, F.coalesce("is_remote", F.lit(False)))))
    return rows.select("job_id", "listed_time", "digest", parts.alias("parts"))


def _current(records: F.Column) -> F.Column:
    """The distinct records with the latest listing time."""
    latest = F.array_max(F.transform(records, lambda r: r["listed_time"]))
    # Bound to a lambda variable, the latest time is found once and not for every record.
    found = F.transform(F.array(latest), lambda time: F.filter(records, lambda r: r["listed_time"] == time))[0]
    return F.array_distinct(F.transform(found, lambda r: F.struct(r["digest"], r["parts"])))


def _changes(rows: DataFrame) -> DataFrame:
    """What the jobs' new records take back from the marts and add to them.

    Of every job with new records, those that were current before count -1 and
    those that are current now +1; a record that stays adds up to nothing.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it runs again
    jobs = rows.withColumn("arrived", now).groupBy("job_id").agg(
        F.collect_set(F.struct("listed_time", "digest", "parts", "arrived")).alias("records")).withColumn("now", now)
    before = F.filter("records", lambda r: r["arrived"] != F.col("now"))
    signed = lambda records, sign: F.transform(_current(records), lambda r: F.struct(F.lit(sign).alias("sign"), r["parts"].alias("parts")))
    return jobs.select(F.inline(F.concat(signed(before, -1), signed(F.col("records"), 1)))).select("sign", F.inline("parts"))


def _marts(sums: DataFrame) -> dict[str, DataFrame]:
    """The marts' rows from the stored sums, with the batch marts' minimum,
    ratios and rounding."""
    total = sums.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in ("postings", "flagged", "applicants", "days", "days_known")]).where("postings > 0")
    trends = share_of_total(total.where(F.col("mart_name") == MARTS[0]), "postings", "every", "pct", digits=4)
    mean = lambda a, n: F.round(F.try_divide(F.col(a).cast("double"), F.col(n).cast("double")), 1)
    none = F.lit(None).cast("double")
    found = {MARTS[0]: trends.select(*_KEYS, "postings", F.lit(None).cast("long").alias("flagged"), "pct", none.alias("avg_applicants"), none.alias("avg_days_listed"))}
    for mart in MARTS[1:]:
        rows = total.where((F.col("mart_name") == mart) & (F.col("postings") >= rules.MIN_COMPANY_POSTINGS))
        found[mart] = rows.select(
            *_KEYS, "postings", "flagged", percent("flagged", "postings").alias("pct"),
            mean("applicants", "postings").alias("avg_applicants"), mean("days", "days_known").alias("avg_days_listed"))
    return found


def start_changed_marts(
    spark: SparkSession, source: str, checkpoint: str, sums_table: str, marts: str, max_files_per_trigger: int = 32, available_now: bool = True,
) -> StreamingQuery:
    """Keep the marts in the store ``marts`` equal to those of the current
    records of all postings that arrived under ``source``."""
    rows = _contributions(posting_stream(spark, source, max_files_per_trigger))

    def serve(batch: DataFrame, batch_id: int) -> None:
        signed = lambda c: F.coalesce(F.sum(F.col("sign") * F.col(c)), F.lit(0)).cast("long").alias(c)
        sums = batch.groupBy(*_KEYS).agg(
            F.sum("sign").cast("long").alias("postings"), signed("flagged"), signed("applicants"), signed("days"),
            F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("sign"))), F.lit(0)).cast("long").alias("days_known"))
        sums.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(sums_table)
        stored = spark.read.schema(sums.schema).parquet(sums_table)
        publish(spark, marts, {name: stage(rows, marts, name) for name, rows in _marts(stored).items()})

    writer = _changes(rows).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(serve)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_marts(spark: SparkSession, marts: str) -> DataFrame:
    """The rows of all three marts. ``flagged`` are possible ghost postings or
    remote ones; columns that a mart doesn't have are null."""
    every = [read_published(spark, marts, name) for name in MARTS]
    return every[0].unionByName(every[1]).unionByName(every[2])
