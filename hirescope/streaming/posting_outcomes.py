"""The latest outcome of every posting while postings and closures stream in.

Both feeds become one stream of events by job id. Its state per job is the
number of listings and the distinct closures so far, so either feed may come
first, in any order and batching. State and progress are kept in a durable
checkpoint; no watermark is set, since a closure may come at any time, and the
state is bounded by jobs and their closures. On a cluster with many open jobs
keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirescope.operators.keyed_merge import merge_latest, read_merged
from hirescope.streaming.live_marts import table_stream

_CLOSURE = "closed_time double, close_reason string"
_SERVED = f"job_id long, listings long, closures long, {_CLOSURE}, as_of_batch long"


def posting_outcomes(postings: DataFrame, closures: DataFrame) -> DataFrame:
    """(job_id, listings, closures, closed_time, close_reason) of every job id
    that occurs, as a batch or a stream.

    ``closures`` counts distinct ones. The outcome is the reason given at the
    latest closing time, the first in byte order of several; a missing reason
    counts only where no other was given then.
    """
    # As text, equal closures are equal in the stored state too.
    closure = F.to_json(F.struct("closed_time", "close_reason"))
    events = postings.select("job_id", F.lit(1).alias("listed"), F.lit(None).cast("string").alias("closure")).unionByName(
        closures.select("job_id", F.lit(0).alias("listed"), closure.alias("closure")))
    state = events.groupBy("job_id").agg(F.sum("listed").alias("listings"), F.collect_set("closure").alias("seen"))
    found = state.withColumn("seen", F.transform("seen", lambda c: F.from_json(c, _CLOSURE)))
    last = F.array_max(F.transform("seen", lambda c: c["closed_time"]))
    found = found.withColumn("closed_time", last)
    reasons = F.transform(F.filter("seen", lambda c: c["closed_time"] == F.col("closed_time")), lambda c: c["close_reason"])
    return found.select("job_id", "listings", F.size("seen").cast("long").alias("closures"), "closed_time", F.array_min(reasons).alias("close_reason"))


def start_posting_outcomes(
    spark: SparkSession, postings: str, closures: str, checkpoint: str, served_table: str,
    max_files_per_trigger: int = 32, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``served_table`` holding the latest outcome of every job, brought up
    to date after each micro-batch for the jobs that it touched."""
    found = posting_outcomes(
        table_stream(spark, postings, "job_id long", max_files_per_trigger),
        table_stream(spark, closures, f"job_id long, {_CLOSURE}", max_files_per_trigger))

    def serve(batch: DataFrame, batch_id: int) -> None:
        merge_latest(served_table, batch.withColumn("as_of_batch", F.lit(batch_id).cast("long")), str(batch_id), "job_id", "as_of_batch")

    writer = found.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(serve)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_outcomes(spark: SparkSession, served_table: str) -> DataFrame:
    """The outcomes of jobs that have a posting; closures without one wait for it."""
    served = read_merged(spark, served_table, "job_id", "as_of_batch", T.StructType.fromDDL(_SERVED))
    return served.where("listings > 0").drop("as_of_batch", "versions")
