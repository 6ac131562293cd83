"""Streaming jobs: rows arrive in phases, late and in any order, the query is
stopped and restarted from its checkpoint, and the served result must equal
the batch result on the whole table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from hirescope.plans import models
from hirescope.sources.tables import Tables
from hirescope.streaming import live_marts

from comparisons import assert_same_rows, rows_of


def _phases(raw):
    """Two arrival phases; the second holds the oldest listings (late rows)."""
    late = F.col("original_listed_time") < F.lit(1.704e12)
    return raw.where(~late | F.col("original_listed_time").isNull()), raw.where(late)


def test_daily_counts_survive_restart_with_late_rows(spark, odd):
    raw = Tables(spark, odd).job_postings
    run = tempfile.mkdtemp(prefix="hirescope-stream-")
    src, ckpt, served = f"{run}/src", f"{run}/ckpt", f"{run}/served"
    first, second = _phases(raw)
    first.repartition(3).write.mode("append").parquet(src)
    live_marts.start_daily_tech_counts(spark, src, ckpt, served, max_files_per_trigger=1).awaitTermination()
    mid = spark.read.parquet(served).count()
    second.repartition(2).write.mode("append").parquet(src)
    live_marts.start_daily_tech_counts(spark, src, ckpt, served, max_files_per_trigger=1).awaitTermination()
    expected = models.seniority_trends(
        models.unified_jobs(models.clean_postings(raw), models.clean_job_skills(Tables(spark, odd).job_skills))
    ).groupBy("posted_date", "seniority_category").agg(F.sum("job_count").cast("long").alias("job_count"))
    got = spark.read.parquet(served)
    assert mid > 0
    assert_same_rows(rows_of(got), rows_of(expected))
    # A restart with nothing new changes nothing.
    live_marts.start_daily_tech_counts(spark, src, ckpt, served).awaitTermination()
    assert_same_rows(rows_of(spark.read.parquet(served)), rows_of(expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_ghost_state_matches_batch_mart(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    raw = t.job_postings
    run = tempfile.mkdtemp(prefix="hirescope-stream-")
    src, ckpt, state = f"{run}/src", f"{run}/ckpt", f"{run}/state"
    first, second = _phases(raw)
    first.repartition(2).write.mode("append").parquet(src)
    live_marts.start_company_ghost_state(spark, src, ckpt, state, max_files_per_trigger=1).awaitTermination()
    second.repartition(2).write.mode("append").parquet(src)
    live_marts.start_company_ghost_state(spark, src, ckpt, state, max_files_per_trigger=1).awaitTermination()
    got = live_marts.ghost_mart_from_state(live_marts.read_state(spark, state))
    expected = models.ghost_postings(models.unified_jobs(models.clean_postings(raw), models.clean_job_skills(t.job_skills)))
    assert_same_rows(rows_of(got), rows_of(expected))
