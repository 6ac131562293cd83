"""Streams of changes: posting outcomes and marts, stopped within a batch and restarted."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hirescope import entrypoints as E
from hirescope.plans import models, outcomes
from hirescope.sources.tables import Tables
from hirescope.streaming import changed_marts, posting_outcomes

from comparisons import assert_same_rows, duckdb_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_duckdb_statement(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = duckdb_rows(outcomes.POSTING_OUTCOMES_SQL, root, ["job_postings", "posting_closures"])
    assert rows_of(E.streaming_posting_outcomes(spark, root)) == expected


def test_outcomes_when_closures_come_first_and_a_batch_fails(spark, odd, tmp_path, monkeypatch):
    t = Tables(spark, odd)
    closures, postings = t.read("posting_closures"), t.job_postings
    closed, listed = str(tmp_path / "closed"), str(tmp_path / "listed")
    served = str(tmp_path / "served")
    run = lambda: posting_outcomes.start_posting_outcomes(spark, listed, closed, str(tmp_path / "state"), served, max_files_per_trigger=1).awaitTermination()
    closures.repartition(2).write.parquet(closed)
    postings.limit(0).write.parquet(listed)
    run()
    assert posting_outcomes.read_outcomes(spark, served).isEmpty()
    postings.repartition(2).write.mode("append").parquet(listed)
    closures.limit(9).write.mode("append").parquet(closed)  # repeats
    store = posting_outcomes.merge_latest

    def stopped(*args):
        store(*args)
        raise RuntimeError("stopped after the rows were stored and before the batch was done")
    monkeypatch.setattr(posting_outcomes, "merge_latest", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(posting_outcomes, "merge_latest", store)
    run()
    assert rows_of(posting_outcomes.read_outcomes(spark, served)) == duckdb_rows(outcomes.POSTING_OUTCOMES_SQL, odd, ["job_postings", "posting_closures"])


def _rebuilt(raw):
    """The marts made from all current records."""
    latest = raw.groupBy("job_id").agg(F.max("listed_time").alias("listed_time"))
    current = raw.join(latest, ["job_id", "listed_time"]).select(*raw.columns).distinct()
    jobs = models.unified_jobs(models.clean_postings(current), models.clean_job_skills(raw.sparkSession.createDataFrame([], "job_id long, skill_abr string")))
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    trends = models.seniority_trends(jobs).select(
        F.lit("seniority_trends"), "posted_date", "seniority_category", null("string", "company_name"), "job_count", null("long", "flagged"),
        "pct_of_total", null("double", "a"), null("double", "d"))
    days = [null("date", "posted_date"), null("string", "seniority_category"), "company_name"]
    ghosts = models.ghost_postings(jobs).select(
        F.lit("ghost_postings"), *days, "total_tech_postings", "ghost_posting_count", "ghost_pct", "avg_applicants", "avg_days_listed")
    entry = models.entry_level_competition(jobs).select(
        F.lit("entry_level_competition"), *days, "entry_level_postings", "remote_count", "remote_pct", "avg_applicants", "avg_days_listed")
    return rows_of(trends.union(ghosts).union(entry))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_equal_a_rebuild_after_changes_in_any_order(spark, data_dir, folder, tmp_path, monkeypatch):
    raw = Tables(spark, f"{data_dir}/{folder}").job_postings
    source, marts = str(tmp_path / "source"), str(tmp_path / "marts")
    run = lambda: changed_marts.start_changed_marts(spark, source, str(tmp_path / "state"), str(tmp_path / "sums"), marts, max_files_per_trigger=2).awaitTermination()
    part = F.pmod(F.xxhash64("listed_time", "views", "job_id"), F.lit(3))
    arrived = raw.where(part == 0)
    arrived.repartition(2).write.parquet(source)
    run()
    assert_same_rows(rows_of(changed_marts.read_marts(spark, marts)), _rebuilt(arrived), tolerance=1e-6)
    raw.where(part != 0).repartition(2).write.mode("append").parquet(source)
    publish = changed_marts.publish
    monkeypatch.setattr(changed_marts, "publish", lambda *args: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(changed_marts, "publish", publish)
    raw.limit(50).write.mode("append").parquet(source)  # repeats
    run()
    assert_same_rows(rows_of(changed_marts.read_marts(spark, marts)), _rebuilt(raw), tolerance=1e-6)


def test_changes_of_marts_need_no_python_call_per_job(spark, odd, tmp_path):
    query = changed_marts.start_changed_marts(
        spark, Tables(spark, odd).path("job_postings"), *(str(tmp_path / name) for name in ("state", "sums", "marts")))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
