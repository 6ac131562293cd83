"""Reports over empty tables, and samples under other layouts of the same rows."""

from __future__ import annotations

from hirescope import entrypoints as E
from hirescope.plans import quality, sketches, survey


def test_null_profile_lists_every_column_of_an_empty_table(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/job_postings.parquet").limit(0)
    rows = quality.column_null_profile(raw).collect()
    assert [r.column_name for r in rows] == raw.columns
    assert {(r.total_rows, r.null_count, r.blank_count, r.distinct_count, r.null_pct) for r in rows} == {(0, 0, 0, 0, None)}


def test_frameworks_without_survey_answers(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    answers = spark.read.parquet(f"{root}/survey_responses.parquet")
    full = survey.framework_demand_vs_usage(E.unified_jobs(spark, root), answers).collect()
    empty = survey.framework_demand_vs_usage(E.unified_jobs(spark, root), answers.limit(0)).collect()
    assert [(r.framework, r.postings) for r in empty] == [(r.framework, r.postings) for r in full]
    assert {(r.developers, r.developer_pct) for r in empty} == {(0, None)}


def test_sample_does_not_depend_on_layout(spark, data_dir):
    clean = E.clean_postings(spark, f"{data_dir}/sf0.01")
    one, other = (sketches.stratified_posting_sample(clean.repartition(n), 0.1, seed=3) for n in (2, 7))
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    assert not one.exceptAll(sketches.stratified_posting_sample(clean, 0.1, seed=4)).isEmpty()
