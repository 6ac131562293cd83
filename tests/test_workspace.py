"""Folders and checkpoints that jobs use under the shared root."""

from __future__ import annotations

from hirescope.workspace import materialize, run_folder, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    m = materialize(df)
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, df.collect()))
    plan = m._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan
