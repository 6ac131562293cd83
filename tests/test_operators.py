"""Small relational building blocks on rows built by the test."""

from __future__ import annotations

from hirescope.operators.relational import multiset_equal, text_key


def test_multiset_equal_sees_nulls_blanks_and_repeats(spark):
    base = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    assert multiset_equal(base, spark.createDataFrame([(2, None), (1, "a"), (1, "a")], "k long, v string"))
    assert not multiset_equal(base, spark.createDataFrame([(1, "a"), (2, None)], "k long, v string"))
    assert not multiset_equal(base, spark.createDataFrame([(1, "a"), (1, "a"), (2, "")], "k long, v string"))


def test_text_key_keeps_short_values_and_digests_long_ones(spark):
    long_a, long_b = "x" * 100, "x" * 99 + "y"
    df = spark.createDataFrame([("ab",), (long_a,), (long_b,), (None,), (long_a,)], "s string")
    keys = [r[0] for r in df.select(text_key("s")).collect()]
    assert keys[0] == "=ab" and keys[3] is None
    assert keys[1] == keys[4] != keys[2] and keys[1].startswith("#") and len(keys[1]) == 65


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path):
    from hirescope.__main__ import jobs, main

    assert "seniority_trends" in jobs() and "_staged" not in jobs()
    out = str(tmp_path / "trends")
    assert main(["seniority_trends", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
