"""Keyed merge: any split and order of the batches yields one row per key with
its latest record and its version count; re-merging changes nothing."""

from __future__ import annotations

import pathlib
import tempfile

from pyspark.sql import functions as F

from hirescope.operators.keyed_merge import compact, merge_latest, read_merged
from hirescope.sources.tables import POSTING_COLUMNS, Tables

NAMES = [n for n, _ in POSTING_COLUMNS]


def _expected(raw):
    return raw.groupBy("job_id").agg(F.max("listed_time").alias("lt"), F.count(F.lit(1)).alias("v"))


def _check(out, raw):
    got = out.select("job_id", F.col("listed_time").alias("lt"), F.col("versions").alias("v"))
    exp = _expected(raw)
    assert got.count() == exp.count() == raw.select("job_id").distinct().count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    # Every stored record is one of the job id's input records.
    assert out.select(*NAMES).exceptAll(raw.select(*NAMES)).count() == 0


def _files(path):
    return {f: f.stat().st_mtime_ns for f in pathlib.Path(path).rglob("*.parquet")}


def test_merging_leaves_earlier_batches_in_place(spark, tmp_path):
    schema = spark.createDataFrame([], "k string, at double, v long").schema
    path = str(tmp_path / "t")
    batches = {
        "first": [("a", 1.0, 1), ("a", 3.0, 2), (None, None, 3), ("b", 2.0, 4)],
        "second": [("a", 2.0, 5), ("b", 5.0, 6), ("c", None, 7)],
        "none": [],
    }
    merge = lambda name, to=path: merge_latest(to, spark.createDataFrame(batches[name], schema), name, "k", "at")
    merge("first")
    before = _files(path)
    for name in ("second", "none", "second"):
        merge(name)
    assert before.items() <= _files(path).items()
    expected = {("a", 3.0, 2, 3), (None, None, 3, 1), ("b", 5.0, 6, 2), ("c", None, 7, 1)}
    read = lambda p: {tuple(r) for r in read_merged(spark, p, "k", "at", schema).collect()}
    assert read(path) == expected

    small = str(tmp_path / "small")
    compact(spark, path, small, "k", "at", schema)
    assert read(small) == expected
    merge_latest(small, spark.createDataFrame([("c", 1.0, 8)], schema), "third", "k", "at")
    assert read(small) == expected - {("c", None, 7, 1)} | {("c", 1.0, 8, 2)}
