"""Validated and quarantined postings tables and their per-reason counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hirescope.plans import quality
from hirescope.sources.tables import Tables


def test_valid_and_quarantine_split_all_rows(spark, odd):
    raw = Tables(spark, odd).job_postings
    tagged = quality.posting_validation(raw)
    run = tempfile.mkdtemp(prefix="hirescope-valid-")
    counts = dict(quality.write_validated(tagged, f"{run}/valid", f"{run}/quarantine").collect())
    valid = spark.read.parquet(f"{run}/valid")
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert valid.count() + quarantined.count() == raw.count()
    assert valid.columns == quality.POSTING_NAMES
    assert valid.exceptAll(raw).count() == 0
    expected = dict(tagged.select(F.explode("reasons").alias("r")).groupBy("r").count().collect())
    assert counts == expected
    assert quarantined.where(F.size("reasons") == 0).count() == 0
