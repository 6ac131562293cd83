"""Merging batches of records into a keyed Parquet table.

Each batch is reduced to its latest record and record count per key and stored
as a partition named by the batch's id, so merging writes no more than the
batch and leaves all earlier files in place. Merging a batch again replaces its
own partition by the same rows. Readers get one row per key, the latest of all
partitions; :func:`compact` keeps their number small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "merged_batch"


def _latest(rows: DataFrame, key: str, order_col: str, columns: list[str], versions) -> DataFrame:
    # A struct orders missing values first; max_by alone would skip them.
    record = F.max_by(F.struct(*columns), F.struct(order_col)).alias("record")
    return rows.groupBy(key).agg(record, versions.alias("versions")).select("record.*", "versions")


def _store(rows: DataFrame, table_path: str, batch_id: str) -> None:
    writer = rows.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(table_path)


def merge_latest(table_path: str, batch: DataFrame, batch_id: str, key: str, order_col: str) -> None:
    """Merge ``batch`` into the table at ``table_path``: per key, the record
    with the greatest ``order_col`` of all batches counts."""
    _store(_latest(batch, key, order_col, batch.columns, F.count("*")), table_path, batch_id)


def read_merged(spark: SparkSession, table_path: str, key: str, order_col: str, schema: T.StructType) -> DataFrame:
    """One row per key: its latest record, of the given columns, and
    ``versions``, the number of records merged for it."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("versions", T.LongType())])).parquet(table_path)
    return _latest(stored, key, order_col, schema.names, F.sum("versions"))


def compact(spark: SparkSession, table_path: str, new_path: str, key: str, order_col: str, schema: T.StructType) -> None:
    """Write the table to ``new_path`` with one partition for all batches so
    far. Later batches can be merged there; those in it must not be merged again."""
    _store(read_merged(spark, table_path, key, order_col, schema), new_path, "compacted")
