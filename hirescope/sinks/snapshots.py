"""Tables that are replaced or extended in one step.

A store is a folder of tables whose rows are published together. Every load
writes its rows to new folders first and then adds one line to the store's
log, which names the folders that make up each table from then on. Readers
follow the last line. A load that fails before it leaves the earlier rows
readable, and folders that no line names don't count.

Earlier folders stay, so running readers can finish; remove those that the
last line doesn't name with your storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "published"
_ENTRY = "number long, tables map<string, array<string>>"


def _last_entry(spark: SparkSession, store: str) -> tuple[int, dict[str, list[str]]]:
    try:
        entries = spark.read.schema(_ENTRY).parquet(f"{store}/{_LOG}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = entries.orderBy(F.desc("number")).first()
    return (last["number"], last["tables"]) if last else (0, {})


def stage(rows: DataFrame, store: str, name: str) -> str:
    """Write rows for a table of the store to a new folder that no reader sees
    yet; returns the folder's name for :func:`publish`."""
    load = uuid.uuid4().hex
    rows.write.parquet(f"{store}/{name}/{load}")
    return load


def publish(spark: SparkSession, store: str, loads: Mapping[str, str], add: bool = False) -> None:
    """Replace each named table by its staged rows, or ``add`` them to it, all at
    once. The store's other tables stay as they are. One load may run at a time."""
    number, before = _last_entry(spark, store)
    now = before | {name: [*(before.get(name, []) if add else []), load] for name, load in loads.items()}
    spark.createDataFrame([(number + 1, now)], _ENTRY).coalesce(1).write.mode("append").parquet(f"{store}/{_LOG}")


def read_published(spark: SparkSession, store: str, name: str = "rows") -> DataFrame | None:
    """The rows that a table of the store consists of now; None if it was never published."""
    loads = _last_entry(spark, store)[1].get(name)
    return spark.read.parquet(*[f"{store}/{name}/{load}" for load in loads]) if loads else None


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Replace a table that is a store of its own, and return what it holds then."""
    publish(rows.sparkSession, table, {"rows": stage(rows, table, "rows")})
    return read_published(rows.sparkSession, table)
