"""Table writers: replaced snapshots, partitioned and sorted marts, CSV folders.

Every writer replaces its target (static overwrite), so a rerun whose data
covers fewer partitions leaves no stale partition behind. Overwrites are not
atomic for concurrent readers of the same folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a flat raw table with the given rows."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned_sorted(df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str]) -> None:
    """Replace a table partitioned by one column, rows sorted within files by
    ``sort_by`` so row-group statistics let readers skip."""
    (
        df.repartition(F.col(partition_by))
        .sortWithinPartitions(partition_by, *sort_by)
        .write.mode("overwrite")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Replace an unpartitioned table, range-partitioned and sorted by
    ``sort_by`` so each file holds a contiguous key range."""
    df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Replace a CSV lake folder. NULL is written as an unquoted empty field
    and the empty string as ``""``; blanks are never trimmed."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
