"""A table laid out so that filters on either of two columns skip most files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sinks.snapshots import replace_table


def replace_laid_out(rows: DataFrame, table: str, day: str, name: str, files: int = 64) -> DataFrame:
    """Replace a table by the given rows in at most ``files`` files, each with a
    short range of days and of names; returns the table.

    Days are cut into about the square root of ``files`` spans with equally many
    rows, and each span is cut by name into files. Names run upwards in one span
    and downwards in the next, so a file across a border holds similar names
    too. The other of day and name only breaks ties, which splits a name or a
    day that holds a large share of the rows. Choose ``files`` so that one file
    fits a task: some hundred megabytes each.
    """
    spans = max(1, math.isqrt(files))
    number = F.unix_date(day)
    shares = [i / spans for i in range(1, spans)]
    borders = (rows.agg(F.percentile_approx(number, shares, 10_000)).first()[0] or []) if shares else []
    span = sum((F.when(number > border, 1).otherwise(0) for border in sorted(set(borders))), F.lit(0))
    upwards = span % 2 == 0
    order = [span, F.when(upwards, F.col(name)).asc(), F.when(~upwards, F.col(name)).desc(), F.col(day)]
    # Equal keys stay together in a range, so rows of one name and day are spread by their content.
    laid_out = rows.repartitionByRange(files, *order, F.xxhash64(*rows.columns)).sortWithinPartitions(name, day)
    return replace_table(laid_out, table)


def file_ranges(table: DataFrame, day: str, name: str) -> DataFrame:
    """Rows and least and greatest day and name of each file of a table."""
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count("*").alias("row_count"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.min(name).alias("first_name"), F.max(name).alias("last_name"))
