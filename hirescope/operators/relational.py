"""Relational building blocks: projections, child counts, totals, rates, top-k.

Each takes and returns a DataFrame. None of them collects data to the driver;
aggregations are written as one ``groupBy().agg()`` so Spark can combine
partial results on the map side before the shuffle, which keeps a key that
holds a large share of the rows from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.scalars import percent


def project_rename(df: DataFrame, mapping: Mapping[str, Column | str], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select columns under new names (output name -> source column or
    expression) and append constant columns."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()]
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column; empty strings and NaN stay."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def left_join_child_count(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Attach to every parent row the number of child rows with its key, 0 when
    none.

    The child side is counted per key before the join, so the join is
    one-to-one per parent row and never fans out; a hot key reaches the
    shuffle as one partially aggregated row per map task.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return parent.join(counts, on=key, how="left").select(
        *[F.col(c) for c in parent.columns],
        F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name),
    )


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row.

    The one-row side is an ungrouped aggregate, so its size is fixed at one
    row and broadcasting it is always safe.
    """
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))


def with_grand_total(grouped: DataFrame, count_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``count_col`` over all rows of an already aggregated
    frame.

    The sum is a window over the whole frame, which Spark evaluates in one
    partition; that is meant for aggregates whose size is bounded by the
    domain (days x categories, labels, years), never for raw rows. It keeps
    the plan a single pass: a separate aggregate joined back would scan and
    aggregate the input a second time.
    """
    return grouped.withColumn(total_col, F.sum(count_col).over(Window.partitionBy()).cast("long"))


def share_of_total(grouped: DataFrame, count_col: str, total_col: str, pct_col: str, digits: int = 4) -> DataFrame:
    """Add the grand total of ``count_col`` and each row's percentage of it,
    for a grouped frame of bounded size (see :func:`with_grand_total`)."""
    return with_grand_total(grouped, count_col, total_col).withColumn(
        pct_col, percent(F.col(count_col), F.col(total_col), digits)
    )


def having_min_count(df: DataFrame, col: str, minimum: int) -> DataFrame:
    """Keep grouped rows whose count column is at least ``minimum``."""
    return df.where(F.col(col) >= F.lit(minimum))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered step: each partition keeps
    its own best k and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(_single_window(order)).cast("long"))
    return numbered


def _single_window(order: Sequence[Column]):
    # Applied to at most k rows that already sit in one partition after limit().
    return Window.orderBy(*order)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns missing from a frame are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def text_key(c: Column | str, keep_up_to: int = 64) -> Column:
    """A grouping key equal for equal strings: short strings as they are,
    longer ones as their SHA-256 digest (tagged so the two kinds never meet).

    Grouping or comparing long texts by digest moves 64 characters through a
    shuffle instead of the whole text.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.length(col) > keep_up_to, F.concat(F.lit("#"), F.sha2(col, 256))
    ).otherwise(F.concat(F.lit("="), col))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form (NULLs kept distinct from empty strings)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows the same number of times.

    Rows are compared by digest and counted per digest on both sides, so only
    digests and counts are shuffled.
    """
    ca = a.groupBy(row_digest(a).alias("_d")).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(row_digest(b).alias("_d")).agg(F.count(F.lit(1)).alias("_nb"))
    diff = ca.join(cb, "_d", "full_outer").where(~F.col("_na").eqNullSafe(F.col("_nb")))
    return diff.limit(1).count() == 0
