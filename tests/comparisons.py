"""Comparing Spark results with DuckDB statements and with each other."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, comparable tuples."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, root: str, tables) -> list[tuple]:
    """Run SQL in DuckDB over Parquet tables registered as views by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(_plain(v)) for v in r) for r in out), key=repr)


def _plain(v):
    import datetime
    import decimal

    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple], tolerance: float = 0.0101):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                # Rounded ratios may differ by one unit in the last kept digit
                # between engines that round a double's binary value and its
                # decimal text; anything larger is a real difference.
                assert abs(x - y) <= tolerance + 1e-9, (a, e)
            else:
                assert x == y, (a, e)
