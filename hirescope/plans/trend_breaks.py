"""Days on which the level of a daily series shifted for good.

A series is cut into segments of constant level so that the squared distances
from the segments' means plus a penalty per segment are least. A one-day surge
rarely pays for the two extra segments it needs; a lasting change does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_SEGMENTS = "seniority_category string, first_day date, last_day date, days long, mean_postings double, total_cost double"
#: Costs closer than this, relative to each other, count as equal.
_EQUAL = 1e-9


def penalty_per_segment(values: np.ndarray) -> float:
    """Twice the day-to-day noise times the logarithm of the series' length."""
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
    return 2 * float(noise) * float(np.log(len(values)))


def best_cut(values: np.ndarray, penalty: float) -> list[int]:
    """Start of each segment of the cheapest cut; among equal costs, of one with
    the fewest segments.

    Exact: the cheapest cut up to a day is found from those up to earlier days.
    A start that is already dearer than the cheapest cut up to today can't
    become part of a better one later and is dropped, so a series with breaks
    takes time nearly proportional to its length.
    """
    n = len(values)
    centred = values - values.mean()  # keeps the sums of squares small
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost, segments, start = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    open_starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        before = cost[open_starts] + np.maximum(spread, 0.0)
        # Rounding differences add up over the days, so each may take its share only.
        margin = _EQUAL / n * (before.min() + penalty) + 1e-13 * squares[-1]
        equal = np.flatnonzero(before <= before.min() + margin)
        chosen = equal[np.argmin(segments[open_starts[equal]])]
        cost[end], start[end] = before[chosen] + penalty, open_starts[chosen]
        segments[end] = segments[start[end]] + 1
        open_starts = np.append(open_starts[before <= cost[end] + margin], end)
    starts, end = [], n
    while end > 0:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def _segments_of(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("posted_date")
    values, days = series["daily_postings"].to_numpy(dtype=np.float64), series["posted_date"].to_numpy()
    penalty = penalty_per_segment(values)
    starts = best_cut(values, penalty)
    ends = [*starts[1:], len(values)]
    parts = [values[a:b] for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "seniority_category": series["seniority_category"].iloc[0],
        "first_day": days[starts], "last_day": days[[b - 1 for b in ends]],
        "days": [len(p) for p in parts], "mean_postings": [p.mean() for p in parts],
        "total_cost": sum(float(((p - p.mean()) ** 2).sum()) + penalty for p in parts),
    })


def posting_trend_breaks(daily: DataFrame) -> DataFrame:
    """The segments of constant level of each seniority category's daily postings.

    ``daily`` has one row per category and calendar day (posted_date,
    seniority_category, daily_postings), so a task holds one number per day of
    the covered span, however many postings there are.
    """
    series = daily.select("seniority_category", "posted_date", "daily_postings")
    return series.groupBy("seniority_category").applyInPandas(_segments_of, _SEGMENTS)
