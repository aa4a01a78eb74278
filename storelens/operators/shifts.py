"""Lasting shifts in the level of daily series, found by an exact search over all ways to cut them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 14
PENALTY = 3.0


def best_cuts(values: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """Positions at which the cheapest split of ``values`` starts a new segment.

    A split costs the squared distances to its segments' means, plus
    ``penalty * v * ln(n)`` per cut, v being half the mean squared difference of
    neighbours. The cheapest split of every beginning of the series follows
    from those of shorter beginnings. Ties go to fewer cuts.
    """
    n = len(values)
    if n < 2 * least:
        return []
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    per_cut = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    cost, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -per_cut, -1
    for end in range(least, n + 1):
        first = np.arange(end - least + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + spread + per_cut
        near = np.flatnonzero(total <= total.min() + 1e-9 * squares[-1])
        start[end] = near[np.argmin(cuts[near])]
        cost[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found, end = [], n
    while start[end] > 0:
        end = start[end]
        found.append(int(end))
    return found[::-1]


def level_shifts(daily: DataFrame) -> DataFrame:
    """(location, shift_date, mean_before, mean_after) of daily revenue per location.

    ``daily`` has one row per location and day, so a location's series is as
    long as the calendar, whatever its sales, and fits into one task.
    """
    series = daily.where(F.col("purchase_date").isNotNull()).select(
        "location", "purchase_date", F.coalesce("total_revenue", F.lit(0)).cast("double").alias("revenue")
    )

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("purchase_date")
        revenue, dates = days["revenue"].to_numpy(), days["purchase_date"].to_numpy()
        cuts = best_cuts(revenue)
        means = [part.mean() for part in np.split(revenue, cuts)]
        return pd.DataFrame(
            {"location": days["location"].iloc[0], "shift_date": dates[cuts], "mean_before": means[:-1], "mean_after": means[1:]}
        )

    return series.groupBy("location").applyInPandas(shifts, "location string, shift_date date, mean_before double, mean_after double")
