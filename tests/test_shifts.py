"""Level shifts against a search over every possible split."""

import functools
import math

import numpy as np
import pytest

from storelens.operators.shifts import best_cuts, level_shifts


def _cost(values, cuts, penalty=3.0):
    v = np.mean(np.diff(values) ** 2) / 2
    parts = np.split(values, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * v * math.log(len(values)) * len(cuts)


def _all_splits(n, least):
    @functools.cache
    def from_(start):
        found = [()] if n - start >= least else []
        for cut in range(start + least, n - least + 1):
            found += [(cut, *rest) for rest in from_(cut)]
        return found

    return from_(0)


@pytest.mark.parametrize("seed", range(12))
def test_cheapest_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=18) + np.repeat(rng.normal(0, 3, 3), 6)
    best = min(_cost(values, list(c)) for c in _all_splits(18, 3))
    assert math.isclose(_cost(values, best_cuts(values, least=3)), best, rel_tol=1e-9)


def test_short_and_flat_series_have_no_cuts():
    assert best_cuts(np.arange(27.0)) == []
    assert best_cuts(np.full(100, 7.0)) == []
    assert best_cuts(np.repeat([1.0, 9.0], 14)) == [14]


def test_locations_are_searched_apart(spark):
    rows = [(town, day, revenue) for town in ("Aton", None) for day, revenue in enumerate([100 + d % 3 for d in range(40)] + [900 + d % 3 for d in range(30)])]
    rows += [("Beth", d, 5) for d in range(20)]
    daily = spark.createDataFrame(rows, "location string, day int, total_revenue long").selectExpr(
        "location", "date_add(date'2024-01-01', day) as purchase_date", "total_revenue"
    )
    found = {r.location: r for r in level_shifts(daily).collect()}
    assert set(found) == {"Aton", None}
    assert str(found["Aton"].shift_date) == "2024-02-10" and found["Aton"].mean_before < 102 < 900 < found[None].mean_after
