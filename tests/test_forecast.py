"""Holt-Winters jobs against a plain-Python restatement of the recurrences."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row

from storelens.operators import forecast
from storelens.plans import forecasting

from .compare import duck_for


def py_fit(y, alpha, beta, gamma, m=7):
    a = sum(y[:m]) / m
    b_mean = sum(y[m : 2 * m]) / m
    trend = (b_mean - a) / m
    level = a - trend * ((m + 1) / 2)
    season = [y[j - 1] - level - j * trend for j in range(1, m + 1)]
    sse = 0.0
    for x in y:
        e = x - level - trend - season[-m]
        level, trend = level + trend + alpha * e, trend + alpha * beta * e
        season.append(season[-m] + gamma * e)
        sse += e * e
    return sse, level, trend, season[-m:]


def py_choose(y, m=7):
    best = None
    for a, b, g in forecast.candidate_grid():
        sse, level, trend, season = py_fit(y, a, b, g, m)
        key = (sse, a, b, g)
        if best is None or key < best[0]:
            best = (key, level, trend, season)
    (sse, a, b, g), level, trend, season = best
    return a, b, g, sse, level, trend, season


def test_grid_has_39_candidates():
    grid = forecast.candidate_grid()
    assert len(grid) == 39 and grid == sorted(grid)


def _daily(spark, values, start=dt.date(2024, 1, 1), key=None):
    rows = [Row(k=key, date=start + dt.timedelta(days=i), total_income=float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, date date, total_income double")


def test_noiseless_seasonal_series_is_recovered(spark):
    season = [-3, -2, -1, 0, -1, -2, 9]
    y = [100 + 2 * t + season[t % 7] for t in range(28)]
    rows = forecast.forecast_from_fit(forecast.fit_holt_winters(_daily(spark, y))).orderBy("date").collect()
    assert len(rows) == 14
    assert rows[0].forecasted_income == pytest.approx(153, abs=1e-6)
    assert rows[-1].forecasted_income == pytest.approx(191, abs=1e-6)
    assert rows[0].date == dt.date(2024, 1, 29)


@pytest.mark.parametrize("n", [0, 13])
def test_short_series_give_no_rows(spark, n):
    y = [float(i) for i in range(n)]
    daily = _daily(spark, y) if n else _daily(spark, [1.0]).limit(0)
    assert forecast.forecast_from_fit(forecast.fit_holt_winters(daily)).count() == 0


def test_fit_matches_python_recurrence_on_real_series(spark, sf001):
    con = duck_for(sf001)
    y = [
        r[0]
        for r in con.execute(
            "SELECT avg(coalesce(total_price, 0)) FROM raw_sales WHERE purchase_date IS NOT NULL "
            "GROUP BY purchase_date ORDER BY purchase_date"
        ).fetchall()
    ]
    want = py_choose(y)
    got = forecasting.fit_holt_winters(spark, sf001).first()
    assert (got.alpha, got.beta, got.gamma) == want[:3]
    assert got.sse == pytest.approx(want[3], rel=1e-9)
    assert got.level == pytest.approx(want[4], rel=1e-9)
    assert got.trend == pytest.approx(want[5], rel=1e-6, abs=1e-9)
    assert got.season == pytest.approx(want[6], rel=1e-9)
    grid = forecasting.holt_winters_grid(spark, sf001).collect()
    assert len(grid) == 39 and sum(r.chosen for r in grid) == 1
    chosen = [r for r in grid if r.chosen][0]
    assert (chosen.alpha, chosen.beta, chosen.gamma) == want[:3]


def test_keyed_series_fit_independently(spark):
    season = [-3, -2, -1, 0, -1, -2, 9]
    a = [100 + 2 * t + season[t % 7] for t in range(21)]
    b = [50 + math.sin(t) * 10 for t in range(30)]
    daily = _daily(spark, a, key="a").unionByName(_daily(spark, b, key="b")).unionByName(_daily(spark, [1.0] * 5, key=None))
    fits = {r.k: r for r in forecast.fit_holt_winters(daily, ["k"]).collect()}
    assert set(fits) == {"a", "b"}
    for key, y in (("a", a), ("b", b)):
        want = py_choose(y)
        assert (fits[key].alpha, fits[key].beta, fits[key].gamma) == want[:3]
        assert fits[key].sse == pytest.approx(want[3], rel=1e-9, abs=1e-9)


def test_backtest_scores_held_out_steps(spark):
    b = [50 + math.sin(t) * 10 + (t % 7) for t in range(40)]
    row = forecast.forecast_backtest(_daily(spark, b)).first()
    a, be, g, sse, level, trend, season = py_choose(b[:26])
    preds = [level + h * trend + season[(h - 1) % 7] for h in range(1, 15)]
    errs = [x - p for x, p in zip(b[26:], preds)]
    assert row.train_observations == 26
    assert (row.alpha, row.beta, row.gamma) == (a, be, g)
    assert row.mae == pytest.approx(sum(abs(e) for e in errs) / 14)
    assert row.rmse == pytest.approx(math.sqrt(sum(e * e for e in errs) / 14))


def test_forecast_job_writes_history_and_forecast(spark, sf0001, scratch_dir):
    out = forecasting.forecast_daily_income(spark, sf0001, scratch_dir + "/out")
    assert out.count() == 14
    history = spark.read.parquet(scratch_dir + "/out/daily_income_history.parquet")
    assert history.count() == forecasting.daily_mean_income(spark, sf0001).count()


def test_per_location_forecasts_match_python_recurrence(spark, sf001):
    con = duck_for(sf001)
    series = {}
    for location, day, value in con.execute(
        "SELECT location, purchase_date, avg(coalesce(total_price, 0)) FROM raw_sales "
        "WHERE purchase_date IS NOT NULL GROUP BY location, purchase_date ORDER BY location, purchase_date"
    ).fetchall():
        series.setdefault(location, []).append((day, value))
    want = {}
    for location, points in series.items():
        if len(points) < 14:
            continue
        y = [v for _, v in points]
        a, b, g, sse, level, trend, season = py_choose(y)
        last = points[-1][0]
        for h in range(1, 15):
            want[(location, last + dt.timedelta(days=h))] = level + h * trend + season[(h - 1) % 7]
    got = {(r.location, r.date): r.forecasted_income for r in forecasting.forecast_income_by_location(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-6), key


def test_unusual_days_are_those_the_fitted_model_missed(spark):
    # Made-up incomes with one outlier on day 30, and a series that its model meets exactly.
    jumpy = [50 + math.sin(t) * 10 + (t % 7) for t in range(40)]
    jumpy[30] = 400.0
    daily = _daily(spark, jumpy, key=None).unionByName(_daily(spark, [5.0] * 20, key="flat"))
    a, b, g, sse, *_ = py_choose(jumpy)
    misses = {}
    for t in range(40):
        misses[t] = jumpy[t] - py_expected(jumpy, t, a, b, g)
    assert sum(e * e for e in misses.values()) == pytest.approx(sse)
    want = {dt.date(2024, 1, 1) + dt.timedelta(days=t): e for t, e in misses.items() if abs(e) > 3 * math.sqrt(sse / 40)}
    got = forecast.unusual_days(daily, ["k"]).collect()
    assert {r.date for r in got} == set(want) and dt.date(2024, 1, 31) in want
    for r in got:
        assert r.k is None and r.deviation == pytest.approx(want[r.date])
        assert r.expected_income == pytest.approx(r.total_income - r.deviation)


def py_expected(y, t, alpha, beta, gamma):
    """The model's expectation for observation ``t``, from the state after the observations before it."""
    start = sum(y[:7]) / 7
    trend = (sum(y[7:14]) / 7 - start) / 7
    level = start - trend * 4
    season = [y[j] - level - (j + 1) * trend for j in range(7)]
    for x in y[:t]:
        e = x - level - trend - season[-7]
        level, trend = level + trend + alpha * e, trend + alpha * beta * e
        season.append(season[-7] + gamma * e)
    return level + trend + season[-7]
