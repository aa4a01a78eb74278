"""Daily income series and additive Holt-Winters forecasts, fitted on executors.

The series is the daily mean order total. Smoothing is fitted by grid
search over (alpha, beta, gamma) with the additive-trend, additive-season
recurrences (Winters 1960; Hyndman et al. 2002), with period ``m``, level l,
trend b, season s and one-step error e:

    e[t] = y[t] - (l[t-1] + b[t-1] + s[t-m])
    l[t] = l[t-1] + b[t-1] + alpha * e[t]
    b[t] = b[t-1] + alpha * beta * e[t]
    s[t] = s[t-m] + gamma * e[t]
    forecast(h) = l[n] + h * b[n] + s[n - m + 1 + (h-1) mod m]

started from the means A, B of the first two periods:
b[0] = (B - A) / m, l[0] = A - b[0] * (m+1) / 2, s[j-m] = y[j] - l[0] - j * b[0].

Days are not filled in, so the period counts observations.

How it runs: the daily means come from one aggregation (partial aggregation
before the shuffle). Each series is then gathered into one array -- it holds
one value per calendar day, so its size is bounded by the calendar, not by
the number of sales rows. A candidate is fitted by folding the array with
the SQL ``aggregate`` function inside the JVM, and the winner is the minimum
of a (sse, alpha, beta, gamma, ...) struct. A single series is expanded into
one row per candidate, so that its candidates are fitted in parallel; where
there is a series per key, each series stays in place and tries all its
candidates there, so it is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 7
HORIZON = 14
# A day is unusual when it misses its expected income by this many root mean
# squared errors, and by more than rounding noise.
UNUSUAL_DEVIATIONS = 3.0
SMALLEST_DEVIATION = 1e-6
# Candidate smoothing weights in tenths: alpha from {1,3,5,7,9}, beta and gamma
# from {0,1,3}, with beta <= alpha and gamma <= 10 - alpha (39 candidates).
ALPHA_TENTHS = (1, 3, 5, 7, 9)
BETA_TENTHS = (0, 1, 3)
GAMMA_TENTHS = (0, 1, 3)


def candidate_grid() -> list[tuple[float, float, float]]:
    """The (alpha, beta, gamma) candidates in ascending order."""
    return [
        (a / 10, b / 10, g / 10)
        for a in ALPHA_TENTHS
        for b in BETA_TENTHS
        for g in GAMMA_TENTHS
        if b <= a and g <= 10 - a
    ]


def daily_mean_income(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series and non-NULL purchase date: mean order total, a NULL total counting as 0."""
    keys = list(keys)
    return (
        raw.filter(F.col("purchase_date").isNotNull())
        .groupBy(*keys, "purchase_date")
        .agg(F.avg(F.coalesce(F.col("total_price"), F.lit(0)).cast("double")).alias("total_income"))
        .select(*keys, F.col("purchase_date").alias("date"), "total_income")
    )


def daily_series(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per series: its values and dates in date order, count and last date."""
    keys = list(keys)
    points = F.array_sort(F.collect_list(F.struct("date", "total_income")))
    grouped = daily.groupBy(*keys).agg(points.alias("points")) if keys else daily.agg(points.alias("points"))
    return grouped.filter(F.size("points") > 0).select(
        *keys,
        F.col("points.total_income").alias("y"),
        F.col("points.date").alias("dates"),
        F.element_at("points", -1)["date"].alias("last_date"),
        F.size("points").cast("bigint").alias("n"),
    )


def _sum_expr(arr: str) -> str:
    return f"aggregate({arr}, CAST(0 AS DOUBLE), (acc, x) -> acc + x)"


def _fit_sql(y: str, m: int, candidate: str = "", keep_errors: bool = False) -> str:
    """SQL for the final state and squared error of one candidate over the array ``y``.

    ``candidate`` is the prefix of its alpha, beta and gamma. With
    ``keep_errors`` the state also lists every one-step error.

    The state is a struct of scalars -- level, trend, the last ``m`` season
    terms oldest first, and the running sse -- so a step builds no season
    array; the one-step error is named once through a one-element
    ``transform``.
    """
    a = f"({_sum_expr(f'slice({y}, 1, {m})')} / {m})"
    b = f"({_sum_expr(f'slice({y}, {m + 1}, {m})')} / {m})"
    b0 = f"(({b} - {a}) / {m})"
    l0 = f"({a} - {b0} * CAST({(m + 1) / 2} AS DOUBLE))"
    seasons = [f"s{j}" for j in range(m)]
    start_terms = ", ".join(f"'{seasons[j - 1]}', element_at({y}, {j}) - {l0} - {j} * {b0}" for j in range(1, m + 1))
    errors_start = ", 'errors', CAST(array() AS ARRAY<DOUBLE>)" if keep_errors else ""
    errors_step = ", 'errors', concat(st.errors, array(e))" if keep_errors else ""
    errors_end = ", 'errors', st.errors" if keep_errors else ""
    start = f"named_struct('level', {l0}, 'trend', {b0}, {start_terms}, 'sse', CAST(0 AS DOUBLE){errors_start})"
    shifted = ", ".join(f"'{seasons[j]}', st.{seasons[j + 1]}" for j in range(m - 1))
    step = (
        "transform(array(x - st.level - st.trend - st.s0), e -> named_struct("
        f"'level', st.level + st.trend + {candidate}alpha * e, "
        f"'trend', st.trend + {candidate}alpha * {candidate}beta * e, "
        f"{shifted}, '{seasons[-1]}', st.s0 + {candidate}gamma * e, "
        f"'sse', st.sse + e * e{errors_step}))[0]"
    )
    finish = f"st -> named_struct('level', st.level, 'trend', st.trend, 'season', array({', '.join('st.' + s for s in seasons)}), 'sse', st.sse{errors_end})"
    return f"aggregate({y}, {start}, (st, x) -> {step}, {finish})"


def _grid_column() -> Column:
    return F.array(
        *[
            F.struct(F.lit(a).alias("alpha"), F.lit(b).alias("beta"), F.lit(g).alias("gamma"))
            for a, b, g in candidate_grid()
        ]
    )


def _with_candidates(series: DataFrame) -> DataFrame:
    return series.withColumn("candidate", F.explode(_grid_column())).select("*", "candidate.*").drop("candidate")


def candidate_fits(series: DataFrame, keys: Sequence[str] = (), period: int = PERIOD, fit_column: str = "y") -> DataFrame:
    """Every candidate's final state and sse per series; series under two periods drop out."""
    keys = list(keys)
    usable = series.filter(F.size(fit_column) >= 2 * period)
    # The series table is small in bytes but each row is a long fold, so the
    # (series, candidate) rows are spread by their key over the shuffle
    # partitions: a user-set partition count is kept as it is by adaptive
    # execution, which would otherwise coalesce them into very few tasks.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = _with_candidates(usable).repartition(parts, *keys, "alpha", "beta", "gamma")
    fitted = candidates.withColumn("state", F.expr(_fit_sql(fit_column, period)))
    # The series values are not needed after the fold; leaving them out keeps
    # the winner selection from shuffling one copy of the series per candidate.
    return fitted.select(
        *keys,
        *[c for c in usable.columns if c not in (*keys, fit_column, "dates")],
        "alpha",
        "beta",
        "gamma",
        F.col("state.sse").alias("sse"),
        F.col("state.level").alias("level"),
        F.col("state.trend").alias("trend"),
        F.col("state.season").alias("season"),
    )


def choose_candidates(fits: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The least-sse candidate per series; ties go to the smallest (alpha, beta, gamma)."""
    keys = list(keys)
    rest = [c for c in fits.columns if c not in keys and c not in ("sse", "alpha", "beta", "gamma")]
    best = F.min(F.struct("sse", "alpha", "beta", "gamma", *rest)).alias("best")
    grouped = fits.groupBy(*keys).agg(best) if keys else fits.agg(best)
    return grouped.filter(F.col("best").isNotNull()).select(*keys, "best.*")


def fitted_series(daily: DataFrame, keys: Sequence[str], period: int = PERIOD) -> DataFrame:
    """One row per keyed series with its points and winning candidate; series under two periods drop out.

    The days are partitioned by key up front, with a fixed partition count
    that adaptive execution keeps, because the rows are few but each is a
    long fold; gathering the series then needs no further shuffle.
    """
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = daily_series(daily.repartition(parts, *keys), keys).filter(F.size("y") >= 2 * period)
    state = "named_struct('sse', f.sse, 'alpha', c.alpha, 'beta', c.beta, 'gamma', c.gamma, 'level', f.level, 'trend', f.trend, 'season', f.season)"
    fits = f"transform(grid, c -> transform(array({_fit_sql('y', period, 'c.')}), f -> {state})[0])"
    return series.withColumn("grid", _grid_column()).withColumn("best", F.expr(f"array_min({fits})")).select(
        *series.columns, "best.*"
    )


def fit_holt_winters(daily: DataFrame, keys: Sequence[str] = (), period: int = PERIOD) -> DataFrame:
    """Fitted parameters, sse and final level, trend and season per series."""
    keys = list(keys)
    chosen = fitted_series(daily, keys, period) if keys else choose_candidates(candidate_fits(daily_series(daily), period=period))
    return chosen.select(*keys, "alpha", "beta", "gamma", "sse", "level", "trend", "season", "n", "last_date")


def unusual_days(daily: DataFrame, keys: Sequence[str], period: int = PERIOD, limit: float = UNUSUAL_DEVIATIONS) -> DataFrame:
    """Days whose income missed the fitted model's one-step expectation by more than ``limit`` root mean squared errors."""
    fitted = fitted_series(daily, keys, period)
    errors = F.expr(_fit_sql("y", period, keep_errors=True))["errors"]
    days = fitted.select(*keys, F.sqrt(F.col("sse") / F.col("n")).alias("_rmse"), F.explode(F.arrays_zip("dates", "y", errors.alias("e"))).alias("day"))
    deviation = F.col("day.e")
    return days.filter((F.abs(deviation) > limit * F.col("_rmse")) & (F.abs(deviation) > SMALLEST_DEVIATION)).select(
        *keys,
        F.col("day.dates").alias("date"),
        F.col("day.y").alias("total_income"),
        (F.col("day.y") - deviation).alias("expected_income"),
        deviation.alias("deviation"),
    )


def holt_winters_grid(daily: DataFrame, keys: Sequence[str] = (), period: int = PERIOD) -> DataFrame:
    """Every candidate's sse per series, flagging the one the fit keeps."""
    keys = list(keys)
    fits = candidate_fits(daily_series(daily, keys), keys, period)
    window = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ranking = F.struct("sse", "alpha", "beta", "gamma")
    return fits.select(
        *keys,
        "alpha",
        "beta",
        "gamma",
        "sse",
        (ranking == F.min(ranking).over(window)).alias("chosen"),
    )


def _forecast_value(h: Column, period: int) -> Column:
    return F.col("level") + h.cast("double") * F.col("trend") + F.element_at(
        F.col("season"), ((h - 1) % period + 1).cast("int")
    )


def forecast_from_fit(fit: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON, period: int = PERIOD) -> DataFrame:
    """Forecast rows ``(keys..., date, forecasted_income)`` for the days after the last one."""
    keys = list(keys)
    steps = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        *keys,
        F.date_add(F.col("last_date"), F.col("h")).alias("date"),
        _forecast_value(F.col("h"), period).alias("forecasted_income"),
    )


def forecast_income(raw: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON, period: int = PERIOD) -> DataFrame:
    """Fit one model per series of the raw sales and forecast ``horizon`` days."""
    fit = fit_holt_winters(daily_mean_income(raw, keys), keys, period)
    return forecast_from_fit(fit, keys, horizon, period)


def forecast_backtest(daily: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON, period: int = PERIOD) -> DataFrame:
    """Fit without the last ``horizon`` observations and score the forecast on them.

    Step h is compared with held-out observation h, in observation order.
    """
    keys = list(keys)
    series = daily_series(daily, keys).filter(F.col("n") - horizon >= 2 * period)
    split = series.select(
        *keys,
        F.expr(f"slice(y, 1, CAST(n - {horizon} AS INT))").alias("train"),
        F.expr(f"slice(y, CAST(n - {horizon - 1} AS INT), {horizon})").alias("held_out"),
        (F.col("n") - horizon).alias("train_observations"),
    )
    chosen = choose_candidates(candidate_fits(split, keys, period, fit_column="train"), keys)
    errors = F.transform(
        F.col("held_out"),
        lambda actual, i: actual - _forecast_value(i + 1, period),
    )
    scored = chosen.withColumn("errors", errors)
    return scored.select(
        *keys,
        F.col("train_observations").cast("bigint").alias("train_observations"),
        "alpha",
        "beta",
        "gamma",
        (F.aggregate("errors", F.lit(0.0), lambda acc, e: acc + F.abs(e)) / horizon).alias("mae"),
        F.sqrt(F.aggregate("errors", F.lit(0.0), lambda acc, e: acc + e * e) / horizon).alias("rmse"),
    )
