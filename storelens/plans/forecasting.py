"""Income forecasting jobs over the raw sales table of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import forecast, prediction, shifts
from storelens.plans.customers import PREDICTION_DAY
from storelens.plans.reports import REPORT_DATE, clean_rows, daily_location_revenue
from storelens.session import fresh_dir
from storelens.sources.tables import materialize, scan_sales

_SERIES_COLUMNS = ["purchase_date", "total_price"]


def _daily(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    return forecast.daily_mean_income(scan_sales(spark, data_dir, keys + _SERIES_COLUMNS), keys)


def daily_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mean order total the forecast is fitted on."""
    return _daily(spark, data_dir, [])


def fit_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted smoothing parameters, error and final state of the daily series."""
    fit = forecast.fit_holt_winters(_daily(spark, data_dir, []))
    return fit.select("alpha", "beta", "gamma", "sse", "level", "trend", "season")


def holt_winters_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of every candidate, flagging the chosen one."""
    return forecast.holt_winters_grid(_daily(spark, data_dir, []))


def forecast_daily_income(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast 14 days of mean daily income; save the history and the forecast.

    Both tables in ``out_dir`` (a new folder under the shared work folder when
    None) are replaced. With too short a history nothing is written and the
    result is empty.
    """
    work_dir = fresh_dir(spark, "forecast")
    # Both tables come from one reading of the sales and one fit.
    daily = materialize(_daily(spark, data_dir, []), work_dir, "daily_income")
    fit = materialize(forecast.fit_holt_winters(daily), work_dir, "daily_income_fit")
    rows = forecast.forecast_from_fit(fit)
    if fit.isEmpty():
        return rows
    materialize(daily, out_dir or work_dir, "daily_income_history")
    return materialize(rows, out_dir or work_dir, "daily_income_forecast")


def forecast_income_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of mean daily income for every stored location value."""
    return forecast.forecast_income(scan_sales(spark, data_dir, ["location"] + _SERIES_COLUMNS), ["location"])


def forecast_income_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of mean daily income for every stored product id."""
    return forecast.forecast_income(scan_sales(spark, data_dir, ["product_id"] + _SERIES_COLUMNS), ["product_id"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 14 observations and measure the forecast on them."""
    return forecast.forecast_backtest(_daily(spark, data_dir, []))


def unusual_income_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a location's mean income departed sharply from its fitted model."""
    return forecast.unusual_days(_daily(spark, data_dir, ["location"]), ["location"])


def revenue_level_shifts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Dates on which a location's daily revenue moved to a lastingly higher or lower level."""
    return shifts.level_shifts(daily_location_revenue(spark, data_dir, as_of))


def forecast_product_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, day: dt.date = PREDICTION_DAY, as_of=REPORT_DATE
) -> DataFrame:
    """Units of each product that each location will sell in the four weeks from ``day``, and what it did sell.

    Saves the model and a one-row table with its mean absolute error beside
    that of a constant prediction, the mean of the four weeks before.
    """
    out_dir = out_dir or fresh_dir(spark, "demand")
    keys = ["location", "product_id"]
    dated = clean_rows(spark, data_dir, as_of).where(F.col("purchase_date").isNotNull())
    daily = dated.groupBy(*keys, "purchase_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("amount"))
    daily = materialize(daily, out_dir, "product_days")
    days = prediction.reference_days(day, prediction.TRAINING_PERIODS + 1)
    examples = materialize(prediction.windowed_features(daily, keys, days), out_dir, "demand_examples")
    model = prediction.train_demand_model(examples.where(F.col("day") < day))
    model.write().overwrite().save(f"{out_dir}/demand_model")
    scored = prediction.predict_demand(model, examples.where(F.col("day") == day))
    scored = materialize(scored.select(*keys, "upcoming", "predicted", "amount_28"), out_dir, "product_demand")
    errors = scored.crossJoin(F.broadcast(scored.agg(F.avg("amount_28").alias("constant")))).agg(
        F.avg(F.abs(F.col("upcoming") - F.col("predicted"))).alias("model_error"),
        F.avg(F.abs(F.col("upcoming") - F.col("constant"))).alias("constant_error"),
    )
    materialize(errors, out_dir, "demand_model_errors")
    return scored.select(*keys, F.col("upcoming").alias("actual_units"), F.col("predicted").alias("predicted_units"))
