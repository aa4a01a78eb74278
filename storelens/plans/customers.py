"""Customer jobs over the raw sales table of a data folder: groups, waits, recommendations and expected returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import customers, prediction, recommendations
from storelens.plans.reports import REPORT_DATE, clean_rows
from storelens.session import fresh_dir
from storelens.sources.tables import materialize

# First day of the four weeks that the saved predictions are for.
PREDICTION_DAY = dt.date(2024, 11, 3)


def time_to_next_purchase(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """How long customers take to buy again, counting those who have not returned yet."""
    return customers.time_to_next_purchase(clean_rows(spark, data_dir, as_of), as_of)


def customer_clusters(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they buy."""
    habits = customers.customer_habits(clean_rows(spark, data_dir, as_of), as_of)
    work_dir = fresh_dir(spark, "clusters")
    scored = customers.habit_scores(materialize(habits, work_dir, "customer_habits"))
    return customers.cluster_customers(materialize(scored, work_dir, "habit_scores"))


def also_bought_products(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """For each product, the other products its customers bought, and how much more often than customers in general."""
    bought = clean_rows(spark, data_dir, as_of).where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct()
    work_dir = fresh_dir(spark, "also-bought")
    bought = materialize(bought, work_dir, "bought")
    total = bought.agg(F.count_distinct("user_id")).first()[0]
    return recommendations.also_bought(materialize(recommendations.customer_bits(bought), work_dir, "customer_bits"), total)


def predict_returning_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, day: dt.date = PREDICTION_DAY, as_of=REPORT_DATE
) -> DataFrame:
    """Each customer's probability of buying in the four weeks from ``day``, and whether they did.

    Saves the model and a one-row table with its mean squared error beside
    that of a constant estimate, last period's share of returning customers.
    """
    out_dir = out_dir or fresh_dir(spark, "returning")
    dated = clean_rows(spark, data_dir, as_of).where(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull())
    daily = dated.groupBy("user_id", "purchase_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("amount"))
    daily = materialize(daily, out_dir, "customer_days")
    days = prediction.reference_days(day, prediction.TRAINING_PERIODS + 1)
    examples = materialize(prediction.windowed_features(daily, ["user_id"], days), out_dir, "return_examples")
    model = prediction.train_return_model(examples.where(F.col("day") < day))
    model.write().overwrite().save(f"{out_dir}/return_model")
    scored = prediction.predict_returns(model, examples.where(F.col("day") == day))
    result = materialize(
        scored.select("user_id", F.col("returns").alias("returned"), F.col("predicted").alias("return_probability")),
        out_dir,
        "expected_returns",
    )
    constant = examples.where(F.col("day") == days[1]).agg(F.avg(F.col("returns").cast("int")).alias("constant"))
    truth = F.col("returned").cast("int")
    errors = result.crossJoin(F.broadcast(constant)).agg(
        F.avg(F.pow(truth - F.col("return_probability"), 2)).alias("model_error"),
        F.avg(F.pow(truth - F.col("constant"), 2)).alias("constant_error"),
    )
    materialize(errors, out_dir, "return_model_errors")
    return result
