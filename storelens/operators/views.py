"""Analytic views over cleaned sales.

Shared measure definitions:

* ``total_orders`` counts rows; there is no order id, so repeats count.
* ``unique_customers`` is the exact distinct count of non-NULL ``user_id``.
* ``total_revenue`` / ``total_spent`` sum ``total_price`` (NULLs skipped,
  NULL when all are NULL); ``avg_order_value`` is the mean of non-NULL totals.
* ``total_items_sold`` / ``total_quantity_sold`` sum ``quantity``.

Every view is one hash aggregation (partial aggregation before the shuffle,
so a hot key such as a walk-in account or a dominant town collapses map-side
before it reaches one task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.cleaning import product_category
from storelens.functions.values import as_of_date, month_start
from storelens.operators.layout import spread_rows

# Value segment thresholds of the customer segmentation view.
HIGH_VALUE_SPENT = 1000
HIGH_VALUE_DAYS = 5
MEDIUM_VALUE_SPENT = 500
MEDIUM_VALUE_DAYS = 3
# Activity status thresholds: days since the last purchase.
ACTIVE_DAYS = 30
AT_RISK_DAYS = 90


def _orders() -> Column:
    return F.count(F.lit(1)).alias("total_orders")


def _customers() -> Column:
    return F.count_distinct("user_id").alias("unique_customers")


def _revenue(name: str = "total_revenue") -> Column:
    return F.sum("total_price").alias(name)


def _avg_order(name: str = "avg_order_value") -> Column:
    return F.avg("total_price").alias(name)


def _items(name: str = "total_items_sold") -> Column:
    return F.sum("quantity").alias(name)


def _sorted_distinct_list(col: str) -> Column:
    """Distinct non-NULL values, sorted by code point, joined with ', '."""
    return F.array_join(F.array_sort(F.collect_set(col)), ", ")


def user_demographics(clean: DataFrame) -> DataFrame:
    """Per (user_id, gender, location): activity dates, spend, devices and payment methods.

    The distinct-value sets make this the heaviest aggregation per row, so
    a source arriving in few partitions is spread over the cores first.
    Distinct purchase days are counted as the size of the set of dates --
    bounded by the calendar -- so all three sets build in one partial and
    one final aggregation, without the two-level plan of an exact distinct
    count beside set aggregates.
    """
    return spread_rows(clean).groupBy("user_id", "gender", "location").agg(
        F.size(F.collect_set("purchase_date")).cast("bigint").alias("purchase_days"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        _revenue("total_spent"),
        _avg_order("avg_purchase_amount"),
        _sorted_distinct_list("device_type").alias("used_devices"),
        _sorted_distinct_list("purchasing_type").alias("payment_methods"),
    )


def sales_trends(clean: DataFrame) -> DataFrame:
    """Monthly orders, customers, revenue, order value, items and revenue per customer."""
    return (
        clean.groupBy(month_start(F.col("purchase_date")).alias("month"))
        .agg(_orders(), _customers(), _revenue(), _avg_order(), _items())
        .withColumn("revenue_per_customer", F.try_divide(F.col("total_revenue"), F.col("unique_customers")).cast("double"))
        .orderBy(F.asc_nulls_last("month"))
    )


def sales_per_dimension_product(clean: DataFrame) -> DataFrame:
    """Per (product_id, product_name) with its category: the figures of all sales of the id.

    Sales belong to a dimension product by id alone, so an id listed under
    two names counts its sales under both. One pass aggregates the sales per
    id and name; the ids' totals are then windows over those few rows.
    """
    per_pair = clean.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_count"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
    )
    same_id = Window.partitionBy("product_id")
    sums = ["orders", "quantity", "revenue", "unit_price_sum", "unit_price_count"]
    return per_pair.select(
        "product_id",
        "product_name",
        product_category(F.col("product_name")).alias("product_category"),
        *[F.sum(c).over(same_id).alias(c) for c in sums],
        F.min("first_purchase_date").over(same_id).alias("first_purchase_date"),
        F.max("last_purchase_date").over(same_id).alias("last_purchase_date"),
    )


def product_performance(clean: DataFrame) -> DataFrame:
    """Per dimension product: volume, revenue, mean unit price, selling period, revenue per day."""
    period = F.datediff(F.col("last_purchase_date"), F.col("first_purchase_date"))
    return sales_per_dimension_product(clean).select(
        "product_id",
        "product_name",
        "product_category",
        F.col("orders").alias("total_orders"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("revenue").alias("total_revenue"),
        F.try_divide(F.col("unit_price_sum").cast("double"), F.col("unit_price_count")).alias("avg_unit_price"),
        "first_purchase_date",
        "last_purchase_date",
        period.alias("sales_period_days"),
        F.try_divide(F.col("revenue").cast("double"), period).alias("revenue_per_day"),
    ).orderBy(F.desc_nulls_last("total_revenue"), "product_id", "product_name")


def location_analysis(clean: DataFrame, cash_label: str = "Cash") -> DataFrame:
    """Per location: customers, orders, revenue, order value, revenue per customer, cash share."""
    cash = F.sum(F.when(F.col("purchasing_type") == cash_label, F.col("total_price")).otherwise(F.lit(0)))
    return (
        clean.groupBy("location")
        .agg(_customers(), _orders(), _revenue(), _avg_order(), cash.alias("cash_revenue"))
        .select(
            "location",
            "unique_customers",
            "total_orders",
            "total_revenue",
            "avg_order_value",
            F.try_divide(F.col("total_revenue").cast("double"), F.col("unique_customers")).alias("revenue_per_customer"),
            F.try_divide(F.col("cash_revenue").cast("double") * 100, F.col("total_revenue")).alias(
                "cash_payment_percentage"
            ),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("location"))
    )


def device_purchasing_analysis(clean: DataFrame) -> DataFrame:
    """Per (device_type, purchasing_type): orders, customers, revenue, order value, items."""
    return (
        clean.groupBy("device_type", "purchasing_type")
        .agg(_orders(), _customers(), _revenue(), _avg_order(), _items())
        .orderBy(F.desc_nulls_last("total_revenue"), "device_type", "purchasing_type")
    )


def time_analysis(clean: DataFrame) -> DataFrame:
    """Per (weekday, month name, year) of purchase: orders, revenue, order value."""
    return (
        clean.groupBy("purchase_day", "purchase_month", "purchase_year")
        .agg(_orders(), _revenue(), _avg_order())
        .orderBy(F.desc_nulls_last("total_revenue"), "purchase_year", "purchase_month", "purchase_day")
    )


def value_segment(spent: Column, days: Column) -> Column:
    """High, Medium or Low Value from spend and distinct purchase days."""
    return (
        F.when((spent > HIGH_VALUE_SPENT) & (days > HIGH_VALUE_DAYS), F.lit("High Value"))
        .when((spent > MEDIUM_VALUE_SPENT) | (days > MEDIUM_VALUE_DAYS), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def activity_status(days_since_last: Column) -> Column:
    """Active, At Risk or Churned from days since the last purchase; NULL is Churned."""
    return (
        F.when(days_since_last < ACTIVE_DAYS, F.lit("Active"))
        .when(days_since_last < AT_RISK_DAYS, F.lit("At Risk"))
        .otherwise(F.lit("Churned"))
    )


def customer_segments(clean: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per (user_id, gender, location): spend, orders, tenure, recency, value segment, activity."""
    per_customer = clean.groupBy("user_id", "gender", "location").agg(
        _orders(),
        _revenue("total_spent"),
        _avg_order(),
        F.count_distinct("purchase_date").alias("purchase_days"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.min("purchase_date").alias("first_purchase_date"),
    )
    return per_customer.select(
        "user_id",
        "gender",
        "location",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "purchase_days",
        "last_purchase_date",
        F.datediff(F.col("last_purchase_date"), F.col("first_purchase_date")).alias("customer_tenure_days"),
        value_segment(F.col("total_spent"), F.col("purchase_days")).alias("customer_value_segment"),
        activity_status(F.datediff(as_of_date(as_of), F.col("last_purchase_date"))).alias("activity_status"),
    )


def customer_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and their spend per (location, value segment, activity status)."""
    return segments.groupBy("location", "customer_value_segment", "activity_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spent").alias("total_spent"),
    )
