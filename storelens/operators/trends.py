"""Trend matrices over cleaned sales, in long form for heat maps and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import cleaning as rules
from storelens.functions.values import month_start
from storelens.operators.views import sales_per_dimension_product

# Per-customer segment thresholds of the monthly segment counts. They differ
# from the customer segmentation view on purpose: that one also weighs
# purchase days and groups by gender and location too.
SEGMENT_HIGH_SPENT = 1000
SEGMENT_MEDIUM_SPENT = 500


def _month():
    return month_start(F.col("purchase_date")).alias("month")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per month of purchase."""
    return (
        clean.groupBy(_month())
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


def grown_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months with more orders in ``after`` than in ``before``, with the orders and revenue of both."""
    old = before.select(F.col("month").alias("_month"), F.col("total_orders").alias("_orders"), F.col("total_revenue").alias("revenue_before"))
    joined = after.join(old, after["month"].eqNullSafe(F.col("_month")), "left")
    orders_before = F.coalesce("_orders", F.lit(0).cast("bigint"))
    return joined.filter(F.col("total_orders") > orders_before).select(
        "month",
        orders_before.alias("orders_before"),
        "revenue_before",
        F.col("total_orders").alias("orders_after"),
        F.col("total_revenue").alias("revenue_after"),
    )


def product_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and units per dimension (product_name, product_category).

    Ids sharing a name merge; an id under two names counts under both.
    """
    return (
        sales_per_dimension_product(clean)
        .groupBy("product_name", "product_category")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("quantity").alias("total_quantity_sold"))
        .orderBy(F.desc_nulls_last("total_revenue"), "product_name", "product_category")
    )


def monthly_location_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (month, location)."""
    return (
        clean.groupBy(_month(), "location")
        .agg(F.sum("total_price").alias("total_revenue"))
        .orderBy(F.asc_nulls_last("month"), F.desc_nulls_last("total_revenue"), "location")
    )


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per (month, product category).

    As in the product dimension, an id under two names counts its sales under
    both, also in months that only sold one of them. After one pass over the
    sales, each id's months and names are lists no longer than the calendar
    and the id's names.
    """
    per_name = clean.groupBy("product_id", "product_name", _month()).agg(F.sum("total_price").alias("revenue"))
    per_id = per_name.groupBy("product_id").agg(
        F.collect_list(F.struct("month", "revenue")).alias("months"), F.collect_set(F.struct("product_name")).alias("names")
    )
    named = per_id.select("months", F.inline("names"))
    return (
        named.select(rules.product_category(F.col("product_name")).alias("product_category"), F.inline("months"))
        .groupBy("month", "product_category")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.asc_nulls_last("month"), F.desc_nulls_last("total_revenue"), "product_category")
    )


def device_payment_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per (device_type, purchasing_type)."""
    return (
        clean.groupBy("device_type", "purchasing_type")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "device_type", "purchasing_type")
    )


def monthly_segment_counts(clean: DataFrame) -> DataFrame:
    """Customers per value segment, by the month of their last purchase.

    Customers are ``user_id`` values alone (NULL is one customer).
    """
    per_user = clean.groupBy("user_id").agg(
        F.sum("total_price").alias("spent"), F.max("purchase_date").alias("last_purchase")
    )
    segment = (
        F.when(F.col("spent") > SEGMENT_HIGH_SPENT, F.lit("High Value"))
        .when(F.col("spent") > SEGMENT_MEDIUM_SPENT, F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )
    return (
        per_user.groupBy(month_start(F.col("last_purchase")).alias("month"), segment.alias("customer_value_segment"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.asc_nulls_last("month"), "customer_value_segment")
    )


def daily_location_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per (purchase_date, location)."""
    return clean.groupBy("purchase_date", "location").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_revenue")
    )


def raw_vs_clean_monthly_revenue(raw: DataFrame) -> DataFrame:
    """Monthly rows and revenue before and after cleaning, and their difference.

    Cleaning only drops rows and repairs amounts row by row, and never moves
    a row to another month, so both sides come from one pass over the raw
    table with conditional aggregates -- one scan, one shuffle, no join.
    """
    kept = rules.keeps_row(F.col("product_id"))
    repaired = rules.repaired_total_price(F.col("unit_price"), F.col("quantity"))
    return (
        raw.groupBy(_month())
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.sum("total_price").alias("raw_revenue"),
            F.count_if(kept).alias("clean_rows"),
            F.sum(F.when(kept, repaired)).alias("clean_revenue"),
        )
        .withColumn("revenue_difference", F.col("clean_revenue") - F.col("raw_revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


def monthly_payment_mix(clean: DataFrame) -> DataFrame:
    """Per (month, cleaned payment method): orders, revenue and their shares of the month.

    Shares divide by the month's totals, taken with a window over the
    aggregated rows (one per month and method), so no sales row is
    shuffled twice. A share is NULL when the month's total is 0 or NULL.
    """
    per_method = clean.groupBy(_month(), "purchasing_type").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_revenue")
    )
    month = Window.partitionBy("month")
    return per_method.select(
        "month",
        "purchasing_type",
        "total_orders",
        "total_revenue",
        F.try_divide(F.col("total_orders").cast("double"), F.sum("total_orders").over(month)).alias("order_share"),
        F.try_divide(F.col("total_revenue").cast("double"), F.sum("total_revenue").over(month)).alias("revenue_share"),
    )


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many buy in each later month.

    Customers are non-NULL ``user_id`` values; rows without a purchase date
    are left out. Purchases are first reduced to distinct (customer, month)
    pairs, so the per-customer window that finds the first month holds at
    most one row per month even for the busiest account.
    ``retention`` is the month's customers over the cohort's size.
    """
    activity = (
        clean.filter(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull())
        .select("user_id", _month())
        .distinct()
    )
    with_cohort = activity.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = with_cohort.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(cohort)
    return counts.select(
        "cohort_month",
        "months_since_first",
        "customers",
        F.try_divide(F.col("customers").cast("double"), size).alias("retention"),
    )
