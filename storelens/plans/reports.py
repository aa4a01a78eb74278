"""Report jobs over a folder of tables: cleaned-sales views, trends and quality checks.

Each job is a function of ``(spark, data_dir)`` returning a lazy DataFrame;
the caller decides whether to collect, show or write it. Cleaning is a
row-local projection fused into the scan, so deriving the cleaned rows on
the fly costs no extra pass; jobs that need a stored cleaned table use
``plans.tables``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import approx, cleaning, customers, quality, trends, views
from storelens.sources.tables import scan_sales

# Reporting date of the scheduled jobs, pinned so a rerun over the same
# snapshot gives the same recency figures; pass ``as_of`` to move it.
REPORT_DATE = "2024-12-01"


def clean_rows(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = REPORT_DATE) -> DataFrame:
    """The cleaned sales rows of ``data_dir``'s raw sales table."""
    return cleaning.clean_sales(scan_sales(spark, data_dir), as_of)


def sales_trends(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Monthly orders, customers, revenue and order value over cleaned sales."""
    return views.sales_trends(clean_rows(spark, data_dir, as_of))


def user_demographics(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per-customer activity dates, spend, devices and payment methods."""
    return views.user_demographics(clean_rows(spark, data_dir, as_of))


def product_categories(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The product dimension: distinct id and name pairs with their category."""
    return cleaning.product_categories(clean_rows(spark, data_dir, as_of))


def product_categories_as_written(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The product dimension with the legacy, never-matching category rule."""
    return cleaning.product_categories(clean_rows(spark, data_dir, as_of), literal=True)


def product_performance(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per-product volume, revenue, price, selling period and revenue per day."""
    return views.product_performance(clean_rows(spark, data_dir, as_of))


def location_analysis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per-location summary with revenue per customer and the cash share."""
    return views.location_analysis(clean_rows(spark, data_dir, as_of))


def device_purchasing_analysis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Summary per cleaned device type and payment method."""
    return views.device_purchasing_analysis(clean_rows(spark, data_dir, as_of))


def time_analysis(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Summary per weekday, month name and year of purchase."""
    return views.time_analysis(clean_rows(spark, data_dir, as_of))


def customer_segments(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customers segmented by value and activity."""
    return views.customer_segments(clean_rows(spark, data_dir, as_of), as_of)


def customer_segment_summary(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customers and spend per location, value segment and activity status."""
    return views.customer_segment_summary(customer_segments(spark, data_dir, as_of))


def customer_master(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """One record per customer, spellings of the id merged."""
    return customers.customer_master(clean_rows(spark, data_dir, as_of))


def monthly_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Monthly orders and revenue."""
    return trends.monthly_revenue(clean_rows(spark, data_dir, as_of))


def product_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Revenue and units per product name and category."""
    return trends.product_revenue(clean_rows(spark, data_dir, as_of))


def monthly_location_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Revenue per month and location."""
    return trends.monthly_location_revenue(clean_rows(spark, data_dir, as_of))


def monthly_category_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Revenue per month and product category."""
    return trends.monthly_category_revenue(clean_rows(spark, data_dir, as_of))


def device_payment_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Orders and revenue per device type and payment method."""
    return trends.device_payment_revenue(clean_rows(spark, data_dir, as_of))


def monthly_segment_counts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customers per value segment by month of last purchase."""
    return trends.monthly_segment_counts(clean_rows(spark, data_dir, as_of))


def monthly_payment_mix(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Each cleaned payment method's monthly orders, revenue and shares of the month."""
    return trends.monthly_payment_mix(clean_rows(spark, data_dir, as_of))


def customer_cohort_retention(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Customers per first-purchase month and how many buy again in each later month."""
    return trends.customer_cohort_retention(clean_rows(spark, data_dir, as_of))


def daily_location_revenue(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Daily orders and revenue per location."""
    return trends.daily_location_revenue(clean_rows(spark, data_dir, as_of))


def raw_vs_clean_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows and revenue of the raw table beside the cleaned figures."""
    return trends.raw_vs_clean_monthly_revenue(scan_sales(spark, data_dir))


def raw_sales_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values per raw sales column."""
    return quality.raw_sales_quality_profile(scan_sales(spark, data_dir))


def repeated_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once, with their number of copies."""
    return quality.repeated_sales_rows(scan_sales(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Product ids sold under several names, with rows and revenue per name."""
    return quality.product_name_conflicts(clean_rows(spark, data_dir, as_of))


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored location spellings and the cleaned location each becomes."""
    return quality.location_spellings(scan_sales(spark, data_dir, ["location"]))


def approx_monthly_unique_customers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx.approx_monthly_unique_customers(clean_rows(spark, data_dir, as_of))


def approx_product_unique_customers(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Estimated distinct customers per product."""
    return approx.approx_product_unique_customers(clean_rows(spark, data_dir, as_of))


def approx_location_median_order_value(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Estimated median order total per location."""
    return approx.approx_location_median_order_value(clean_rows(spark, data_dir, as_of))


def approx_top_products_by_units(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """The ten products with the most units sold."""
    return approx.approx_top_products_by_units(clean_rows(spark, data_dir, as_of))
