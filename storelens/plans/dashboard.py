"""Dashboard jobs over the raw sales table of a data folder.

The saved dashboard view filters order totals from 1,000 to 20,000 at the
location "Harrowmere"; every job takes the range and location as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import dashboard as panels
from storelens.sources.tables import scan_sales

# The saved view of the scheduled refresh.
MIN_PRICE = 1000
MAX_PRICE = 20000
LOCATION = "Harrowmere"


def filter_sales(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Raw rows in the price range at the chosen location."""
    return panels.filter_sales(scan_sales(spark, data_dir), min_price, max_price, location)


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price slider bounds: smallest and largest order total."""
    return panels.price_bounds(scan_sales(spark, data_dir, ["total_price"]))


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location chooser entries."""
    return panels.distinct_locations(scan_sales(spark, data_dir, ["location"]))


def sales_kpis(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Revenue, orders and average order value of the filtered rows."""
    return panels.sales_kpis(scan_sales(spark, data_dir), min_price, max_price, location)


def top_products_by_units(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Five best-selling product names by units among the filtered rows."""
    return panels.top_products(scan_sales(spark, data_dir), min_price, max_price, location)


def sales_by_location(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE) -> DataFrame:
    """Revenue and orders per location within the price range."""
    return panels.sales_by_location(scan_sales(spark, data_dir), min_price, max_price)


def payment_mix(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Rows per payment method among the filtered rows."""
    return panels.payment_mix(scan_sales(spark, data_dir), min_price, max_price, location)


def device_mix(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Rows per device type among the filtered rows."""
    return panels.device_mix(scan_sales(spark, data_dir), min_price, max_price, location)


def sales_kpis_by_location(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE) -> DataFrame:
    """Headline figures for every location in one pass."""
    return panels.sales_kpis_by_location(scan_sales(spark, data_dir), min_price, max_price)


def top_products_per_location(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE) -> DataFrame:
    """Five best-selling product names of every location."""
    return panels.top_products_per_location(scan_sales(spark, data_dir), min_price, max_price)


def dashboard_refresh(spark: SparkSession, data_dir: str, min_price=MIN_PRICE, max_price=MAX_PRICE, location=LOCATION) -> DataFrame:
    """Every panel of one refresh, from a single scan, stacked in long form."""
    return panels.dashboard_refresh(scan_sales(spark, data_dir), min_price, max_price, location).long_form()
