"""Cleaning of raw sales rows and the product dimension built from them.

``clean_sales`` is a chain of row-local rules: it plans as a filter and a
projection fused into the scan, with no shuffle, so it scales with the
number of executors and can run unchanged on a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import cleaning as rules
from storelens.functions.values import as_of_date
from storelens.schemas import CLEAN_COLUMNS, SALES_COLUMNS


def drop_missing_product(df: DataFrame) -> DataFrame:
    """Keep rows with a product id; an empty id is kept."""
    return df.filter(rules.keeps_row(F.col("product_id")))


def normalize_gender(df: DataFrame) -> DataFrame:
    return df.withColumn("gender", rules.normalize_gender(F.col("gender")))


def normalize_location(df: DataFrame) -> DataFrame:
    return df.withColumn("location", rules.normalize_location(F.col("location")))


def repair_amounts(df: DataFrame) -> DataFrame:
    """Absolute unit price, quantity at least one, total recomputed from both."""
    return df.withColumns(
        {
            "unit_price": rules.repaired_unit_price(F.col("unit_price")),
            "quantity": rules.repaired_quantity(F.col("quantity")),
            "total_price": rules.repaired_total_price(F.col("unit_price"), F.col("quantity")),
        }
    )


def normalize_device(df: DataFrame) -> DataFrame:
    return df.withColumn("device_type", rules.normalize_device(F.col("device_type")))


def normalize_payment(df: DataFrame) -> DataFrame:
    return df.withColumn("purchasing_type", rules.normalize_payment(F.col("purchasing_type")))


def add_calendar_columns(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Days in stock, weekday and month names, year, and a purchased-today flag."""
    purchase = F.col("purchase_date")
    return df.withColumns(
        {
            "days_in_stock": F.datediff(purchase, F.col("stock_date")),
            "purchase_day": F.dayname(purchase),
            "purchase_month": F.monthname(purchase),
            "purchase_year": F.year(purchase),
            "is_today_purchase": F.when(purchase == as_of_date(as_of), F.lit(1)).otherwise(F.lit(0)),
        }
    )


def clean_sales(raw: DataFrame, as_of: str | dt.date | None = None, keep: list[str] | None = None) -> DataFrame:
    """The cleaned sales rows: the 13 raw columns repaired, then 5 calendar columns.

    Rows without a product id are dropped; repeated rows are kept.
    ``as_of`` is the reporting date (today when None). ``keep`` names further
    columns of ``raw`` that follow unchanged.
    """
    df = raw.select(*SALES_COLUMNS, *(keep or []))
    df = (
        df.transform(drop_missing_product)
        .transform(normalize_gender)
        .transform(normalize_location)
        .transform(repair_amounts)
        .transform(normalize_device)
        .transform(normalize_payment)
        .transform(add_calendar_columns, as_of)
    )
    return df.select(*CLEAN_COLUMNS, *(keep or []))


def product_categories(clean: DataFrame, literal: bool = False) -> DataFrame:
    """Distinct (product_id, product_name) pairs with a category from the name.

    An id sold under two names gives two rows. ``literal=True`` applies the
    legacy category rule, which leaves every product "Other".
    """
    pairs = clean.select("product_id", "product_name").distinct()
    return pairs.withColumn("product_category", rules.product_category(F.col("product_name"), literal))
