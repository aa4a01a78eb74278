"""Table rebuild jobs: the cleaned sales table and the tables derived from it.

Each rebuild replaces its table wholly in ``out_dir`` (a new folder under
the shared work folder when None). The combined job writes the cleaned
table first and derives the product dimension and the demographics from the
stored table, so the three tables agree and the raw table is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import cleaning, views
from storelens.operators.layout import spread_rows
from storelens.plans.reports import REPORT_DATE, clean_rows
from storelens.session import fresh_dir
from storelens.sources.tables import materialize

# Views published for SQL users, each over the cleaned sales.
VIEW_NAMES = [
    "sales_trends",
    "product_performance",
    "location_analysis",
    "device_purchasing_analysis",
    "time_analysis",
    "customer_segments",
]


def _stored_clean(spark: SparkSession, data_dir: str, out_dir: str, as_of) -> DataFrame:
    """Write the cleaned rows as several files (a few-partition source is spread first)."""
    return materialize(spread_rows(clean_rows(spark, data_dir, as_of)), out_dir, "clean_sales")


def rebuild_clean_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Replace the cleaned sales table."""
    return _stored_clean(spark, data_dir, out_dir or fresh_dir(spark, "tables"), as_of)


def rebuild_product_categories(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Replace the product dimension."""
    dim = cleaning.product_categories(clean_rows(spark, data_dir, as_of))
    return materialize(dim, out_dir or fresh_dir(spark, "tables"), "product_categories")


def rebuild_user_demographics(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Replace the per-customer demographics table."""
    demo = views.user_demographics(clean_rows(spark, data_dir, as_of))
    return materialize(demo, out_dir or fresh_dir(spark, "tables"), "user_demographics")


def rebuild_sales_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=REPORT_DATE) -> DataFrame:
    """Replace the cleaned table, then the dimension and demographics derived from it."""
    out_dir = out_dir or fresh_dir(spark, "tables")
    clean = _stored_clean(spark, data_dir, out_dir, as_of)
    materialize(cleaning.product_categories(clean), out_dir, "product_categories")
    materialize(views.user_demographics(clean), out_dir, "user_demographics")
    return clean


def register_views(spark: SparkSession, clean: DataFrame, as_of=REPORT_DATE) -> list[str]:
    """Publish the analytic views over ``clean`` as temporary views; returns their names."""
    built = {
        "sales_trends": views.sales_trends(clean),
        "product_performance": views.product_performance(clean),
        "location_analysis": views.location_analysis(clean),
        "device_purchasing_analysis": views.device_purchasing_analysis(clean),
        "time_analysis": views.time_analysis(clean),
        "customer_segments": views.customer_segments(clean, as_of),
    }
    for name in VIEW_NAMES:
        built[name].createOrReplaceTempView(name)
    return VIEW_NAMES


def publish_analytic_views(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Register the six views over the cleaned sales; returns each view's name, columns and number of rows."""
    names = register_views(spark, clean_rows(spark, data_dir, as_of), as_of)
    listed = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(", ".join(spark.table(name).columns)).alias("columns"), "rows"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, listed)
