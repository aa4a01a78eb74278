"""Sales dashboard panels over the raw (uncleaned) sales table.

The filter is a Column built from arguments, never spliced SQL text. Values
are compared exactly as stored: the dashboard shows the raw table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import fresh_dir
from storelens.sources.tables import materialize

# Slider bounds shown when the table holds no order total.
DEFAULT_MIN_PRICE = 0.0
DEFAULT_MAX_PRICE = 10000.0
# The chooser's entry meaning "no location filter".
ALL_LOCATIONS = "All Locations"
TOP_PRODUCTS = 5


def price_filter(min_price, max_price) -> Column:
    """Inclusive range on ``total_price``; a NULL total never passes."""
    return F.col("total_price").between(F.lit(min_price), F.lit(max_price))


def location_filter(location: str | None) -> Column | None:
    if location is None or location == ALL_LOCATIONS:
        return None
    return F.col("location") == F.lit(location)


def sales_filter(min_price, max_price, location: str | None = None) -> Column:
    cond = price_filter(min_price, max_price)
    loc = location_filter(location)
    return cond if loc is None else cond & loc


def filter_sales(raw: DataFrame, min_price, max_price, location: str | None = None) -> DataFrame:
    """Raw rows in the price range and, when one is given, at exactly that location."""
    return raw.filter(sales_filter(min_price, max_price, location))


def price_bounds(raw: DataFrame) -> DataFrame:
    """Smallest and largest order total over the whole table, as slider bounds."""
    return raw.agg(
        F.coalesce(F.min("total_price").cast("double"), F.lit(DEFAULT_MIN_PRICE)).alias("min_price"),
        F.coalesce(F.max("total_price").cast("double"), F.lit(DEFAULT_MAX_PRICE)).alias("max_price"),
    )


def distinct_locations(raw: DataFrame) -> DataFrame:
    """Every distinct stored location value, NULL included, ascending."""
    return raw.select("location").distinct().orderBy(F.asc_nulls_first("location"))


def _kpis(df: DataFrame, keys: list[str]) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(F.sum("total_price").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
    return agg.select(
        *keys,
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("bigint")).alias("total_revenue"),
        F.col("total_orders"),
        F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders")), F.lit(0.0)).alias(
            "avg_order_value"
        ),
    )


def sales_kpis(raw: DataFrame, min_price, max_price, location: str | None = None) -> DataFrame:
    """One row: revenue, orders and average order value of the filtered rows (all 0 when none)."""
    return _kpis(filter_sales(raw, min_price, max_price, location), [])


def sales_kpis_by_location(raw: DataFrame, min_price, max_price) -> DataFrame:
    """The headline figures for every location at once, in one aggregation."""
    return _kpis(raw.filter(price_filter(min_price, max_price)), ["location"])


def _product_units(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "product_name").agg(
        F.sum("quantity").alias("total_sold"), F.sum("total_price").alias("revenue")
    )


def _units_order() -> list[Column]:
    """Most units first (NULL last), then product name ascending (NULL last)."""
    return [F.desc_nulls_last("total_sold"), F.asc_nulls_last("product_name")]


def top_products(raw: DataFrame, min_price, max_price, location: str | None = None, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` product names with the most units sold among filtered rows, with revenue."""
    units = _product_units(filter_sales(raw, min_price, max_price, location), [])
    return units.orderBy(*_units_order()).limit(n)


def top_products_per_location(raw: DataFrame, min_price, max_price, n: int = TOP_PRODUCTS) -> DataFrame:
    """The ``n`` best-selling product names of every location, ranked 1..n.

    Rows are aggregated per (location, name) before the ranking window, so
    the window sorts one row per product name, not the sales rows.
    """
    units = _product_units(raw.filter(price_filter(min_price, max_price)), ["location"])
    rank = F.row_number().over(Window.partitionBy("location").orderBy(*_units_order()))
    return (
        units.withColumn("product_rank", rank)
        .filter(F.col("product_rank") <= n)
        .select("location", "product_name", "product_rank", "total_sold", "revenue")
    )


def sales_by_location(raw: DataFrame, min_price, max_price) -> DataFrame:
    """Revenue and orders per location in the price range; the location filter is not applied."""
    return (
        raw.filter(price_filter(min_price, max_price))
        .groupBy("location")
        .agg(F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("location"))
    )


def _usage(df: DataFrame, col: str) -> DataFrame:
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("usage_count"))
        .orderBy(F.desc("usage_count"), F.asc_nulls_last(col))
    )


def payment_mix(raw: DataFrame, min_price, max_price, location: str | None = None) -> DataFrame:
    """Rows per stored payment method among filtered rows."""
    return _usage(filter_sales(raw, min_price, max_price, location), "purchasing_type")


def device_mix(raw: DataFrame, min_price, max_price, location: str | None = None) -> DataFrame:
    """Rows per stored device type among filtered rows."""
    return _usage(filter_sales(raw, min_price, max_price, location), "device_type")


@dataclass
class DashboardPanels:
    """The panels of one dashboard refresh, each a small DataFrame."""

    bounds: DataFrame
    locations: DataFrame
    kpis: DataFrame
    top_products: DataFrame
    by_location: DataFrame
    payments: DataFrame
    devices: DataFrame

    def long_form(self) -> DataFrame:
        """All panels stacked as (panel, item, orders, units, revenue, value) rows."""
        def shape(df: DataFrame, panel: str, item, orders, units, revenue, value) -> DataFrame:
            return df.select(
                F.lit(panel).alias("panel"),
                item.cast("string").alias("item"),
                orders.cast("bigint").alias("orders"),
                units.cast("bigint").alias("units"),
                revenue.cast("bigint").alias("revenue"),
                value.cast("double").alias("value"),
            )

        none = F.lit(None)
        return (
            shape(self.bounds, "min_price", none, none, none, none, F.col("min_price"))
            .unionByName(shape(self.bounds, "max_price", none, none, none, none, F.col("max_price")))
            .unionByName(shape(self.locations, "location_choice", F.col("location"), none, none, none, none))
            .unionByName(
                shape(self.kpis, "kpis", none, F.col("total_orders"), none, F.col("total_revenue"), F.col("avg_order_value"))
            )
            .unionByName(
                shape(self.top_products, "top_products", F.col("product_name"), none, F.col("total_sold"), F.col("revenue"), none)
            )
            .unionByName(
                shape(self.by_location, "sales_by_location", F.col("location"), F.col("order_count"), none, F.col("revenue"), none)
            )
            .unionByName(shape(self.payments, "payment_mix", F.col("purchasing_type"), F.col("usage_count"), none, none, none))
            .unionByName(shape(self.devices, "device_mix", F.col("device_type"), F.col("usage_count"), none, none, none))
        )


def dashboard_refresh(raw: DataFrame, min_price, max_price, location: str | None = None) -> DashboardPanels:
    """Every dashboard panel from one scan and one shuffle of the sales table.

    A single grouping-sets aggregation computes, per row, the groupings all
    panels need (unfiltered bounds and locations, price-filtered locations,
    fully filtered products, payments and devices) with the filters as
    conditional aggregates. The result holds one row per distinct label, so
    it is stored in the shared folder and the panels are cut from it without
    touching the table again.
    """
    in_range = price_filter(min_price, max_price)
    loc = location_filter(location)
    passes = in_range if loc is None else in_range & loc
    sets = ["location", "product_name", "purchasing_type", "device_type"]
    marked = raw.select(*sets, "quantity", "total_price", in_range.alias("in_range"), passes.alias("passes"))
    summary = (
        marked.groupingSets([[c] for c in sets] + [[]], *sets)
        .agg(
            F.grouping_id().alias("gid"),
            F.min("total_price").alias("min_total"),
            F.max("total_price").alias("max_total"),
            F.count(F.lit(1)).alias("all_rows"),
            F.count_if(F.col("in_range")).alias("range_rows"),
            F.sum(F.when(F.col("in_range"), F.col("total_price"))).alias("range_revenue"),
            F.count_if(F.col("passes")).alias("pass_rows"),
            F.sum(F.when(F.col("passes"), F.col("total_price"))).alias("pass_revenue"),
            F.sum(F.when(F.col("passes"), F.col("quantity"))).alias("pass_units"),
        )
    )
    summary = materialize(summary, fresh_dir(raw.sparkSession, "dashboard"), "summary")
    # grouping_id bit i is set when sets[i] is aggregated away (first column = highest bit).
    def only(col: str) -> Column:
        bits = sum(1 << (len(sets) - 1 - i) for i, c in enumerate(sets) if c != col)
        return F.col("gid") == bits

    total = F.col("gid") == (1 << len(sets)) - 1
    overall = summary.filter(total)
    bounds = overall.select(
        F.coalesce(F.col("min_total").cast("double"), F.lit(DEFAULT_MIN_PRICE)).alias("min_price"),
        F.coalesce(F.col("max_total").cast("double"), F.lit(DEFAULT_MAX_PRICE)).alias("max_price"),
    )
    locations = summary.filter(only("location")).select("location").orderBy(F.asc_nulls_first("location"))
    kpis = overall.select(
        F.coalesce(F.col("pass_revenue"), F.lit(0).cast("bigint")).alias("total_revenue"),
        F.col("pass_rows").alias("total_orders"),
        F.coalesce(F.try_divide(F.col("pass_revenue").cast("double"), F.col("pass_rows")), F.lit(0.0)).alias(
            "avg_order_value"
        ),
    )
    top = (
        summary.filter(only("product_name") & (F.col("pass_rows") > 0))
        .select("product_name", F.col("pass_units").alias("total_sold"), F.col("pass_revenue").alias("revenue"))
        .orderBy(*_units_order())
        .limit(TOP_PRODUCTS)
    )
    by_location = (
        summary.filter(only("location") & (F.col("range_rows") > 0))
        .select("location", F.col("range_revenue").alias("revenue"), F.col("range_rows").alias("order_count"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("location"))
    )
    payments = (
        summary.filter(only("purchasing_type") & (F.col("pass_rows") > 0))
        .select("purchasing_type", F.col("pass_rows").alias("usage_count"))
        .orderBy(F.desc("usage_count"), F.asc_nulls_last("purchasing_type"))
    )
    devices = (
        summary.filter(only("device_type") & (F.col("pass_rows") > 0))
        .select("device_type", F.col("pass_rows").alias("usage_count"))
        .orderBy(F.desc("usage_count"), F.asc_nulls_last("device_type"))
    )
    return DashboardPanels(bounds, locations, kpis, top, by_location, payments, devices)
