"""Sketch-based estimates stay within their error bounds of the exact figures."""

import math

import pytest
from storelens.plans import reports
from storelens.plans.reports_sql import CLEAN_SALES_SQL

from .compare import duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    con = duck_for(folder)
    exact_month = dict(
        con.execute(
            f"SELECT CAST(date_trunc('month', purchase_date) AS DATE), count(DISTINCT user_id) FROM ({CLEAN_SALES_SQL}) GROUP BY 1"
        ).fetchall()
    )
    got = {r.month: r.approx_unique_customers for r in reports.approx_monthly_unique_customers(spark, folder).collect()}
    assert set(got) == set(exact_month)
    for month, exact in exact_month.items():
        assert abs(got[month] - exact) <= 0.05 * exact
    exact_product = dict(
        con.execute(f"SELECT product_id, count(DISTINCT user_id) FROM ({CLEAN_SALES_SQL}) GROUP BY 1").fetchall()
    )
    got = {r.product_id: r.approx_unique_customers for r in reports.approx_product_unique_customers(spark, folder).collect()}
    assert set(got) == set(exact_product)
    for product, exact in exact_product.items():
        assert abs(got[product] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_rank_error_is_bounded(spark, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    con = duck_for(folder)
    values = {}
    for location, total in con.execute(
        f"SELECT location, total_price FROM ({CLEAN_SALES_SQL}) WHERE total_price IS NOT NULL"
    ).fetchall():
        values.setdefault(location, []).append(total)
    got = {r.location: r for r in reports.approx_location_median_order_value(spark, folder).collect()}
    assert set(got) == set(values)
    for location, vals in values.items():
        vals.sort()
        k = len(vals)
        row = got[location]
        assert row.total_orders == k
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.median_order_value]
        target = math.ceil(k / 2)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * k + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_bounds(spark, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    con = duck_for(folder)
    exact = dict(
        con.execute(f"SELECT product_id, coalesce(sum(quantity), 0) FROM ({CLEAN_SALES_SQL}) GROUP BY 1").fetchall()
    )
    total = sum(exact.values())
    got = {r.product_id: r.approx_units for r in reports.approx_top_products_by_units(spark, folder).collect()}
    assert len(got) <= 10 and set(got) <= set(exact)
    for product, units in got.items():
        assert abs(units - exact[product]) <= 0.001 * total
    ranked = sorted(exact.values(), reverse=True)
    eleventh = ranked[10] if len(ranked) > 10 else 0
    for product, units in exact.items():
        if units > eleventh + 0.002 * total:
            assert product in got
