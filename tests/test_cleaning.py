"""Cleaning rules on hand-built edge rows, and properties of the cleaned table."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from storelens.functions import cleaning as rules
from storelens.operators import cleaning, views
from storelens.plans import reports
from storelens.schemas import SALES_COLUMNS, SALES_SCHEMA

from .compare import normalise


def _sales(spark, rows):
    full = [dict({f.name: None for f in SALES_SCHEMA.fields}, **r) for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], SALES_SCHEMA)


def _apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r.y for r in df.select(rule(F.col("x")).alias("y")).collect()]


def test_gender_is_upper_cased_but_not_trimmed(spark):
    assert _apply(spark, rules.normalize_gender, ["m", "FEMALE", " Male", None, "male", "f"]) == [
        "Male", "Female", "Other", "Other", "Male", "Female"
    ]


def test_location_trims_spaces_and_capitalises_words(spark):
    got = _apply(spark, rules.normalize_location, ["  nuwara ELIYA ", None, "zélia point", "sandhaven-on-lee", "quellmoor\t", ""])
    assert got == ["Nuwara Eliya", None, "Zélia Point", "Sandhaven-on-lee", "Quellmoor\t", ""]


def test_device_rules_first_match(spark):
    got = _apply(spark, rules.normalize_device, ["Personal Computer", "Tablet PC", "Headphones", "Gaming PC", None, "iPhone", "Laptop"])
    assert got == ["Other", "Tablet", "Mobile", "Desktop", "Other", "Mobile", "Other"]


def test_payment_rules_keep_unmatched_values(spark):
    got = _apply(spark, rules.normalize_payment, ["Card Pay", "Cash On Delivery", "online credit", "Voucher", None, "DEBIT", ""])
    assert got == ["Online Payment", "Cash", "Credit Card", "Voucher", None, "Debit Card", ""]


def test_amount_repairs(spark):
    raw = _sales(
        spark,
        [
            {"product_id": "A", "unit_price": -800, "quantity": 0, "total_price": 5},
            {"product_id": "B", "unit_price": 1000, "quantity": 3, "total_price": 1},
            {"product_id": "C", "unit_price": 1000, "quantity": None, "total_price": 9},
            {"product_id": "D", "unit_price": 0, "quantity": 2, "total_price": 9},
            {"product_id": "E", "unit_price": None, "quantity": -1, "total_price": 9},
        ],
    )
    got = {r.product_id: (r.unit_price, r.quantity, r.total_price) for r in cleaning.clean_sales(raw, "2024-01-01").collect()}
    assert got == {
        "A": (800, 1, 800),
        "B": (1000, 3, 3000),
        "C": (1000, None, None),
        "D": (0, 2, 0),
        "E": (None, 1, None),
    }


def test_rows_without_product_drop_and_empty_ids_stay(spark):
    raw = _sales(spark, [{"product_id": None}, {"product_id": ""}, {"product_id": " A001"}])
    assert sorted(r.product_id for r in cleaning.clean_sales(raw).collect()) == ["", " A001"]


def test_calendar_columns(spark):
    raw = _sales(
        spark,
        [
            {"product_id": "A", "stock_date": dt.date(2024, 3, 5), "purchase_date": dt.date(2024, 3, 3)},
            {"product_id": "B", "stock_date": None, "purchase_date": None},
        ],
    )
    rows = {r.product_id: r for r in cleaning.clean_sales(raw, "2024-03-03").collect()}
    a, b = rows["A"], rows["B"]
    assert (a.days_in_stock, a.purchase_day, a.purchase_month, a.purchase_year, a.is_today_purchase) == (-2, "Sun", "Mar", 2024, 1)
    assert (b.days_in_stock, b.purchase_day, b.purchase_month, b.purchase_year, b.is_today_purchase) == (None, None, None, None, 0)


@pytest.mark.parametrize(
    "name,category",
    [
        ("Power Bank", "Electronics"),
        ("lightning cable 2m", "Cables"),
        ("Type-C Cable", "Other"),
        ("TypeC Cable", "Cables"),
        ("Power Adapter20W", "Adapters"),
        ("Smart Watch", "Electronics"),
        (None, "Other"),
    ],
)
def test_categories(spark, name, category):
    df = spark.createDataFrame([(name,)], "product_name string")
    assert df.select(rules.product_category(F.col("product_name"))).first()[0] == category
    assert df.select(rules.product_category(F.col("product_name"), literal=True)).first()[0] == "Other"


def test_one_id_under_two_names_counts_under_both(spark):
    raw = _sales(
        spark,
        [
            {"product_id": "A", "product_name": "X", "total_price": 100, "unit_price": 100, "quantity": 1},
            {"product_id": "A", "product_name": "Y", "total_price": 200, "unit_price": 200, "quantity": 1},
        ],
    )
    clean = cleaning.clean_sales(raw)
    perf = views.product_performance(clean).collect()
    assert sorted((r.product_name, r.total_revenue) for r in perf) == [("X", 300), ("Y", 300)]


def test_single_day_product_has_no_revenue_per_day(spark):
    raw = _sales(spark, [{"product_id": "A", "product_name": "X", "unit_price": 5, "quantity": 1, "purchase_date": dt.date(2024, 1, 1)}])
    clean = cleaning.clean_sales(raw)
    row = views.product_performance(clean).first()
    assert row.sales_period_days == 0 and row.revenue_per_day is None


def test_cash_share(spark):
    raw = _sales(
        spark,
        [
            {"product_id": "A", "location": "x", "purchasing_type": "Cash", "unit_price": 100, "quantity": 1},
            {"product_id": "A", "location": "x", "purchasing_type": "Card", "unit_price": 300, "quantity": 1},
        ],
    )
    assert views.location_analysis(cleaning.clean_sales(raw)).first().cash_payment_percentage == 25.0


def test_segment_thresholds(spark):
    segments = [
        (1001, 6, "High Value"),
        (1001, 5, "Medium Value"),
        (1000, 6, "Medium Value"),
        (500, 4, "Medium Value"),
        (500, 3, "Low Value"),
        (None, 2, "Low Value"),
    ]
    df = spark.createDataFrame([(s, d) for s, d, _ in segments], "spent bigint, days bigint")
    got = [r[0] for r in df.select(views.value_segment(F.col("spent"), F.col("days"))).collect()]
    assert got == [want for _, _, want in segments]
    days = spark.createDataFrame([(d,) for d in (29, 30, 89, 90, None)], "d int")
    assert [r[0] for r in days.select(views.activity_status(F.col("d"))).collect()] == [
        "Active", "At Risk", "At Risk", "Churned", "Churned"
    ]


def test_cleaning_is_idempotent(spark, odd_dir):
    once = reports.clean_rows(spark, odd_dir)
    twice = cleaning.clean_sales(once.select(*SALES_COLUMNS), reports.REPORT_DATE)
    assert normalise(once.collect()) == normalise(twice.collect())


def test_views_agree_on_total_revenue(spark, odd_dir):
    clean = reports.clean_rows(spark, odd_dir)
    totals = [
        views.sales_trends(clean).agg(F.sum("total_revenue")).first()[0],
        views.location_analysis(clean).agg(F.sum("total_revenue")).first()[0],
        views.device_purchasing_analysis(clean).agg(F.sum("total_revenue")).first()[0],
        views.time_analysis(clean).agg(F.sum("total_revenue")).first()[0],
    ]
    assert len(set(totals)) == 1 and totals[0] > 0
