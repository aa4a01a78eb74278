"""Report jobs against their DuckDB reference SQL on two scales and on odd rows."""

import datetime as dt

import pytest

from storelens.operators import quality
from storelens.plans import reports
from storelens.plans import reports_sql as sql
from storelens.schemas import SALES_SCHEMA

from .compare import assert_same_rows, duck_for

CASES = [
    (reports.sales_trends, sql.SALES_TRENDS_SQL),
    (reports.user_demographics, sql.USER_DEMOGRAPHICS_SQL),
    (reports.product_categories, sql.PRODUCT_CATEGORIES_SQL),
    (reports.product_categories_as_written, sql.PRODUCT_CATEGORIES_AS_WRITTEN_SQL),
    (reports.product_performance, sql.PRODUCT_PERFORMANCE_SQL),
    (reports.location_analysis, sql.LOCATION_ANALYSIS_SQL),
    (reports.device_purchasing_analysis, sql.DEVICE_PURCHASING_ANALYSIS_SQL),
    (reports.time_analysis, sql.TIME_ANALYSIS_SQL),
    (reports.customer_master, sql.CUSTOMER_MASTER_SQL),
    (reports.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    (reports.product_revenue, sql.PRODUCT_REVENUE_SQL),
    (reports.monthly_location_revenue, sql.MONTHLY_LOCATION_REVENUE_SQL),
    (reports.monthly_category_revenue, sql.MONTHLY_CATEGORY_REVENUE_SQL),
    (reports.device_payment_revenue, sql.DEVICE_PAYMENT_REVENUE_SQL),
    (reports.monthly_segment_counts, sql.MONTHLY_SEGMENT_COUNTS_SQL),
    (reports.daily_location_revenue, sql.DAILY_LOCATION_REVENUE_SQL),
    (reports.raw_vs_clean_monthly_revenue, sql.RAW_VS_CLEAN_MONTHLY_REVENUE_SQL),
    (reports.raw_sales_quality_profile, sql.RAW_SALES_QUALITY_PROFILE_SQL),
    (reports.repeated_sales_rows, sql.REPEATED_SALES_ROWS_SQL),
    (reports.product_name_conflicts, sql.PRODUCT_NAME_CONFLICTS_SQL),
    (reports.location_spellings, sql.LOCATION_SPELLINGS_SQL),
    (reports.monthly_payment_mix, sql.MONTHLY_PAYMENT_MIX_SQL),
    (reports.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, sf001, job, reference):
    assert_same_rows(job(spark, sf001), duck_for(sf001), reference)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, job, reference):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir), reference)


@pytest.mark.parametrize("broadcast", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_only_rows_that_may_repeat_are_compared_whole(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality, "_MAX_BROADCAST_HASHES", broadcast)
    day = dt.date(2024, 5, 1)
    rows = [(i, "u", None, "X", "p", "n", None, 1, 1, 1, "d", "c", day) for i in range(50)]
    rows += [rows[3], rows[3], rows[7], (None,) * 13, (None,) * 13, (3, "U", *rows[3][2:])]
    found = quality.repeated_sales_rows(spark.createDataFrame(rows, SALES_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {(*rows[3], 3), (*rows[7], 2), ((None,) * 13 + (2,))}
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
