"""Table rebuilds and published views."""

from storelens.plans import reports_sql, tables

from .compare import assert_same_rows, duck_for


def test_rebuild_writes_three_consistent_tables(spark, sf001, scratch_dir):
    out = scratch_dir + "/tables"
    clean = tables.rebuild_sales_tables(spark, sf001, out)
    con = duck_for(sf001)
    assert_same_rows(clean, con, reports_sql.CLEAN_SALES_SQL)
    assert_same_rows(spark.read.parquet(out + "/product_categories.parquet"), con, reports_sql.PRODUCT_CATEGORIES_SQL)
    assert_same_rows(spark.read.parquet(out + "/user_demographics.parquet"), con, reports_sql.USER_DEMOGRAPHICS_SQL)


def test_single_rebuilds_replace_their_table(spark, sf0001, scratch_dir):
    out = scratch_dir + "/tables"
    first = tables.rebuild_clean_sales(spark, sf0001, out).count()
    assert tables.rebuild_clean_sales(spark, sf0001, out).count() == first
    con = duck_for(sf0001)
    assert_same_rows(tables.rebuild_product_categories(spark, sf0001, out), con, reports_sql.PRODUCT_CATEGORIES_SQL)
    assert_same_rows(tables.rebuild_user_demographics(spark, sf0001, out), con, reports_sql.USER_DEMOGRAPHICS_SQL)


def test_views_are_queryable_by_name(spark, sf0001):
    listed = {r.view_name for r in tables.publish_analytic_views(spark, sf0001).collect()}
    assert listed == set(tables.VIEW_NAMES)
    total = spark.sql("SELECT sum(total_revenue) AS r FROM location_analysis").first().r
    assert total == spark.sql("SELECT sum(total_revenue) AS r FROM sales_trends").first().r
    assert total == spark.sql("SELECT sum(total_revenue) AS r FROM device_purchasing_analysis").first().r
    assert total == spark.sql("SELECT sum(total_revenue) AS r FROM time_analysis").first().r
