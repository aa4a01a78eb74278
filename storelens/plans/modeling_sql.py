"""Reference SQL (DuckDB dialect) for the deterministic steps of the sales model job."""

SALES_FEATURES_SQL = """
SELECT location, product_id, product_name,
  count(*) AS transaction_count,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  avg(quantity) AS avg_quantity_per_transaction,
  CAST(max(purchase_date) - min(purchase_date) AS INTEGER) AS sales_period_days,
  CAST(DATE '2024-12-01' - max(purchase_date) AS INTEGER) AS days_since_last_sale,
  sum(quantity) / nullif(max(purchase_date) - min(purchase_date), 0) AS daily_sales_rate
FROM raw_sales GROUP BY location, product_id, product_name
"""

NUMBER_FEATURE_ROWS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY product_id ASC NULLS LAST, location ASC NULLS LAST,
                             product_name ASC NULLS LAST) AS row_num
FROM ({SALES_FEATURES_SQL})
"""
