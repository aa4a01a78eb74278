"""Reference SQL (DuckDB dialect) for the daily income series."""

DAILY_MEAN_INCOME_SQL = """
SELECT purchase_date AS date, avg(coalesce(total_price, 0)) AS total_income
FROM raw_sales WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""
