"""Reference SQL (DuckDB dialect) for the dashboard jobs' saved view."""

_PASSES = "total_price BETWEEN 1000 AND 20000 AND location = 'Harrowmere'"
_IN_RANGE = "total_price BETWEEN 1000 AND 20000"

FILTER_SALES_SQL = f"SELECT * FROM raw_sales WHERE {_PASSES}"

PRICE_BOUNDS_SQL = """
SELECT coalesce(CAST(min(total_price) AS DOUBLE), 0.0) AS min_price,
       coalesce(CAST(max(total_price) AS DOUBLE), 10000.0) AS max_price
FROM raw_sales
"""

DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT location FROM raw_sales"

SALES_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(total_price), 0) AS BIGINT) AS total_revenue,
       count(*) AS total_orders,
       coalesce(sum(total_price) / nullif(count(*), 0), 0.0) AS avg_order_value
FROM raw_sales WHERE {_PASSES}
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold, CAST(sum(total_price) AS BIGINT) AS revenue
FROM raw_sales WHERE {_PASSES}
GROUP BY product_name
ORDER BY total_sold DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 5
"""

SALES_BY_LOCATION_SQL = f"""
SELECT location, CAST(sum(total_price) AS BIGINT) AS revenue, count(*) AS order_count
FROM raw_sales WHERE {_IN_RANGE} GROUP BY location
"""

PAYMENT_MIX_SQL = f"""
SELECT purchasing_type, count(*) AS usage_count FROM raw_sales WHERE {_PASSES} GROUP BY purchasing_type
"""

DEVICE_MIX_SQL = f"""
SELECT device_type, count(*) AS usage_count FROM raw_sales WHERE {_PASSES} GROUP BY device_type
"""

SALES_KPIS_BY_LOCATION_SQL = f"""
SELECT location, CAST(sum(total_price) AS BIGINT) AS total_revenue, count(*) AS total_orders,
       sum(total_price) / count(*) AS avg_order_value
FROM raw_sales WHERE {_IN_RANGE} GROUP BY location
"""

TOP_PRODUCTS_PER_LOCATION_SQL = f"""
WITH units AS (
  SELECT location, product_name, CAST(sum(quantity) AS BIGINT) AS total_sold,
         CAST(sum(total_price) AS BIGINT) AS revenue
  FROM raw_sales WHERE {_IN_RANGE} GROUP BY location, product_name),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location
                 ORDER BY total_sold DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS product_rank
  FROM units)
SELECT location, product_name, product_rank, total_sold, revenue FROM ranked WHERE product_rank <= 5
"""
