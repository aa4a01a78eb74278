"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``raw_sales``, ...), with ``clean_sales`` and
``product_categories`` as the table rebuild writes them. Tests run them in DuckDB and compare
with the Spark jobs. They restate the rules independently of the Spark code
(DuckDB has no ``initcap``, its ``dayname`` is the full name and its integer
sums are 128-bit, hence the explicit forms and casts).
"""

# Cleaned sales and the product dimension are tables of their own here.
CLEAN_SALES_SQL = "SELECT * FROM clean_sales"
_CATEGORY_SELECT = "SELECT * FROM product_categories"

PRODUCT_CATEGORIES_SQL = _CATEGORY_SELECT

PRODUCT_CATEGORIES_AS_WRITTEN_SQL = """
SELECT DISTINCT product_id, product_name, 'Other' AS product_category FROM clean_sales
"""

SALES_TRENDS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
  count(*) AS total_orders,
  count(DISTINCT user_id) AS unique_customers,
  CAST(sum(total_price) AS BIGINT) AS total_revenue,
  avg(total_price) AS avg_order_value,
  CAST(sum(quantity) AS BIGINT) AS total_items_sold,
  sum(total_price) / nullif(count(DISTINCT user_id), 0) AS revenue_per_customer
FROM clean GROUP BY 1
"""

USER_DEMOGRAPHICS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT user_id, gender, location,
  count(DISTINCT purchase_date) AS purchase_days,
  min(purchase_date) AS first_purchase_date,
  max(purchase_date) AS last_purchase_date,
  CAST(sum(total_price) AS BIGINT) AS total_spent,
  avg(total_price) AS avg_purchase_amount,
  coalesce(array_to_string(list_sort(list_distinct(list(device_type))), ', '), '') AS used_devices,
  coalesce(array_to_string(list_sort(list_distinct(list(purchasing_type))), ', '), '') AS payment_methods
FROM clean GROUP BY user_id, gender, location
"""

# Cleaned rows and the product dimension, for queries that join the two.
_PAIRS = f"WITH clean AS ({CLEAN_SALES_SQL}), cats AS ({_CATEGORY_SELECT})"

PRODUCT_PERFORMANCE_SQL = f"""
{_PAIRS}
SELECT c.product_id, c.product_name, c.product_category,
  count(*) AS total_orders,
  CAST(sum(s.quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(s.total_price) AS BIGINT) AS total_revenue,
  avg(s.unit_price) AS avg_unit_price,
  min(s.purchase_date) AS first_purchase_date,
  max(s.purchase_date) AS last_purchase_date,
  CAST(max(s.purchase_date) - min(s.purchase_date) AS INTEGER) AS sales_period_days,
  sum(s.total_price) / nullif(max(s.purchase_date) - min(s.purchase_date), 0) AS revenue_per_day
FROM clean s JOIN cats c ON s.product_id = c.product_id
GROUP BY c.product_id, c.product_name, c.product_category
"""

LOCATION_ANALYSIS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT location,
  count(DISTINCT user_id) AS unique_customers,
  count(*) AS total_orders,
  CAST(sum(total_price) AS BIGINT) AS total_revenue,
  avg(total_price) AS avg_order_value,
  sum(total_price) / nullif(count(DISTINCT user_id), 0) AS revenue_per_customer,
  100.0 * sum(CASE WHEN purchasing_type = 'Cash' THEN total_price ELSE 0 END) / nullif(sum(total_price), 0)
    AS cash_payment_percentage
FROM clean GROUP BY location
"""

DEVICE_PURCHASING_ANALYSIS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT device_type, purchasing_type,
  count(*) AS total_orders,
  count(DISTINCT user_id) AS unique_customers,
  CAST(sum(total_price) AS BIGINT) AS total_revenue,
  avg(total_price) AS avg_order_value,
  CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM clean GROUP BY device_type, purchasing_type
"""

TIME_ANALYSIS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT purchase_day, purchase_month, purchase_year,
  count(*) AS total_orders,
  CAST(sum(total_price) AS BIGINT) AS total_revenue,
  avg(total_price) AS avg_order_value
FROM clean GROUP BY purchase_day, purchase_month, purchase_year
"""

MONTHLY_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
  count(*) AS total_orders, CAST(sum(total_price) AS BIGINT) AS total_revenue
FROM clean GROUP BY 1
"""

PRODUCT_REVENUE_SQL = f"""
{_PAIRS}
SELECT c.product_name, c.product_category,
  CAST(sum(s.total_price) AS BIGINT) AS total_revenue,
  CAST(sum(s.quantity) AS BIGINT) AS total_quantity_sold
FROM clean s JOIN cats c ON s.product_id = c.product_id
GROUP BY c.product_name, c.product_category
"""

MONTHLY_LOCATION_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, location,
  CAST(sum(total_price) AS BIGINT) AS total_revenue
FROM clean GROUP BY 1, 2
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
{_PAIRS}
SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month, c.product_category,
  CAST(sum(s.total_price) AS BIGINT) AS total_revenue
FROM clean s JOIN cats c ON s.product_id = c.product_id
GROUP BY 1, 2
"""

DEVICE_PAYMENT_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT device_type, purchasing_type, count(*) AS total_orders,
  CAST(sum(total_price) AS BIGINT) AS total_revenue
FROM clean GROUP BY 1, 2
"""

MONTHLY_SEGMENT_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
per AS (SELECT user_id, sum(total_price) AS spent, max(purchase_date) AS last_purchase FROM clean GROUP BY user_id)
SELECT CAST(date_trunc('month', last_purchase) AS DATE) AS month,
  CASE WHEN spent > 1000 THEN 'High Value' WHEN spent > 500 THEN 'Medium Value' ELSE 'Low Value' END
    AS customer_value_segment,
  count(*) AS customer_count
FROM per GROUP BY 1, 2
"""

DAILY_LOCATION_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT purchase_date, location, count(*) AS total_orders, CAST(sum(total_price) AS BIGINT) AS total_revenue
FROM clean GROUP BY 1, 2
"""

RAW_VS_CLEAN_MONTHLY_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
r AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS raw_rows,
        CAST(sum(total_price) AS BIGINT) AS raw_revenue FROM raw_sales GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS clean_rows,
        CAST(sum(total_price) AS BIGINT) AS clean_revenue FROM clean GROUP BY 1)
SELECT r.month, r.raw_rows, r.raw_revenue, coalesce(c.clean_rows, 0) AS clean_rows, c.clean_revenue,
  c.clean_revenue - r.raw_revenue AS revenue_difference
FROM r LEFT JOIN c ON r.month IS NOT DISTINCT FROM c.month
"""

_TEXT_COLUMNS = ["user_id", "gender", "location", "product_id", "product_name", "device_type", "purchasing_type"]
_ALL_COLUMNS = [
    "indexid", "user_id", "gender", "location", "product_id", "product_name", "stock_date",
    "unit_price", "quantity", "total_price", "device_type", "purchasing_type", "purchase_date",
]

RAW_SALES_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls,
  {f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in _TEXT_COLUMNS else "CAST(NULL AS BIGINT)"} AS blanks,
  count(DISTINCT {c}) AS distinct_values FROM raw_sales"""
    for c in _ALL_COLUMNS
)

REPEATED_SALES_ROWS_SQL = f"""
SELECT {", ".join(_ALL_COLUMNS)}, count(*) AS copies
FROM raw_sales GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
pairs AS (SELECT product_id, product_name, count(*) AS rows, CAST(sum(total_price) AS BIGINT) AS revenue
          FROM clean GROUP BY product_id, product_name),
named AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS names FROM pairs)
SELECT product_id, product_name, names, rows, revenue FROM named WHERE names > 1
"""

LOCATION_SPELLINGS_SQL = """
WITH spelled AS (
  SELECT location, count(*) AS rows,
    CASE WHEN location IS NULL THEN NULL ELSE array_to_string(
      list_transform(string_split(trim(location, ' '), ' '),
                     lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END AS clean_location
  FROM raw_sales GROUP BY location)
SELECT location, clean_location, rows, count(*) OVER (PARTITION BY clean_location) AS spellings FROM spelled
"""

MONTHLY_PAYMENT_MIX_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
per AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, purchasing_type,
               count(*) AS total_orders, CAST(sum(total_price) AS BIGINT) AS total_revenue
        FROM clean GROUP BY 1, 2)
SELECT *,
  total_orders / nullif(sum(total_orders) OVER (PARTITION BY month), 0) AS order_share,
  total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY month), 0) AS revenue_share
FROM per
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
activity AS (SELECT DISTINCT user_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
             FROM clean WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM activity GROUP BY user_id),
counts AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since_first,
         count(*) AS customers
  FROM activity a JOIN cohorts c USING (user_id) GROUP BY 1, 2)
SELECT *, customers / max(CASE WHEN months_since_first = 0 THEN customers END) OVER (PARTITION BY cohort_month)
  AS retention
FROM counts
"""

CUSTOMER_MASTER_SQL = """
WITH named AS (
    SELECT lower(trim(user_id, ' ')) AS customer_id, * FROM clean_sales WHERE user_id IS NOT NULL
), genders AS (
    SELECT customer_id, gender, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, gender) AS place
    FROM named WHERE gender <> 'Other' GROUP BY customer_id, gender
), locations AS (
    SELECT customer_id, location, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, location) AS place
    FROM named WHERE location <> '' GROUP BY customer_id, location
)
SELECT n.customer_id, count(DISTINCT n.user_id) AS spellings, coalesce(any_value(g.gender), 'Other') AS gender,
       any_value(l.location) AS location, count(*) AS total_orders, CAST(sum(n.total_price) AS BIGINT) AS total_spent,
       min(n.purchase_date) AS first_purchase_date, max(n.purchase_date) AS last_purchase_date
FROM named n
LEFT JOIN genders g ON g.customer_id = n.customer_id AND g.place = 1
LEFT JOIN locations l ON l.customer_id = n.customer_id AND l.place = 1
GROUP BY n.customer_id
"""
