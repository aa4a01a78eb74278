"""Reference SQL (DuckDB dialect): what each streaming job holds once every row has arrived."""

from storelens.plans.loading_sql import INGEST_STAGED_SALES_SQL
from storelens.plans.reports_sql import CLEAN_SALES_SQL
from storelens.plans.reviews_sql import FLATTEN_REVIEW_DOCUMENTS_SQL

STREAM_SALES_CHANGES_SQL = "SELECT * FROM raw_sales"

STREAM_REVIEW_CHANGES_SQL = "SELECT * FROM survey_reviews"

STREAM_CLEAN_SALES_SQL = CLEAN_SALES_SQL

STREAM_DAILY_INCOME_SQL = """
SELECT purchase_date AS date, avg(coalesce(total_price, 0)) AS total_income
FROM raw_sales WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""

STREAM_LOCATION_REVENUE_SQL = """
SELECT location, count(*) AS total_orders, CAST(sum(total_price) AS BIGINT) AS total_revenue
FROM raw_sales GROUP BY location
"""

STREAM_REVIEW_DAILY_COUNTS_SQL = """
SELECT CAST(createdAt AS DATE) AS created_day, count(*) AS reviews FROM survey_reviews GROUP BY 1
"""

STREAM_INGEST_STAGED_SALES_SQL = INGEST_STAGED_SALES_SQL

STREAM_REVIEW_SYNC_SQL = f"""
WITH flat AS ({FLATTEN_REVIEW_DOCUMENTS_SQL.replace("SELECT ", "SELECT export_file, line_number, ", 1)}),
new AS (SELECT * FROM flat f WHERE _id <> 'NULL'
        AND NOT EXISTS (SELECT 1 FROM survey_reviews t WHERE t._id = f._id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY export_file, line_number) AS r FROM new)
SELECT _id, age, civilState, createdAt, familyMembers, fuelType, gender, image, job, monthlyIncome, sector,
       updatedAt, vehicleBrand, vehicleType
FROM ranked WHERE r = 1
"""
