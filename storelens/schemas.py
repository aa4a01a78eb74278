"""Schemas of the sales and review tables and of the cleaned sales table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of the raw sales table, in table order. Every column is
# nullable and nothing is a key: ``indexid`` restarts with every load file.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("indexid", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("stock_date", T.DateType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_price", T.LongType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("purchasing_type", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
    ]
)
SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

# Columns the cleaning step appends after the 13 raw ones.
CALENDAR_COLUMNS = [
    "days_in_stock",
    "purchase_day",
    "purchase_month",
    "purchase_year",
    "is_today_purchase",
]
CLEAN_COLUMNS = SALES_COLUMNS + CALENDAR_COLUMNS

# The 14 columns of the survey review table, in table order.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("civilState", T.StringType()),
        T.StructField("createdAt", T.TimestampNTZType()),
        T.StructField("familyMembers", T.LongType()),
        T.StructField("fuelType", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("monthlyIncome", T.LongType()),
        T.StructField("sector", T.StringType()),
        T.StructField("updatedAt", T.TimestampNTZType()),
        T.StructField("vehicleBrand", T.StringType()),
        T.StructField("vehicleType", T.StringType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# The ten questionnaire fields a submission must carry, in form order.
FORM_FIELDS = [
    "age",
    "job",
    "sector",
    "monthlyIncome",
    "gender",
    "civilState",
    "familyMembers",
    "vehicleType",
    "vehicleBrand",
    "fuelType",
]
NUMERIC_FORM_FIELDS = ["age", "monthlyIncome", "familyMembers"]

STAGED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Raw sales rows with the file and time of their load.
RECORDED_SALES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields + [T.StructField("file_name", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

REVIEW_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("doc", T.StringType()),
    ]
)
