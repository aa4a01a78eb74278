"""Reading and writing the jobs' tables.

A table is a Parquet dataset at ``<folder>/<name>.parquet`` (a single file or a
folder of part files; Spark reads both the same way). Reads name their schema
so a column mix-up fails loudly, and only the columns a query touches are
read from storage (Catalyst prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens import schemas

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "raw_sales": schemas.SALES_SCHEMA,
    "survey_reviews": schemas.REVIEW_SCHEMA,
    "sales_loaded_rows": schemas.RECORDED_SALES_SCHEMA,
    "sales_staged_lines": schemas.STAGED_LINES_SCHEMA,
    "sales_load_history": schemas.LOAD_HISTORY_SCHEMA,
    "review_documents": schemas.REVIEW_DOCUMENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, if any."""
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_sales(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The 13-column raw sales table, whole or restricted to ``columns``."""
    df = read_table(spark, folder, "raw_sales")
    return df.select(*(columns or schemas.SALES_COLUMNS))


def scan_reviews(spark: SparkSession, folder: str, ids_only: bool = False) -> DataFrame:
    """The 14-column review table, or just its ``_id`` column."""
    df = read_table(spark, folder, "survey_reviews")
    return df.select("_id") if ids_only else df.select(*schemas.REVIEW_COLUMNS)


def materialize(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or wholly replace table ``name`` in ``folder`` and return a reader of it.

    Reading back cuts the lineage, so later steps start from the stored table
    rather than recomputing it. Never point this at a table the same plan
    reads: Parquet has no transactions, so write a new table instead.
    """
    path = table_path(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(df: DataFrame, folder: str, name: str, columns: list[str]) -> None:
    """Append ``df`` to table ``name``, matching columns by name and order."""
    df.select(*columns).write.mode("append").parquet(table_path(folder, name))
