"""Raw sales rows whose load file and load time are recorded: repeated loads and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.values import utc_day


def loads_per_file(rows: DataFrame) -> DataFrame:
    """(file_name, loaded_at, rows, is_first): each load of each file, and whether it was the file's first."""
    first = F.min("loaded_at").over(Window.partitionBy("file_name"))
    loads = rows.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    return loads.withColumn("is_first", F.col("loaded_at") == first)


def first_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """The rows of each file's first load, unchanged."""
    later = loads.filter(~F.col("is_first")).select("file_name", "loaded_at")
    return rows.join(later, ["file_name", "loaded_at"], "left_anti").select(*rows.columns)


def removed_rows(loads: DataFrame) -> DataFrame:
    """Per file loaded more than once: how many rows its later loads held."""
    return loads.filter(~F.col("is_first")).groupBy("file_name").agg(F.sum("rows").alias("removed_rows"))


def late_sales_rows(rows: DataFrame) -> DataFrame:
    """Per purchase day and stored location: rows loaded on a later UTC day, their revenue and longest delay."""
    delay = F.datediff(utc_day(F.col("loaded_at")), F.col("purchase_date"))
    return (
        rows.withColumn("_delay", delay)
        .filter(F.col("_delay") > 0)
        .groupBy("purchase_date", "location")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.sum("total_price").alias("late_revenue"),
            F.max("_delay").alias("longest_delay_days"),
        )
    )
