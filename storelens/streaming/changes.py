"""Change feeds: rows appended to a table since the last run, delivered exactly once.

The Parquet file sink commits each micro-batch in its metadata log together
with the checkpoint, so a batch replayed after a failure is not delivered
twice, and readers of the sink folder see committed batches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.cleaning import clean_sales
from storelens.schemas import REVIEW_SCHEMA, SALES_SCHEMA
from storelens.streaming.feeds import run_available, table_stream


def deliver_changes(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the stream's new rows to the Parquet folder ``sink``."""
    run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, sink)


def sales_changes(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    """Deliver raw sales rows added since the last run; returns everything delivered so far."""
    deliver_changes(table_stream(spark, folder, "raw_sales"), sink, checkpoint)
    return spark.read.schema(SALES_SCHEMA).parquet(sink)


def review_changes(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    """Deliver review rows added since the last run; returns everything delivered so far."""
    deliver_changes(table_stream(spark, folder, "survey_reviews"), sink, checkpoint)
    return spark.read.schema(REVIEW_SCHEMA).parquet(sink)


def clean_sales_stream(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, as_of: str | dt.date | None = None
) -> DataFrame:
    """Clean raw sales rows as they arrive and append them to the cleaned table ``sink``.

    Cleaning is row-local and stateless, so streaming it gives exactly the
    rows a batch rebuild of the whole table gives.
    """
    cleaned = clean_sales(table_stream(spark, folder, "raw_sales"), as_of)
    deliver_changes(cleaned, sink, checkpoint)
    return spark.read.schema(cleaned.schema).parquet(sink)
