"""Running aggregates kept current as rows arrive.

Each is a streaming aggregation whose running state (per day or per
location: sums and counts) lives in the checkpoint's state store. There is
no watermark: late rows of any age update their own group, as required, and
the state holds one entry per group -- bounded by the calendar or by the
number of locations, not by the number of rows.

Every micro-batch publishes the complete current result to the sink table
by overwriting it; replaying a batch after a failure writes the same table
again, so the sink is exactly-once without a transaction log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.streaming.feeds import run_available, table_stream


def _publish(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return write


def run_aggregate(aggregated: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation over what has arrived; returns the published table."""
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_publish(sink))
    run_available(writer, checkpoint)
    return aggregated.sparkSession.read.parquet(sink)


def daily_income_aggregate(sales: DataFrame) -> DataFrame:
    """Mean order total per non-NULL purchase date, a NULL total counting as 0."""
    return (
        sales.filter(F.col("purchase_date").isNotNull())
        .groupBy(F.col("purchase_date").alias("date"))
        .agg(F.avg(F.coalesce(F.col("total_price"), F.lit(0)).cast("double")).alias("total_income"))
    )


def location_revenue_aggregate(sales: DataFrame) -> DataFrame:
    """Rows and revenue per stored location value."""
    return sales.groupBy("location").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_price").alias("total_revenue")
    )


def review_daily_counts_aggregate(reviews: DataFrame) -> DataFrame:
    """Review rows per calendar day of ``createdAt`` (no zone conversion)."""
    return reviews.groupBy(F.to_date(F.col("createdAt")).alias("created_day")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def stream_daily_income(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    return run_aggregate(daily_income_aggregate(table_stream(spark, folder, "raw_sales")), sink, checkpoint)


def stream_location_revenue(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    return run_aggregate(location_revenue_aggregate(table_stream(spark, folder, "raw_sales")), sink, checkpoint)


def stream_review_daily_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    return run_aggregate(
        review_daily_counts_aggregate(table_stream(spark, folder, "survey_reviews")), sink, checkpoint
    )
