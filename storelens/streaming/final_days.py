"""Daily sales per location, published once, after late files have had time to arrive.

A row is late if it arrives more than ``GRACE_DAYS`` after its purchase day. A
day is final once any row has arrived that long after it. Every micro-batch

* sets late and undated rows aside, in a table of their own,
* adds its other rows to the open days, as one partial sum per day and location,
* publishes the days that have become final, from all partial sums.

Each table is partitioned by micro-batch and a batch only ever writes its own
partition, so a batch replayed after a stop writes the same rows again, and a
published day is never revised. A row that arrived in time, but is read after
its day was published, is set aside as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_sales
from storelens.schemas import CLEAN_COLUMNS
from storelens.session import fresh_dir
from storelens.sources.tables import materialize, table_path
from storelens.streaming.feeds import run_available, table_stream
from storelens.streaming.ingest import stream_batch_name

GRACE_DAYS = 7
_DAY = "purchase_date date, location string, total_orders bigint, total_revenue bigint"


def _write_part(rows: DataFrame, path: str, name: str) -> None:
    """Replace what micro-batch ``name`` has written to the table at ``path``."""
    writer = rows.withColumn("batch", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch").parquet(path)


def _summed(orders: Column, revenue: Column) -> list[Column]:
    return [orders.cast("bigint").alias("total_orders"), revenue.cast("bigint").alias("total_revenue")]


def publish_final_days(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Follow the recorded sales rows that have arrived; returns all days published so far.

    ``out_dir`` receives ``final_days``, ``set_aside_rows`` and the partial
    sums of all days, ``open_days``.
    """
    days, aside, partial, clock = (table_path(out_dir, n) for n in ("final_days", "set_aside_rows", "open_days", "latest_arrivals"))
    for path, schema in ((days, _DAY), (partial, _DAY), (clock, "latest date")):
        spark.createDataFrame([], f"{schema}, batch string").write.mode("append").partitionBy("batch").parquet(path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = stream_batch_name(checkpoint, batch_id)
        earlier = F.col("batch") != name
        published = spark.read.schema(f"{_DAY}, batch string").parquet(days).where(earlier).select("purchase_date").distinct()
        arrival = F.to_date("loaded_at")
        _write_part(batch.agg(F.max(arrival).alias("latest")), clock, name)
        latest = spark.read.schema("latest date, batch string").parquet(clock).agg(F.max("latest")).first()[0]

        clean = clean_sales(batch, keep=["file_name", "loaded_at"])
        closed = clean.join(F.broadcast(published.withColumn("closed", F.lit(True))), "purchase_date", "left")
        in_time = F.datediff(arrival, "purchase_date") <= GRACE_DAYS
        sorted_out = closed.withColumn("counts", F.coalesce(in_time, F.lit(False)) & F.col("closed").isNull()).drop("closed")
        rows = materialize(sorted_out, fresh_dir(spark, "final-days"), "clean_rows")
        _write_part(rows.where("not counts").select(*CLEAN_COLUMNS, "file_name", "loaded_at"), aside, name)
        per_day = rows.where("counts").groupBy("purchase_date", "location")
        _write_part(per_day.agg(*_summed(F.count(F.lit(1)), F.sum("total_price"))), partial, name)

        sums = spark.read.schema(f"{_DAY}, batch string").parquet(partial).join(published, "purchase_date", "left_anti")
        final = sums.where(F.datediff(F.lit(latest), "purchase_date") > GRACE_DAYS).groupBy("purchase_date", "location")
        _write_part(final.agg(*_summed(F.sum("total_orders"), F.sum("total_revenue"))), days, name)

    rows = table_stream(spark, data_dir, "sales_loaded_rows", max_files_per_trigger=None)
    run_available(rows.writeStream.foreachBatch(publish), checkpoint)
    return spark.read.schema(f"{_DAY}, batch string").parquet(days).select("purchase_date", "location", "total_orders", "total_revenue")
