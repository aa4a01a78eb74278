"""Continuous sync of exported review documents into the review table.

Documents stream in as export files arrive and are flattened as the batch
sync does. Ids present in the review table when the job starts are never
touched; for every other id the job keeps the document line with the
smallest (export_file, line_number). That choice lives in the stream's
state (one entry per id, in the checkpoint), so the result does not depend
on the order or batching in which lines arrive.

Each micro-batch writes the ids whose chosen line changed to its own
partition of the synced-rows table (``sync_batch``, overwritten on replay).
An id appears there again only if an earlier line of it arrives later; the
reader keeps the smallest line per id. At the end of a run the ids that the
review table lacks are appended to it. A row in the table is never changed,
so an earlier line that arrives in a later run shows in the synced rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.reviews import MISSING_ID, flatten_reviews, new_reviews
from storelens.plans.reviews import ensure_review_table
from storelens.schemas import REVIEW_COLUMNS
from storelens.sources.tables import append_rows, materialize, scan_reviews, table_path
from storelens.streaming.feeds import run_available, table_stream
from storelens.streaming.ingest import stream_batch_name

_PAYLOAD = [c for c in REVIEW_COLUMNS if c != "_id"]


def _best_line():
    return F.min(F.struct("export_file", "line_number", *_PAYLOAD)).alias("best")


def start_ids(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """The distinct review ids present when the sync first started.

    Stored once in ``table_dir`` and reused by every restart, so "already
    present" keeps meaning present at the start, and each micro-batch joins
    against this small distinct table instead of rescanning the review table.
    """
    try:
        return spark.read.parquet(table_path(table_dir, "sync_start_ids"))
    except AnalysisException:
        ids = scan_reviews(spark, data_dir, ids_only=True).distinct()
        ensure_review_table(spark, table_dir)
        return materialize(ids, table_dir, "sync_start_ids")


def stream_review_sync(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    checkpoint: str,
    now: str | dt.datetime | None = None,
) -> DataFrame:
    """Sync the documents that have arrived; returns all rows synced into ``table_dir``."""
    log_path = table_path(table_dir, "survey_reviews_synced")
    existing = start_ids(spark, data_dir, table_dir)
    documents = table_stream(spark, data_dir, "review_documents")
    flat = flatten_reviews(documents, now, keep_position=True).filter(F.col("_id") != MISSING_ID)
    new = flat.join(existing, "_id", "left_anti")
    chosen = new.groupBy("_id").agg(_best_line())

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("_id", "best.*")
            .withColumn("sync_batch", F.lit(stream_batch_name(checkpoint, batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sync_batch")
            .parquet(log_path)
        )

    run_available(chosen.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    synced = synced_rows(spark, table_dir)
    append_rows(new_reviews(synced, scan_reviews(spark, table_dir)), table_dir, "survey_reviews", REVIEW_COLUMNS)
    return synced


def synced_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per synced id: its chosen document line, as 14 review columns."""
    log = spark.read.parquet(table_path(table_dir, "survey_reviews_synced"))
    return log.groupBy("_id").agg(_best_line()).select("_id", *[F.col(f"best.{c}").alias(c) for c in _PAYLOAD]).select(
        *REVIEW_COLUMNS
    )
