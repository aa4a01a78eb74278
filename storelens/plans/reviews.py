"""Review jobs over a data folder: intake, document sync, merge, reconciliation, upkeep.

Jobs that change the review table take ``table_dir``, a writable folder that
holds (or will hold) ``survey_reviews.parquet`` as a folder of part files.
When it is None the job reads the table from ``data_dir`` and writes to a new
folder under the shared work folder, leaving its input untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelens.operators import reviews as ops
from storelens.schemas import REVIEW_COLUMNS, REVIEW_SCHEMA
from storelens.session import fresh_dir
from storelens.sources.review_documents import read_review_documents
from storelens.sources.tables import append_rows, materialize, read_table, scan_reviews, table_path

# The export snapshot's clock: stamped on documents without timestamps and
# on accepted submissions. Pass ``now=None`` to use the wall clock instead.
SNAPSHOT_TIME = "2025-02-01 00:00:00"


def _target(spark: SparkSession, data_dir: str, table_dir: str | None) -> DataFrame:
    """The review table the job adds to: the one in ``table_dir``, else the input's.

    A missing table fails the job; ``ensure_review_table`` creates a new one.
    """
    return scan_reviews(spark, table_dir or data_dir)


def flatten_review_documents(spark: SparkSession, data_dir: str, now=SNAPSHOT_TIME) -> DataFrame:
    """Exported documents as flat 14-column review rows."""
    return ops.flatten_reviews(read_table(spark, data_dir, "review_documents"), now)


def review_document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, nulls and wrong types per review field across the export."""
    return ops.review_document_field_profile(read_table(spark, data_dir, "review_documents"))


def _insert_new(documents: DataFrame, target: DataFrame, out_dir: str, now) -> DataFrame:
    """Append documents with new ids to the review table in ``out_dir``, and report the counts.

    The rows are stored before they are appended, so they stay what they
    were once the table holds them.
    """
    spark = documents.sparkSession
    seen = Observation("review_sync_source")
    source = ops.flatten_reviews(documents, now).observe(seen, F.count(F.lit(1)).alias("rows"))
    staged = materialize(ops.new_reviews(source, target), out_dir, "sync_batch")
    inserted = staged.count()
    append_rows(staged, out_dir, "survey_reviews", REVIEW_COLUMNS)
    report = spark.createDataFrame([(inserted, seen.get["rows"] - inserted)], "inserted bigint, skipped bigint")
    materialize(report, out_dir, "sync_report")
    return staged


def sync_review_documents(spark: SparkSession, data_dir: str, table_dir: str | None = None, now=SNAPSHOT_TIME) -> DataFrame:
    """Insert-only sync of new document ids into the review table.

    Appends the new rows and writes a one-row report of inserted and skipped
    counts beside the table. Returns the inserted rows.
    """
    target = _target(spark, data_dir, table_dir)
    return _insert_new(read_table(spark, data_dir, "review_documents"), target, table_dir or fresh_dir(spark, "review-sync"), now)


def sync_review_files(spark: SparkSession, files_dir: str, table_dir: str, now=SNAPSHOT_TIME) -> DataFrame:
    """Insert the new documents among the exported files of ``files_dir`` into the review table of ``table_dir``.

    Works as ``sync_review_documents`` does, and returns the whole table.
    """
    target = scan_reviews(spark, table_dir)
    _insert_new(read_review_documents(spark, files_dir), target, table_dir, now)
    return scan_reviews(spark, table_dir)


def upsert_review_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None, now=SNAPSHOT_TIME) -> DataFrame:
    """Merge the export into the review table, keeping each id's latest version.

    The merged table replaces the old one as a new table in ``out_dir``.
    """
    source = ops.flatten_reviews(read_table(spark, data_dir, "review_documents"), now, keep_position=True)
    merged = ops.upsert_reviews(source, scan_reviews(spark, data_dir))
    return materialize(merged, out_dir or fresh_dir(spark, "review-merge"), "survey_reviews")


def review_sync_gaps(spark: SparkSession, data_dir: str, now=SNAPSHOT_TIME) -> DataFrame:
    """Ids missing from either side, or stale in the table."""
    return ops.review_sync_gaps(flatten_review_documents(spark, data_dir, now), scan_reviews(spark, data_dir))


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation result and errors per submission."""
    return ops.validate_reviews(read_table(spark, data_dir, "review_submissions"))


def stamp_reviews(spark: SparkSession, data_dir: str, now=SNAPSHOT_TIME) -> DataFrame:
    """Review records for the accepted submissions."""
    checked = ops.with_validation(read_table(spark, data_dir, "review_submissions"))
    return ops.stamp_reviews(checked.filter("is_valid"), now)


def intake_review_submissions(spark: SparkSession, data_dir: str, table_dir: str | None = None, now=SNAPSHOT_TIME) -> DataFrame:
    """Validate submissions, append new accepted ones, quarantine rejected ones with reasons."""
    out_dir = table_dir or fresh_dir(spark, "review-intake")
    checked = materialize(ops.with_validation(read_table(spark, data_dir, "review_submissions")), out_dir, "checked_submissions")
    materialize(checked.filter(~F.col("is_valid")), out_dir, "quarantined_submissions")
    stamped = ops.stamp_reviews(checked.filter("is_valid"), now)
    batch = materialize(ops.new_reviews(stamped, _target(spark, data_dir, table_dir)), out_dir, "intake_batch")
    append_rows(batch, out_dir, "survey_reviews", REVIEW_COLUMNS)
    return batch


def list_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its position, newest first."""
    return ops.list_reviews(scan_reviews(spark, data_dir))


def find_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match counts for every look-up request."""
    return ops.find_reviews(read_table(spark, data_dir, "review_requests"), scan_reviews(spark, data_dir))


def delete_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply delete requests: survivors become a new table, freed image paths are listed."""
    out_dir = out_dir or fresh_dir(spark, "review-delete")
    survivors, freed = ops.delete_reviews(read_table(spark, data_dir, "review_requests"), scan_reviews(spark, data_dir))
    materialize(freed, out_dir, "freed_images")
    return materialize(survivors, out_dir, "survey_reviews")


def refresh_review_table(
    spark: SparkSession, data_dir: str, reviews_dir: str | None = None, out_dir: str | None = None, now=SNAPSHOT_TIME
) -> DataFrame:
    """Nightly refresh: add new documents and accepted submissions, and carry out all delete requests.

    ``reviews_dir`` holds the review table to start from, such as the last
    refresh's ``out_dir``; without it the job starts from the one in
    ``data_dir``. The refreshed table is written to ``out_dir``, a folder of
    its own, so a run that breaks off leaves the old table whole and can be
    repeated. Beside it lie ``quarantined_submissions`` with their errors,
    ``freed_images`` of the rows removed, and ``refresh_report`` with the
    numbers of documents inserted and skipped. A document that a delete
    request names counts as skipped.
    """
    reviews_dir = reviews_dir or data_dir
    out_dir = out_dir or fresh_dir(spark, "review-refresh")
    if out_dir.rstrip("/") == reviews_dir.rstrip("/"):
        raise ValueError(f"{out_dir} holds the table that the job reads; write to another folder")
    table = scan_reviews(spark, reviews_dir)
    requests = read_table(spark, data_dir, "review_requests")

    checked = materialize(ops.with_validation(read_table(spark, data_dir, "review_submissions")), out_dir, "checked_submissions")
    materialize(checked.filter(~F.col("is_valid")), out_dir, "quarantined_submissions")
    submissions = ops.stamp_reviews(checked.filter("is_valid"), now)
    documents = materialize(flatten_review_documents(spark, data_dir, now), out_dir, "exported_reviews")

    added = materialize(ops.arriving_reviews(documents, submissions, table, requests), out_dir, "arrived_reviews")
    inserted = added.filter("from_export").count()
    report = spark.createDataFrame([(inserted, documents.count() - inserted)], "inserted bigint, skipped bigint")
    materialize(report, out_dir, "refresh_report")

    survivors, freed = ops.delete_reviews(requests, table)
    materialize(freed, out_dir, "freed_images")
    return materialize(survivors.unionByName(added.select(*REVIEW_COLUMNS)), out_dir, "survey_reviews")


def review_request_outcomes(spark: SparkSession, data_dir: str, now=SNAPSHOT_TIME) -> DataFrame:
    """Every look-up or delete request classified by where its id is found."""
    store = flatten_review_documents(spark, data_dir, now).select("_id")
    requests = read_table(spark, data_dir, "review_requests")
    return ops.review_request_outcomes(requests, scan_reviews(spark, data_dir, ids_only=True), store)


def review_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct ids and mean income per vehicle and fuel type."""
    return ops.review_profile_counts(scan_reviews(spark, data_dir))


def ensure_review_table(spark: SparkSession, table_dir: str) -> str:
    """Create an empty review table in ``table_dir`` unless one is there; returns its path.

    Appending no rows creates the folder table and leaves existing rows alone.
    """
    path = table_path(table_dir, "survey_reviews")
    spark.createDataFrame([], REVIEW_SCHEMA).write.mode("append").parquet(path)
    return path
