"""Streaming jobs: exactly-once delivery across runs, running aggregates, continuous loads."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from storelens.plans import forecasting, reports_sql
from storelens.plans import streams_sql
from storelens.streaming import aggregates, changes, review_sync

from .compare import assert_same_rows, duck_for, normalise


def _split_table(spark, src_dir, name, dest_dir, split_col, split_value):
    """Write ``name`` into ``dest_dir`` as a folder table of two arrivals; returns the appender."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    first = df.filter(F.col(split_col) < F.lit(split_value))
    second = df.filter(~(F.col(split_col) < F.lit(split_value)) | F.col(split_col).isNull())
    first.write.parquet(f"{dest_dir}/{name}.parquet")

    def append_rest():
        second.write.mode("append").parquet(f"{dest_dir}/{name}.parquet")

    return df, first, append_rest


def test_sales_change_feed_delivers_each_row_once(spark, sf0001, scratch_dir):
    src = scratch_dir + "/src"
    whole, first, append_rest = _split_table(spark, sf0001, "raw_sales", src, "purchase_date", dt.date(2024, 1, 1))
    sink, cp = scratch_dir + "/sink", scratch_dir + "/cp"
    assert changes.sales_changes(spark, src, sink, cp).count() == first.count()
    append_rest()
    delivered = changes.sales_changes(spark, src, sink, cp)
    assert normalise(delivered.collect()) == normalise(whole.collect())
    assert changes.sales_changes(spark, src, sink, cp).count() == whole.count()


def test_clean_stream_equals_batch_rebuild(spark, sf0001, scratch_dir):
    src = scratch_dir + "/src"
    _, _, append_rest = _split_table(spark, sf0001, "raw_sales", src, "purchase_date", dt.date(2024, 1, 1))
    sink, cp = scratch_dir + "/sink", scratch_dir + "/cp"
    changes.clean_sales_stream(spark, src, sink, cp, "2024-12-01")
    append_rest()
    cleaned = changes.clean_sales_stream(spark, src, sink, cp, "2024-12-01")
    assert_same_rows(cleaned, duck_for(sf0001), reports_sql.CLEAN_SALES_SQL)


def test_running_aggregates_absorb_late_rows(spark, sf0001, scratch_dir):
    src = scratch_dir + "/src"
    # The later arrival holds the earlier purchase dates: every row of it is late.
    whole, _, append_rest = _split_table(spark, sf0001, "raw_sales", src, "purchase_date", dt.date(2024, 6, 1))
    income_sink, income_cp = scratch_dir + "/income", scratch_dir + "/income_cp"
    loc_sink, loc_cp = scratch_dir + "/loc", scratch_dir + "/loc_cp"
    aggregates.stream_daily_income(spark, src, income_sink, income_cp)
    aggregates.stream_location_revenue(spark, src, loc_sink, loc_cp)
    append_rest()
    income = aggregates.stream_daily_income(spark, src, income_sink, income_cp)
    assert normalise(income.collect()) == normalise(forecasting.daily_mean_income(spark, sf0001).collect())
    locations = aggregates.stream_location_revenue(spark, src, loc_sink, loc_cp)
    want = duck_for(sf0001).execute(
        "SELECT location, count(*), CAST(sum(total_price) AS BIGINT) FROM raw_sales GROUP BY location"
    ).fetchall()
    assert normalise(locations.collect()) == normalise(want)


def test_review_sync_stream_keeps_first_line_per_new_id(spark, sf001, scratch_dir):
    got = review_sync.stream_review_sync(spark, sf001, scratch_dir + "/t", scratch_dir + "/cp", "2025-02-01 00:00:00")
    assert_same_rows(got, duck_for(sf001), streams_sql.STREAM_REVIEW_SYNC_SQL)
    table = spark.read.parquet(scratch_dir + "/t/survey_reviews.parquet")
    assert normalise(table.collect()) == normalise(got.collect())
    # Neither a restart nor a new checkpoint adds a row again.
    for checkpoint in ("/cp", "/cp2"):
        review_sync.stream_review_sync(spark, sf001, scratch_dir + "/t", scratch_dir + checkpoint, "2025-02-01 00:00:00")
        assert spark.read.parquet(scratch_dir + "/t/survey_reviews.parquet").count() == got.count()


def test_review_sync_stream_is_independent_of_arrival_order(spark, sf001, scratch_dir):
    src = scratch_dir + "/src"
    docs = spark.read.parquet(sf001 + "/review_documents.parquet")
    spark.read.parquet(sf001 + "/survey_reviews.parquet").write.parquet(src + "/survey_reviews.parquet")
    files = sorted(r.export_file for r in docs.select("export_file").distinct().collect())
    late = files[: max(1, len(files) // 2)]
    # The later export files arrive first, so earlier lines of an id can arrive after later ones.
    docs.filter(~F.col("export_file").isin(late)).write.parquet(src + "/review_documents.parquet")
    table_dir, cp = scratch_dir + "/tables", scratch_dir + "/cp"
    review_sync.stream_review_sync(spark, src, table_dir, cp, "2025-02-01 00:00:00")
    docs.filter(F.col("export_file").isin(late)).write.mode("append").parquet(src + "/review_documents.parquet")
    synced = review_sync.stream_review_sync(spark, src, table_dir, cp, "2025-02-01 00:00:00")
    assert_same_rows(synced, duck_for(sf001), streams_sql.STREAM_REVIEW_SYNC_SQL)


def test_files_with_old_modification_times_are_delivered(spark, sf0001, scratch_dir):
    folder = scratch_dir + "/late"
    rows = spark.read.parquet(sf0001 + "/survey_reviews.parquet")
    path = folder + "/survey_reviews.parquet"
    rows.coalesce(1).write.parquet(path)
    run = lambda: changes.review_changes(spark, folder, scratch_dir + "/out", scratch_dir + "/cp").count()
    assert run() == rows.count()
    known = set(os.listdir(path))
    rows.coalesce(1).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - known:
        os.utime(f"{path}/{name}", (time.time() - 10 * 86400,) * 2)
    assert run() == 2 * rows.count()
