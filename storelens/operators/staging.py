"""Staged NDJSON sales files: per-line checks, per-file status and all-or-nothing loads.

A file is the unit of loading: it loads only when every one of its lines is
good, and only when the load history holds no LOADED attempt of exactly its
name. Per-file facts are one aggregation over the lines (partial counts per
task), joined back to the lines by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.values import utc_day
from storelens.operators.layout import ENOUGH_SPLITS, spread_rows
from storelens.schemas import SALES_COLUMNS
from storelens.sources.sales_json import parse_sales_lines

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
PENDING = "PENDING"
REJECTED = "REJECTED"
_LINES_PER_TASK = 100_000


def checked_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with their 13 typed columns, ``reason`` and ``bad_column``."""
    return parse_sales_lines(spread_rows(lines.select("file_name", "line_number", "line")))


def checked_pending_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``checked_lines`` of the files without a LOADED attempt.

    Parsing costs far more than moving a line, so lines of loaded files go
    first and the others are dealt out evenly, however few splits they came in.
    """
    tasks = max(ENOUGH_SPLITS, -(-lines.count() // _LINES_PER_TASK))
    pending = pending_lines(lines.select("file_name", "line_number", "line"), history)
    return parse_sales_lines(pending.repartition(tasks))


def bad_lines(checked: DataFrame) -> DataFrame:
    """One row per line that cannot load: reason, offending column and the raw text."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "reason", "bad_column", "line"
    )


def loaded_files(history: DataFrame) -> DataFrame:
    """Distinct names of files with a LOADED attempt."""
    return history.filter(F.col("status") == LOADED).select("file_name").distinct()


def file_status(checked: DataFrame, history: DataFrame) -> DataFrame:
    """Per staged file: lines, bad lines, first bad line, whether loaded, and status."""
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_number"))).alias("first_bad_line"),
    )
    done = loaded_files(history).withColumn("already_loaded", F.lit(True))
    joined = per_file.join(done, "file_name", "left")
    already = F.coalesce(F.col("already_loaded"), F.lit(False))
    status = (
        F.when(already, F.lit(LOADED)).when(F.col("bad_lines") > 0, F.lit(REJECTED)).otherwise(F.lit(PENDING))
    )
    return joined.select(
        "file_name",
        "line_count",
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        "first_bad_line",
        already.alias("already_loaded"),
        status.alias("status"),
    )


def pending_lines(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of files without a LOADED attempt."""
    return lines.join(loaded_files(history), "file_name", "left_anti")


def file_verdicts(pending: DataFrame) -> DataFrame:
    """Bad lines (``_file_bad``) of every file among the pending lines.

    Store the result before joining it back by ``file_name``: a stored table
    of known size is broadcast while it is small, and beyond that adaptive
    execution can split the lines of one very large file over several tasks.
    """
    return pending.groupBy("file_name").agg(F.count_if(F.col("reason").isNotNull()).alias("_file_bad"))


def loadable_rows(pending: DataFrame) -> DataFrame:
    """Rows of pending files whose every line is good: 13 sales columns, file and line."""
    return pending.filter(F.col("_file_bad") == 0).select(*SALES_COLUMNS, "file_name", "line_number")


def load_attempts(pending: DataFrame, loaded_at) -> DataFrame:
    """One load-history row per attempted file: LOADED with its rows, or LOAD_FAILED with 0."""
    per_file = pending.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("_file_bad").alias("bad")
    )
    ok = F.col("bad") == 0
    return per_file.select(
        "file_name",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.when(ok, F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(ok, F.lit(LOADED)).otherwise(F.lit(LOAD_FAILED)).alias("status"),
    )


def repeated_files(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Staged files with the content of an earlier one: that file's name, the lines, and whether loaded.

    Content is the line numbers with their exact text. Each file is reduced
    to its line count and two 64-bit digests that do not depend on row
    order, so no file is gathered in one place. The earliest staged of equal
    files, by name on a tie, is the original.
    """
    numbered = [F.col("line_number"), F.col("line")]
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(F.xxhash64(*numbered)).alias("_digest"),
        F.bit_xor(F.xxhash64(F.lit("second"), *numbered)).alias("_digest2"),
        F.min("staged_at").alias("_staged"),
    )
    same = Window.partitionBy("line_count", "_digest", "_digest2")
    original = F.min(F.struct("_staged", "file_name")).over(same)["file_name"]
    repeats = files.withColumn("original_file", original).filter(F.col("file_name") != F.col("original_file"))
    done = loaded_files(history).withColumn("_done", F.lit(True))
    return repeats.join(done, "file_name", "left").select(
        "file_name", "original_file", "line_count", F.coalesce("_done", F.lit(False)).alias("already_loaded")
    )


def staged_sales_lateness(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per purchase month: good staged lines, how many arrived late, and the longest delay.

    A line's delay is the days from its purchase date to the UTC day its
    file was staged; it is late when the delay exceeds ``late_after_days``.
    Only loadable lines with a purchase date count.
    """
    checked = parse_sales_lines(spread_rows(lines.select("file_name", "line_number", "staged_at", "line")))
    good = checked.filter(F.col("reason").isNull() & F.col("purchase_date").isNotNull())
    delay = F.datediff(utc_day(F.col("staged_at")), F.col("purchase_date"))
    return (
        good.groupBy(F.trunc(F.col("purchase_date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(delay > late_after_days).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
        )
        .orderBy("month")
    )
