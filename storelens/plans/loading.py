"""Loading jobs: staged NDJSON sales files into the raw sales table, and JSON export.

Loaded rows are added to ``raw_sales.parquet`` in ``table_dir`` as plain part
files, beside any rows already there. They keep their ``file_name`` and
``line_number``, and a line that the table holds is not added again, so a job
stopped at any point can simply be rerun. Attempts are added to
``sales_load_history.parquet`` in the same way, with the name of their load run
(``load_batch``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import loads, staging, trends
from storelens.operators.layout import spread_rows
from storelens.plans.reports import REPORT_DATE, clean_rows
from storelens.plans.tables import rebuild_sales_tables
from storelens.schemas import LOAD_HISTORY_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from storelens.session import fresh_dir
from storelens.sources.sales_json import export_json
from storelens.sources.tables import materialize, read_table, scan_sales, table_path
from storelens.sources.text_files import read_numbered_lines

HISTORY_COLUMNS = [f.name for f in LOAD_HISTORY_SCHEMA.fields]
RECORDED_HISTORY_SCHEMA = T.StructType(LOAD_HISTORY_SCHEMA.fields + [T.StructField("load_batch", T.StringType())])
LOADED_ROWS_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [T.StructField("line_number", T.LongType()), T.StructField("file_name", T.StringType())]
)


def prepare_tables(spark: SparkSession, table_dir: str) -> None:
    """Create the load history and loaded-rows tables in ``table_dir`` if they are missing.

    Appending no rows creates an empty table and leaves an existing one as it is.
    """
    empty_history = spark.createDataFrame([], RECORDED_HISTORY_SCHEMA)
    empty_history.write.mode("append").parquet(table_path(table_dir, "sales_load_history"))
    empty_rows = spark.createDataFrame([], LOADED_ROWS_SCHEMA)
    empty_rows.write.mode("append").parquet(table_path(table_dir, "raw_sales"))


def recorded_attempts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Attempts recorded in ``table_dir``, with their ``load_batch``."""
    return spark.read.schema(RECORDED_HISTORY_SCHEMA).parquet(table_path(table_dir, "sales_load_history"))


def loaded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows loaded into ``table_dir``: 13 sales columns, file name and line number."""
    rows = spark.read.schema(LOADED_ROWS_SCHEMA).parquet(table_path(table_dir, "raw_sales"))
    return rows.filter(F.col("file_name").isNotNull()).select(*SALES_COLUMNS, "file_name", "line_number")


def load_history(spark: SparkSession, folders: list[str], current_batch: str) -> DataFrame:
    """The load attempts recorded in ``folders``.

    Attempts of ``current_batch`` itself are left out, so a run replayed
    after a failure decides exactly as its first try did.
    """
    attempts = reduce(DataFrame.unionByName, [recorded_attempts(spark, folder) for folder in folders])
    earlier = F.col("load_batch").isNull() | (F.col("load_batch") != current_batch)
    return attempts.filter(earlier).select(*HISTORY_COLUMNS)


def record_attempts(attempts: DataFrame, table_dir: str, load_batch: str) -> None:
    """Add one load run's attempts to the load history, except those it already holds."""
    held = recorded_attempts(attempts.sparkSession, table_dir).filter(F.col("load_batch") == load_batch)
    new = attempts.join(held.select("file_name"), "file_name", "left_anti").withColumn("load_batch", F.lit(load_batch))
    new.select(*RECORDED_HISTORY_SCHEMA.names).write.mode("append").parquet(table_path(table_dir, "sales_load_history"))


def staged_sales_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine report of staged lines that cannot load, written as a table."""
    bad = staging.bad_lines(staging.checked_lines(read_table(spark, data_dir, "sales_staged_lines")))
    return materialize(bad, out_dir or fresh_dir(spark, "staging"), "staged_bad_lines")


def staged_sales_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: staged lines, late lines (over a week) and the longest delay."""
    return staging.staged_sales_lateness(read_table(spark, data_dir, "sales_staged_lines"))


def validate_staged_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: line counts, bad lines and LOADED, REJECTED or PENDING."""
    checked = staging.checked_lines(read_table(spark, data_dir, "sales_staged_lines"))
    return staging.file_status(checked, read_table(spark, data_dir, "sales_load_history"))


def repeated_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files that repeat an earlier file's content under another name."""
    return staging.repeated_files(read_table(spark, data_dir, "sales_staged_lines"), read_table(spark, data_dir, "sales_load_history"))


def undo_repeated_loads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the recorded sales rows again without later loads of a file, and the rows removed per file."""
    out_dir = out_dir or fresh_dir(spark, "undo-loads")
    rows = read_table(spark, data_dir, "sales_loaded_rows")
    file_loads = materialize(loads.loads_per_file(rows), out_dir, "loads_per_file")
    materialize(loads.removed_rows(file_loads), out_dir, "removed_rows")
    return materialize(loads.first_loads(rows, file_loads), out_dir, "sales_loaded_rows")


def late_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded after their purchase day, per day and location."""
    return loads.late_sales_rows(read_table(spark, data_dir, "sales_loaded_rows"))


def write_loaded_rows(rows: DataFrame, table_dir: str) -> None:
    """Add rows to the raw table, except lines that it already holds.

    Only rows between the first and last file name of this load are compared.
    The scan gets that range as a filter and skips the row groups of other
    files, so a load's cost follows its own size.
    """
    names = rows.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
    if names["first"] is None:
        return
    held = loaded_rows(rows.sparkSession, table_dir).where(F.col("file_name").between(names["first"], names["last"]))
    held = held.select("file_name", "line_number")
    new = rows.select(*SALES_COLUMNS, "line_number", "file_name").join(held, ["file_name", "line_number"], "left_anti")
    new.write.mode("append").parquet(table_path(table_dir, "raw_sales"))


def ingest_lines(lines: DataFrame, history: DataFrame, table_dir: str, loaded_at: dt.datetime, load_batch: str) -> DataFrame:
    """Load the pending, fully good files among ``lines``; record every attempt.

    The checked lines of pending files are stored once in the shared work
    folder, so lines are parsed once and the rows written and the attempts
    recorded come from the same stored lines.
    Returns the loaded rows (13 sales columns, file name and line number).
    """
    work_dir = fresh_dir(lines.sparkSession, "load")
    checked = materialize(staging.checked_pending_lines(lines, history), work_dir, "pending_lines")
    pending = checked.join(materialize(staging.file_verdicts(checked), work_dir, "file_verdicts"), "file_name")
    rows = staging.loadable_rows(pending)
    write_loaded_rows(rows, table_dir)
    record_attempts(staging.load_attempts(pending, loaded_at), table_dir, load_batch)
    return rows


def _load_run(loaded_at: dt.datetime | None) -> tuple[dt.datetime, str]:
    """The time and name of a load run."""
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return stamp, f"run-{stamp:%Y%m%d%H%M%S%f}"


def ingest_staged_sales(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Bulk-load every staged file not yet LOADED, all-or-nothing per file."""
    table_dir = table_dir or fresh_dir(spark, "ingest")
    prepare_tables(spark, table_dir)
    stamp, load_batch = _load_run(loaded_at)
    history = load_history(spark, [data_dir, table_dir], load_batch)
    return ingest_lines(read_table(spark, data_dir, "sales_staged_lines"), history, table_dir, stamp, load_batch)


def load_sales_files(spark: SparkSession, files_dir: str, table_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load a folder of NDJSON sales files into the raw sales table of ``table_dir``.

    The table and its load history must exist; the job fails without them.
    Files load as staged ones do: once each, and only if every line is good.
    Returns the whole table after the load.
    """
    stamp, load_batch = _load_run(loaded_at)
    history = load_history(spark, [table_dir], load_batch)
    lines = read_numbered_lines(spark, files_dir, fresh_dir(spark, "sales-files"))
    ingest_lines(lines, history, table_dir, stamp, load_batch)
    return scan_sales(spark, table_dir)


def load_and_refresh_sales(
    spark: SparkSession, data_dir: str, table_dir: str, loaded_at: dt.datetime | None = None, as_of=REPORT_DATE
) -> DataFrame:
    """Load the staged files of ``data_dir``, then rebuild the tables derived from raw sales.

    ``table_dir`` holds the raw sales table and its load history, and
    receives the cleaned table, product dimension and demographics. Returns
    the months that gained clean rows, with orders and revenue before and after.
    """
    before = trends.monthly_revenue(clean_rows(spark, table_dir, as_of))
    before = materialize(before, fresh_dir(spark, "refresh"), "months_before")
    stamp, load_batch = _load_run(loaded_at)
    history = load_history(spark, [data_dir, table_dir], load_batch)
    ingest_lines(read_table(spark, data_dir, "sales_staged_lines"), history, table_dir, stamp, load_batch)
    after = trends.monthly_revenue(rebuild_sales_tables(spark, table_dir, table_dir, as_of))
    return trends.grown_months(before, after)


def export_sales_ndjson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw sales as gzipped NDJSON (nulls kept, ISO dates) and read it back.

    Every row becomes one object with the 13 lower-case keys; the files are
    read back with the 13-column schema (failing on any malformed line), so
    the result shows that the export round-trips the table.
    """
    path = f"{out_dir or fresh_dir(spark, 'export')}/raw_sales_json"
    # JSON encoding and gzip are CPU-bound and a gzip file cannot be split on
    # reading, so a single-partition source is spread into parallel files.
    export_json(spread_rows(read_table(spark, data_dir, "raw_sales").select(*SALES_COLUMNS)), path)
    return spark.read.schema(SALES_SCHEMA).json(path, mode="FAILFAST", dateFormat="yyyy-MM-dd")
