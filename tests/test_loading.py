"""Staged-file checks and loads, and the NDJSON export round trip."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storelens.operators import staging
from storelens.plans import loading
from storelens.plans import loading_sql as sql
from storelens.schemas import SALES_SCHEMA
from storelens.sources.sales_json import parse_sales_lines

from .compare import assert_same_rows, duck_for, normalise

CASES = [
    (loading.staged_sales_bad_lines, sql.STAGED_SALES_BAD_LINES_SQL),
    (loading.validate_staged_sales_files, sql.VALIDATE_STAGED_SALES_FILES_SQL),
    (loading.ingest_staged_sales, sql.INGEST_STAGED_SALES_SQL),
    (loading.export_sales_ndjson, sql.EXPORT_SALES_NDJSON_SQL),
    (loading.staged_sales_lateness, sql.STAGED_SALES_LATENESS_SQL),
    (loading.repeated_staged_files, sql.REPEATED_STAGED_FILES_SQL),
    (loading.undo_repeated_loads, sql.UNDO_REPEATED_LOADS_SQL),
    (loading.late_sales_rows, sql.LATE_SALES_ROWS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loading_job_matches_reference_sql(spark, job, reference, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    assert_same_rows(job(spark, folder), duck_for(folder), reference)


def _parse(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    return parse_sales_lines(df).collect()


def test_line_rules(spark):
    # Made-up staged lines, one per rule.
    rows = _parse(
        spark,
        [
            '{"INDEXID": 7, "Quantity": "3", "coupon_code": "X", "_meta": {"a": 1}}',
            '{"indexid": 1, "quantity": 2.5, "unit_price": -2.5, "stock_date": "2024-02-29"}',
            '{"indexid": 1, "INDEXID": 2}',
            '{"indexid": 1} trailing',
            '[{"indexid": 1}]',
            '{"indexid": 1, "purchase_date": "31/12/2024"}',
            '{"quantity": "two", "purchase_date": "2024-13-45"}',
            '{"user_id": 5}',
            '{"indexid": 1',
            '{"indexid": 1, "_meta": {"a": 1, "a": 2}}',
            '{"indexid": 1, "stock_date": "2024-01-01\\n"}',
            '{"indexid": 1, "quantity": 0.4999999999999999999, "unit_price": "2.4999999999999999999"}',
        ],
    )
    first = rows[0]
    assert first.reason is None and first.indexid == 7 and first.quantity == 3 and first.gender is None
    assert rows[1].quantity == 3 and rows[1].unit_price == -3 and rows[1].stock_date == dt.date(2024, 2, 29)
    assert (rows[2].reason, rows[2].bad_column) == ("duplicate_key", None)
    assert rows[3].reason == "not_json_object"
    assert rows[4].reason == "not_json_object"
    assert (rows[5].reason, rows[5].bad_column) == ("bad_value", "purchase_date")
    assert (rows[6].reason, rows[6].bad_column) == ("bad_value", "quantity")
    assert (rows[7].reason, rows[7].bad_column) == ("bad_value", "user_id")
    assert rows[8].reason == "not_json_object"
    assert rows[5].indexid is None
    assert rows[9].reason is None and rows[9].indexid == 1
    assert (rows[10].reason, rows[10].bad_column) == ("bad_value", "stock_date")
    assert (rows[11].quantity, rows[11].unit_price) == (0, 2)


def test_lines_of_loaded_files_are_not_parsed(spark):
    lines = spark.createDataFrame([("a", 1, "{}"), ("b", 1, "{}")], "file_name string, line_number long, line string")
    history = spark.createDataFrame([("a", "LOADED"), ("b", "LOAD_FAILED")], "file_name string, status string")
    checked = staging.checked_pending_lines(lines, history)
    assert [r.file_name for r in checked.collect()] == ["b"]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.index("LeftAnti")


def test_a_load_reads_only_its_own_range_of_file_names(spark, scratch_dir):
    loading.prepare_tables(spark, scratch_dir)
    lines = spark.range(5).selectExpr("id as line_number", "'a.json' as file_name")
    for name in SALES_SCHEMA:
        lines = lines.withColumn(name.name, F.lit(None).cast(name.dataType))
    later = lines.withColumn("file_name", F.lit("b.json"))
    for rows in (lines, later, later, lines.limit(0)):
        loading.write_loaded_rows(rows, scratch_dir)
    held = loading.loaded_rows(spark, scratch_dir)
    assert {r.file_name: r["count"] for r in held.groupBy("file_name").count().collect()} == {"a.json": 5, "b.json": 5}
    plan = held.where(F.col("file_name").between("b.json", "b.json"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,b.json)" in plan


def test_ingest_is_all_or_nothing_and_rerun_loads_nothing(spark, sf001, scratch_dir):
    table_dir = scratch_dir + "/tables"
    stamp = dt.datetime(2025, 1, 1, 12, 0)
    loaded = loading.ingest_staged_sales(spark, sf001, table_dir, stamp)
    n = loaded.count()
    assert n > 0
    status = {r.file_name: r for r in loading.validate_staged_sales_files(spark, sf001).collect()}
    files = {r.file_name for r in loaded.select("file_name").distinct().collect()}
    assert all(status[f].status == "PENDING" for f in files)
    for f, r in status.items():
        if r.status == "PENDING":
            assert f in files
    raw = spark.read.parquet(table_dir + "/raw_sales.parquet")
    assert raw.count() == n
    history = spark.read.parquet(table_dir + "/sales_load_history.parquet").collect()
    failed = {r.file_name for r in history if r.status == "LOAD_FAILED"}
    assert failed == {f for f, r in status.items() if r.status == "REJECTED"}
    assert all(r.rows_loaded == 0 for r in history if r.status == "LOAD_FAILED")
    again = loading.ingest_staged_sales(spark, sf001, table_dir, stamp + dt.timedelta(hours=1))
    assert again.count() == 0
    assert spark.read.parquet(table_dir + "/raw_sales.parquet").count() == n


def test_load_keeps_the_rows_already_there(spark, sf001, scratch_dir):
    table_dir = scratch_dir + "/tables"
    before = spark.read.parquet(sf001 + "/raw_sales.parquet")
    before.write.parquet(table_dir + "/raw_sales.parquet")
    added = loading.ingest_staged_sales(spark, sf001, table_dir, dt.datetime(2025, 1, 1)).count()
    assert added > 0
    assert spark.read.parquet(table_dir + "/raw_sales.parquet").count() == before.count() + added
    loading.ingest_staged_sales(spark, sf001, table_dir, dt.datetime(2025, 1, 2))
    assert spark.read.parquet(table_dir + "/raw_sales.parquet").count() == before.count() + added


def test_reloading_a_file_replaces_its_rows(spark, sf001, scratch_dir):
    table_dir = scratch_dir + "/tables"
    rows = loading.ingest_staged_sales(spark, sf001, table_dir, dt.datetime(2025, 1, 1))
    n = rows.count()
    assert n > 0
    loading.write_loaded_rows(rows, table_dir)
    assert spark.read.parquet(table_dir + "/raw_sales.parquet").count() == n


def _own_tables(spark, data_dir, folder, names=("raw_sales", "sales_load_history")):
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_load_files_into_the_existing_table(spark, sf0001, scratch_dir):
    # Made-up sales files: a good one, one with a bad second line, one loaded before.
    files = scratch_dir + "/files"
    os.makedirs(files)
    known = spark.read.parquet(sf0001 + "/sales_load_history.parquet").filter("status = 'LOADED'").first().file_name
    known_dir = f"{files}/file_name={known.replace('/', '%2F')}"
    contents = {
        f"{files}/file_name=good": ['{"indexid": 1, "product_id": "P1"}', '{"INDEXID": 1, "product_id": "P1"}'],
        f"{files}/file_name=007": ['{"indexid": 2}', "[]"],
        known_dir: ['{"indexid": 3}'],
    }
    for path, lines in contents.items():
        os.makedirs(path)
        with gzip.open(path + "/part.txt.gz", "wt", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    tables = _own_tables(spark, sf0001, scratch_dir + "/tables")
    before = spark.read.parquet(sf0001 + "/raw_sales.parquet")
    for day in (1, 2):
        after = loading.load_sales_files(spark, files, tables, dt.datetime(2025, 1, day))
        added = normalise(after.collect()) - normalise(before.collect())
        assert after.count() == before.count() + 2
        assert sorted((r[0], r[4]) for r in added.elements()) == [(1, "P1"), (1, "P1")]
    history = spark.read.parquet(tables + "/sales_load_history.parquet")
    earlier = spark.read.parquet(sf0001 + "/sales_load_history.parquet").count()
    assert history.count() == earlier + 3
    assert {(r.file_name, r.rows_loaded) for r in history.filter("loaded_at < '2025-01-01 01:00' and file_name in ('good', '007')").collect()} == {("good", 2), ("007", 0)}


def test_loading_files_fails_without_a_raw_table(spark, scratch_dir):
    os.makedirs(scratch_dir + "/files")
    with pytest.raises(AnalysisException):
        loading.load_sales_files(spark, scratch_dir + "/files", scratch_dir + "/mistyped")


def test_refresh_reports_the_months_that_grew(spark, sf001, scratch_dir):
    tables = _own_tables(spark, sf001, scratch_dir + "/tables")
    clean_months = """
        SELECT CAST(date_trunc('month', purchase_date) AS DATE), count(*), CAST(sum(total_price) AS BIGINT)
        FROM clean_sales GROUP BY 1"""
    before = {r[0]: r[1:] for r in duck_for(sf001).execute(clean_months).fetchall()}
    grown = loading.load_and_refresh_sales(spark, sf001, tables, dt.datetime(2025, 1, 1)).collect()
    assert grown and all(r.orders_after > r.orders_before for r in grown)
    assert all((r.orders_before, r.revenue_before) == before.get(r.month, (0, None)) for r in grown)
    loaded = loading.loaded_rows(spark, tables).filter("product_id is not null").count()
    assert sum(r.orders_after - r.orders_before for r in grown) == loaded
    clean = spark.read.parquet(tables + "/clean_sales.parquet").count()
    assert clean == sum(n for n, _ in before.values()) + loaded
    assert loading.load_and_refresh_sales(spark, sf001, tables, dt.datetime(2025, 1, 2)).count() == 0
