"""File sources and sinks: NDJSON sales files and exported review documents."""

import datetime as dt
import gzip
import os

import pytest

from storelens.operators import reviews as ops
from storelens.sources import sales_json
from storelens.sources.review_documents import read_review_documents
from storelens.sources.text_files import read_numbered_lines
from storelens.sources.tables import scan_sales

from .compare import normalise


def test_export_then_ingest_is_the_identity(spark, odd_dir, scratch_dir):
    raw = scan_sales(spark, odd_dir)
    sales_json.export_json(raw, scratch_dir + "/export")
    back = sales_json.ingest_json(spark, scratch_dir + "/export")
    assert normalise(back.collect()) == normalise(raw.collect())


def _write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_ingest_matches_keys_ignoring_case_and_fails_on_a_bad_line(spark, scratch_dir):
    # Made-up sales lines: mixed-case keys, an unknown key, a missing key.
    folder = scratch_dir + "/stage"
    os.makedirs(folder)
    _write_gz(folder + "/a.json.gz", ['{"INDEXID": 1, "Quantity": "3", "coupon": "X", "purchase_date": "2024-01-02"}'])
    rows = sales_json.ingest_json(spark, folder).collect()
    assert len(rows) == 1 and rows[0].indexid == 1 and rows[0].quantity == 3 and rows[0].gender is None
    assert rows[0].purchase_date == dt.date(2024, 1, 2)
    _write_gz(folder + "/b.json.gz", ['{"indexid": 2', '{"indexid": 3}'])
    with pytest.raises(sales_json.BadSalesFile):
        sales_json.ingest_json(spark, folder)


def test_review_document_files(spark, scratch_dir):
    # Made-up export lines.
    folder = scratch_dir + "/export"
    os.makedirs(folder)
    with open(folder + "/part_0.json", "w", encoding="utf-8") as handle:
        handle.write('{"_id": {"$oid": "aa"}, "age": 30}\n{"_id": {"$oid": "bb"}, "age": "31"}\n')
    docs = read_review_documents(spark, folder)
    assert {r.export_file for r in docs.collect()} == {"part_0.json"}
    flat = {r._id: r.age for r in ops.flatten_reviews(docs, "2025-02-01 00:00:00").collect()}
    assert flat == {"aa": 30, "bb": 31}


def test_lines_are_numbered_across_splits_of_a_file(spark, scratch_dir):
    folder = scratch_dir + "/text"
    os.makedirs(folder)
    files = {"a b+%.json": 5000, "short.json": 3}
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as handle:
            handle.writelines(f"{name} {i + 1}\n" for i in range(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_numbered_lines(spark, folder, scratch_dir + "/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == sum(files.values())
    assert all(r.line == f"{r.file_name} {r.line_number}" for r in got)
