"""Review jobs against reference SQL, plus hand-built edge cases."""

import datetime as dt

import pytest
from pyspark.sql import Row

from pyspark.errors import AnalysisException

from storelens.operators import reviews as ops
from storelens.plans import reviews
from storelens.plans import reviews_sql as sql
from storelens.schemas import FORM_FIELDS, REVIEW_SCHEMA
from storelens.sources.sales_json import parse_sales_lines

from .compare import assert_same_rows, duck_for, normalise

CASES = [
    (reviews.validate_reviews, sql.VALIDATE_REVIEWS_SQL),
    (reviews.stamp_reviews, sql.STAMP_REVIEWS_SQL),
    (reviews.flatten_review_documents, sql.FLATTEN_REVIEW_DOCUMENTS_SQL),
    (reviews.review_document_field_profile, sql.REVIEW_DOCUMENT_FIELD_PROFILE_SQL),
    (reviews.review_sync_gaps, sql.REVIEW_SYNC_GAPS_SQL),
    (reviews.upsert_review_documents, sql.UPSERT_REVIEW_DOCUMENTS_SQL),
    (reviews.list_reviews, sql.LIST_REVIEWS_SQL),
    (reviews.find_reviews, sql.FIND_REVIEWS_SQL),
    (reviews.delete_reviews, sql.DELETE_REVIEWS_SQL),
    (reviews.review_profile_counts, sql.REVIEW_PROFILE_COUNTS_SQL),
    (reviews.sync_review_documents, sql.SYNC_REVIEW_DOCUMENTS_SQL),
    (reviews.intake_review_submissions, sql.INTAKE_REVIEW_SUBMISSIONS_SQL),
    (reviews.review_request_outcomes, sql.REVIEW_REQUEST_OUTCOMES_SQL),
    (reviews.refresh_review_table, sql.REFRESH_REVIEW_TABLE_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_job_matches_reference_sql(spark, job, reference, scale, sf001, odd_dir):
    folder = sf001 if scale == "sf0.01" else odd_dir
    assert_same_rows(job(spark, folder), duck_for(folder), reference)


_SUBMISSION_SCHEMA = "submission_key string, submitted_at timestamp, image_file string, " + ", ".join(
    f"{f} string" for f in FORM_FIELDS
)


def _submissions(spark, rows):
    return spark.createDataFrame(rows, _SUBMISSION_SCHEMA)


def _submission(**fields):
    base = {"submission_key": "k", "submitted_at": dt.datetime(2025, 1, 1), "image_file": None}
    base.update({f: "x" for f in FORM_FIELDS})
    base.update({"age": "30", "monthlyIncome": "1000", "familyMembers": "3"})
    base.update(fields)
    return tuple(base[c] for c in ["submission_key", "submitted_at", "image_file", *FORM_FIELDS])


def test_validation_rules(spark):
    # Made-up submissions, one per rule.
    rows = [
        _submission(submission_key="abc", age="abc"),
        _submission(submission_key="neg", age="-1"),
        _submission(submission_key="pilot", job="Pilot"),
        _submission(submission_key="blank", job="", sector=None),
        _submission(submission_key="space", job=" ", age=" 42 "),
        _submission(submission_key="digits", age="٤٢", monthlyIncome="1,20,000", familyMembers="3O"),
        _submission(submission_key="exp", age="4.2e1", monthlyIncome="42.0"),
    ]
    got = {r.submission_key: (r.is_valid, r.errors) for r in ops.validate_reviews(_submissions(spark, rows)).collect()}
    assert got["abc"] == (False, ["age: not a number"])
    assert got["neg"] == (True, [])
    assert got["pilot"] == (True, [])
    assert got["blank"] == (False, ["job: missing", "sector: missing"])
    assert got["space"] == (True, [])
    assert got["digits"] == (
        False,
        ["age: not a number", "monthlyIncome: not a number", "familyMembers: not a number"],
    )
    assert got["exp"] == (True, [])


def test_stamping_rounds_and_names_images(spark):
    rows = [
        _submission(submission_key="a", age=" 2.5 ", image_file="my car (1).JPG"),
        _submission(submission_key="b", age="-2.5", image_file="noext"),
        _submission(submission_key="c", image_file=".hidden"),
        _submission(submission_key="d"),
    ]
    stamped = ops.stamp_reviews(_submissions(spark, rows), "2025-02-01 00:00:00").collect()
    by_key = dict(zip("abcd", stamped))
    assert by_key["a"].age == 3 and by_key["b"].age == -3
    assert by_key["a"].image.endswith(".JPG") and by_key["a"].image.startswith("/uploads/")
    assert by_key["b"].image == "/uploads/" + by_key["b"]._id
    assert by_key["c"].image == "/uploads/" + by_key["c"]._id
    assert by_key["d"].image is None
    assert by_key["a"]._id == "0cc175b9c0f1b6a831c399e2"  # md5("a") prefix
    assert by_key["a"].createdAt == dt.datetime(2025, 2, 1)


def test_repeated_keys_do_not_depend_on_the_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    docs = spark.createDataFrame([('{"_id":"a1","job":"Baker","extra":{"k":1,"k":2}}',)], "doc string")
    row = ops.flatten_reviews(docs, "2025-02-01 00:00:00").first()
    assert (row._id, row.job) == ("a1", "Baker")


def test_repeated_keys_in_sales_lines_do_not_depend_on_the_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    lines = spark.createDataFrame([('{"user_id":"u","quantity":2,"_meta":{"k":1,"k":2}}',)], "line string")
    row = parse_sales_lines(lines).first()
    assert (row.reason, row.user_id, row.quantity) == (None, "u", 2)


def test_flatten_defaults(spark):
    # Made-up export lines covering absent, null and mistyped fields.
    docs = [
        ("f", 1, '{"age": 3, "createdAt": null}'),
        ("f", 2, '{"_id": {"$oid": "abc"}, "age": "4.5", "createdAt": {"$date": {"$numberLong": "86400000"}}}'),
        ("f", 3, '{"_id": "plain", "age": 2.5, "job": 7, "updatedAt": {"$date": "2024-01-01T10:00:00+02:00"}}'),
    ]
    df = spark.createDataFrame(docs, "export_file string, line_number bigint, doc string")
    rows = ops.flatten_reviews(df, "2025-02-01 00:00:00").collect()
    assert rows[0]._id == "NULL" and rows[0].createdAt is None and rows[0].updatedAt == dt.datetime(2025, 2, 1)
    assert rows[1]._id == "abc" and rows[1].age == 5 and rows[1].createdAt == dt.datetime(1970, 1, 2)
    assert rows[2]._id == "plain" and rows[2].age == 3 and rows[2].job is None
    assert rows[2].updatedAt == dt.datetime(2024, 1, 1, 8, 0)


def _reviews(spark, rows):
    full = [dict({f.name: None for f in REVIEW_SCHEMA.fields}, **r) for r in rows]
    return spark.createDataFrame([Row(**r) for r in full], REVIEW_SCHEMA)


def test_sync_inserts_repeats_then_nothing(spark, scratch_dir):
    source = _reviews(spark, [{"_id": "a"}, {"_id": "b"}, {"_id": "b"}])
    target = _reviews(spark, [{"_id": "a"}])
    new = ops.new_reviews(source, target)
    assert sorted(r._id for r in new.collect()) == ["b", "b"]
    assert ops.new_reviews(source, target.unionByName(new)).count() == 0


def test_rows_without_an_id_are_new_until_the_table_holds_one(spark):
    source = _reviews(spark, [{"_id": ops.MISSING_ID, "age": i} for i in range(200)] + [{"_id": "a"}])
    assert ops.new_reviews(source, _reviews(spark, [{"_id": "a"}])).count() == 200
    assert [r._id for r in ops.new_reviews(source, _reviews(spark, [{"_id": ops.MISSING_ID}])).collect()] == ["a"]


def test_sync_job_appends_and_rerun_inserts_nothing(spark, sf0001, scratch_dir):
    table_dir = scratch_dir + "/tables"
    spark.read.parquet(sf0001 + "/survey_reviews.parquet").write.parquet(table_dir + "/survey_reviews.parquet")
    before = spark.read.parquet(table_dir + "/survey_reviews.parquet").count()
    inserted = reviews.sync_review_documents(spark, sf0001, table_dir).count()
    assert inserted > 0
    assert spark.read.parquet(table_dir + "/survey_reviews.parquet").count() == before + inserted
    report = spark.read.parquet(table_dir + "/sync_report.parquet").first()
    assert report.inserted == inserted
    assert reviews.sync_review_documents(spark, sf0001, table_dir).count() == 0


def test_upsert_prefers_latest_then_source(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = _reviews(spark, [{"_id": "a", "job": "old", "updatedAt": t2}, {"_id": "b", "job": "tb", "updatedAt": t1}, {"_id": "NULL", "job": "keep"}, {"_id": "c", "job": "tc", "updatedAt": None}])
    source = _reviews(
        spark,
        [{"_id": "a", "job": "stale", "updatedAt": t1}, {"_id": "b", "job": "tie", "updatedAt": t1}, {"_id": "NULL", "job": "drop"}, {"_id": "d", "job": "new", "updatedAt": None}, {"_id": "c", "job": "sc", "updatedAt": t1}],
    )
    from pyspark.sql import functions as F

    source = source.withColumn("export_file", F.lit("e")).withColumn("line_number", F.monotonically_increasing_id())
    got = {r._id: r.job for r in ops.upsert_reviews(source, target).collect()}
    assert got == {"a": "old", "b": "tie", "NULL": "keep", "c": "sc", "d": "new"}


def test_list_positions_are_dense_and_ordered(spark, sf001):
    rows = reviews.list_reviews(spark, sf001).orderBy("list_position").collect()
    assert [r.list_position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.createdAt is None, r.createdAt and -r.createdAt.timestamp(), r._id) for r in rows]
    assert keys == sorted(keys)


def test_delete_frees_images_and_ignores_get(spark):
    table = _reviews(spark, [{"_id": "a", "image": "/uploads/a.png"}, {"_id": "b"}, {"_id": "c", "image": "/uploads/c.png"}])
    requests = spark.createDataFrame(
        [(1, "delete", "a"), (2, "get", "c"), (3, "delete", "zzz"), (4, "delete", "a")],
        "request_id bigint, action string, review_id string",
    )
    survivors, freed = ops.delete_reviews(requests, table)
    assert sorted(r._id for r in survivors.collect()) == ["b", "c"]
    assert normalise(freed.collect()) == normalise([("a", "/uploads/a.png")])


def test_intake_into_a_new_table_then_rerun_adds_nothing(spark, sf0001, scratch_dir):
    table_dir = scratch_dir + "/fresh"
    with pytest.raises(AnalysisException):
        reviews.sync_review_documents(spark, sf0001, table_dir)
    reviews.ensure_review_table(spark, table_dir)
    first = reviews.intake_review_submissions(spark, sf0001, table_dir).count()
    assert first > 0
    assert spark.read.parquet(table_dir + "/survey_reviews.parquet").count() == first
    assert reviews.intake_review_submissions(spark, sf0001, table_dir).count() == 0
    quarantined = spark.read.parquet(table_dir + "/quarantined_submissions.parquet")
    assert quarantined.filter("is_valid").count() == 0


def test_sync_of_exported_files_adds_to_the_review_table(spark, sf0001, scratch_dir):
    files, tables = scratch_dir + "/files", scratch_dir + "/tables"
    spark.read.parquet(sf0001 + "/review_documents.parquet").select("doc").write.text(files)
    before = spark.read.parquet(sf0001 + "/survey_reviews.parquet")
    before.write.parquet(tables + "/survey_reviews.parquet")
    inserted = reviews.sync_review_documents(spark, sf0001)
    for _ in range(2):
        after = reviews.sync_review_files(spark, files, tables)
        assert normalise(after.collect()) == normalise(before.collect()) + normalise(inserted.select(*after.columns).collect())
    with pytest.raises(AnalysisException):
        reviews.sync_review_files(spark, files, scratch_dir + "/mistyped")


def test_arrivals_skip_held_and_deleted_ids_and_prefer_documents(spark):
    table = _reviews(spark, [{"_id": "held"}, {"_id": "gone"}])
    documents = _reviews(spark, [{"_id": "held"}, {"_id": "gone"}, {"_id": "deleted"}, {"_id": "new"}, {"_id": "new"}, {"_id": "New"}])
    submissions = _reviews(spark, [{"_id": "new"}, {"_id": "sent"}, {"_id": "deleted too"}, {"_id": "looked up"}])
    requests = spark.createDataFrame(
        [("delete", "gone"), ("delete", "deleted"), ("delete", "deleted too"), ("get", "looked up")], "action string, review_id string"
    )
    got = ops.arriving_reviews(documents, submissions, table, requests).collect()
    expected = [("New", True), ("looked up", False), ("new", True), ("new", True), ("sent", False)]
    assert sorted((r._id, r.from_export) for r in got) == expected


def test_a_second_refresh_changes_nothing(spark, odd_dir, scratch_dir):
    first = reviews.refresh_review_table(spark, odd_dir, out_dir=scratch_dir + "/first")
    again = reviews.refresh_review_table(spark, odd_dir, scratch_dir + "/first", scratch_dir + "/second")
    assert normalise(again.collect()) == normalise(first.collect())

    report = spark.read.parquet(scratch_dir + "/first/refresh_report.parquet").first()
    documents = spark.read.parquet(odd_dir + "/review_documents.parquet").count()
    assert 0 < report.inserted < first.count() and report.inserted + report.skipped == documents
    assert spark.read.parquet(scratch_dir + "/second/refresh_report.parquet").first().inserted == 0
    assert spark.read.parquet(scratch_dir + "/second/freed_images.parquet").count() == 0
    with pytest.raises(ValueError):
        reviews.refresh_review_table(spark, odd_dir, scratch_dir + "/first", scratch_dir + "/first/")
