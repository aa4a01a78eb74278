"""Questionnaire review records: validation, stamping, flattening, sync and upkeep.

The web handlers that created, listed, found and deleted one review at a
time are re-aimed here as bulk table operators. Every id comparison is an
exact text match, done with joins: anti-joins for "not yet there", semi-joins
for "named by a request", and per-id pre-aggregation before joining so no
request can multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import as_of_timestamp, is_number_text, text_to_long
from storelens.operators.layout import spread_rows
from storelens.operators.ordering import global_positions
from storelens.schemas import FORM_FIELDS, NUMERIC_FORM_FIELDS, REVIEW_COLUMNS
from storelens.functions import variants
from storelens.sources import review_documents as docs

MISSING_ID = "NULL"
# Join keys over which the rows without an id are spread.
_MISSING_ID_KEYS = 64
IMAGE_FOLDER = "/uploads/"
TEXT_FIELDS = [c for c in REVIEW_COLUMNS if c not in ("_id", "createdAt", "updatedAt", *NUMERIC_FORM_FIELDS)]
TIME_FIELDS = ["createdAt", "updatedAt"]


# ---------------------------------------------------------------- submissions


def _field_error(name: str) -> Column:
    value = F.col(name)
    missing = value.isNull() | (value == "")
    error = F.when(missing, F.lit(f"{name}: missing"))
    if name in NUMERIC_FORM_FIELDS:
        error = error.when(~is_number_text(value), F.lit(f"{name}: not a number"))
    return error


def validate_reviews(submissions: DataFrame) -> DataFrame:
    """Per submission: ``is_valid`` and the ``errors`` in form field order.

    A field is missing when NULL or empty; white space alone counts as given.
    ``age``, ``monthlyIncome`` and ``familyMembers`` must be plain numbers.
    There are no range or list checks.
    """
    return with_validation(submissions).select("submission_key", "is_valid", "errors")


def with_validation(submissions: DataFrame) -> DataFrame:
    """Submissions with their ``is_valid`` flag and ``errors`` added."""
    errors = F.array_compact(F.array(*[_field_error(f) for f in FORM_FIELDS]))
    return submissions.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def review_id(submission_key: Column) -> Column:
    """A stable id: the first 24 hex digits of the MD5 of the submission key."""
    return F.substring(F.md5(submission_key), 1, 24)


def image_extension(file_name: Column) -> Column:
    """The file name from its last dot, when that dot is not the first character; else ''."""
    return F.regexp_extract(file_name, r"(?s)^.+(\.[^.]*)$", 1)


def stamp_reviews(valid: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """Review records for accepted submissions: id, numbers, timestamps and image path."""
    stamp = as_of_timestamp(now)
    rid = review_id(F.col("submission_key"))
    image = F.when(
        F.col("image_file").isNotNull(), F.concat(F.lit(IMAGE_FOLDER), rid, image_extension(F.col("image_file")))
    )
    values = {
        "_id": rid,
        "createdAt": stamp,
        "updatedAt": stamp,
        "image": image,
        **{c: text_to_long(F.col(c)) for c in NUMERIC_FORM_FIELDS},
    }
    return valid.select(*[values.get(c, F.col(c)).alias(c) for c in REVIEW_COLUMNS])


# ------------------------------------------------------------------ documents


def flatten_reviews(documents: DataFrame, now: str | dt.datetime | None = None, keep_position: bool = False) -> DataFrame:
    """Exported documents as 14-column review rows.

    Absent timestamps become ``now`` while explicit nulls stay NULL; a missing
    id becomes the text NULL; numbers given as fractions or numeric text are
    rounded half away from zero; other keys are ignored.
    ``keep_position`` keeps ``export_file`` and ``line_number`` as well.
    """
    stamp = as_of_timestamp(now)
    parsed = docs.parse_documents(spread_rows(documents))
    values = {"_id": docs.document_id(docs.field("_id"))}
    for name in NUMERIC_FORM_FIELDS:
        values[name] = variants.as_whole_number(docs.field(name))
    for name in TEXT_FIELDS:
        values[name] = variants.as_text(docs.field(name))
    for name in TIME_FIELDS:
        value = docs.field(name)
        values[name] = F.when(value.isNull(), stamp).otherwise(docs.instant(value))
    position = ["export_file", "line_number"] if keep_position else []
    return parsed.select(*position, *[values[c].alias(c) for c in REVIEW_COLUMNS])


def _mistyped(name: str, value: Column) -> Column:
    if name == "_id":
        return ~docs.is_object_id(value)
    if name in NUMERIC_FORM_FIELDS:
        return ~variants.is_integer(value)
    if name in TIME_FIELDS:
        return ~docs.is_date_object(value)
    return ~variants.is_string(value)


def review_document_field_profile(documents: DataFrame) -> DataFrame:
    """Per review field: documents holding it, absent, null and wrongly typed.

    One aggregation over the documents (partial sums per task), then the
    single result row is unpivoted into one row per field.
    """
    parsed = docs.parse_documents(spread_rows(documents))
    sums = [F.count(F.lit(1)).alias("documents")]
    for name in REVIEW_COLUMNS:
        value = docs.field(name)
        present = variants.is_present(value)
        null = variants.is_json_null(value)
        sums += [
            F.count_if(present).alias(f"{name}__present"),
            F.count_if(null).alias(f"{name}__nulls"),
            F.count_if(present & ~null & _mistyped(name, value)).alias(f"{name}__mistyped"),
        ]
    totals = parsed.agg(*sums)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("field_name"),
                    F.col(f"{name}__present").alias("present"),
                    F.col(f"{name}__nulls").alias("nulls"),
                    F.col(f"{name}__mistyped").alias("mistyped"),
                )
                for name in REVIEW_COLUMNS
            ]
        )
    )
    return totals.select("documents", rows.alias("f")).select(
        "f.field_name",
        "documents",
        "f.present",
        (F.col("documents") - F.col("f.present")).alias("absent"),
        "f.nulls",
        "f.mistyped",
    )


# ------------------------------------------------------------- table upkeep


def existing_ids(target: DataFrame) -> DataFrame:
    """Distinct ids of the review table."""
    return target.select("_id").distinct()


def new_reviews(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows whose id the table does not hold yet; repeats within the source stay.

    All documents without an id share one, so these rows are spread over
    several join keys instead of meeting in one task.
    """
    missing = F.col("_id") == MISSING_ID
    every_key = F.sequence(F.lit(0), F.lit(_MISSING_ID_KEYS - 1))
    held = existing_ids(target).withColumn("_key", F.explode(F.when(missing, every_key).otherwise(F.array(F.lit(0)))))
    row_key = F.pmod(F.xxhash64(*source.columns), F.lit(_MISSING_ID_KEYS)).cast("int")
    keyed = source.withColumn("_key", F.when(missing, row_key).otherwise(F.lit(0)))
    return keyed.join(held, ["_id", "_key"], "left_anti").drop("_key")


def list_reviews(reviews: DataFrame) -> DataFrame:
    """All records newest first, with ``list_position`` 1..n.

    Order: createdAt descending (NULL last), _id ascending, updatedAt
    descending (NULL last); the remaining columns only break exact ties.
    """
    order = [
        F.desc_nulls_last("createdAt"),
        F.asc_nulls_last("_id"),
        F.desc_nulls_last("updatedAt"),
        *[F.asc_nulls_last(c) for c in REVIEW_COLUMNS if c not in ("createdAt", "_id", "updatedAt")],
    ]
    return global_positions(reviews.select(*REVIEW_COLUMNS), order, "list_position")


def find_reviews(requests: DataFrame, reviews: DataFrame, action: str = "get") -> DataFrame:
    """Per look-up request: how many records carry the requested id, and whether any do."""
    counts = reviews.groupBy("_id").agg(F.count(F.lit(1)).alias("matches"))
    gets = requests.filter(F.col("action") == action).select("request_id", "review_id")
    joined = gets.join(counts, gets["review_id"] == counts["_id"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0).cast("bigint"))
    return joined.select("request_id", "review_id", matches.alias("matches"), (matches > 0).alias("found"))


def _delete_ids(requests: DataFrame, action: str) -> DataFrame:
    return requests.filter(F.col("action") == action).select(F.col("review_id").alias("_id")).distinct()


def delete_reviews(requests: DataFrame, reviews: DataFrame, action: str = "delete") -> tuple[DataFrame, DataFrame]:
    """Records no delete request names, and the image paths the removed records free."""
    ids = _delete_ids(requests, action)
    survivors = reviews.join(ids, "_id", "left_anti").select(*REVIEW_COLUMNS)
    freed = reviews.join(ids, "_id", "left_semi").filter(F.col("image").isNotNull()).select("_id", "image")
    return survivors, freed


def arriving_reviews(documents: DataFrame, submissions: DataFrame, reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """New rows for the review table, with ``from_export`` telling documents from submissions.

    A row is new when its id is neither in the table nor in any delete
    request, so a deleted review stays away although the export still holds
    it. Submissions whose id the export has too give way to the documents.
    """
    submitted = submissions.join(existing_ids(documents), "_id", "left_anti")
    arrived = documents.withColumn("from_export", F.lit(True)).unionByName(submitted.withColumn("from_export", F.lit(False)))
    return new_reviews(arrived, reviews.select("_id").unionByName(_delete_ids(requests, "delete")))


def upsert_reviews(source: DataFrame, target: DataFrame) -> DataFrame:
    """Merge flattened documents into the table: one row per id, the latest version wins.

    Latest means the greatest updatedAt (NULL oldest); on a tie a document
    beats a table row, and among documents the greatest (export_file,
    line_number). Source rows without an id are ignored; table rows without
    one are kept as they are. The choice is a ``max_by`` aggregation per id,
    which combines partially before the shuffle, so an id with many versions
    never gathers its rows in one place.
    """
    def candidates(df: DataFrame, from_source: bool) -> DataFrame:
        rank = F.struct(
            F.col("updatedAt").isNotNull().alias("dated"),
            F.col("updatedAt").alias("updated"),
            F.lit(from_source).alias("from_source"),
            (F.col("export_file") if from_source else F.lit(None).cast("string")).alias("file"),
            (F.col("line_number") if from_source else F.lit(None).cast("bigint")).alias("line"),
            F.xxhash64(*REVIEW_COLUMNS).alias("tiebreak"),
        )
        return df.select("_id", F.struct(*REVIEW_COLUMNS).alias("row"), rank.alias("rank"))

    with_id = source.filter(F.col("_id") != MISSING_ID)
    merged = (
        candidates(target.filter(F.col("_id") != MISSING_ID), False)
        .unionByName(candidates(with_id, True))
        .groupBy("_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    kept = target.filter(F.col("_id") == MISSING_ID).select(*REVIEW_COLUMNS)
    return merged.unionByName(kept)


def review_sync_gaps(source: DataFrame, target: DataFrame) -> DataFrame:
    """Ids missing from the table, missing from the store, or stale in the table."""
    def latest(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(F.col("_id") != MISSING_ID)
            .groupBy("_id")
            .agg(F.max("updatedAt").alias(name))
            .withColumn(f"{name}_seen", F.lit(True))
        )

    joined = latest(source, "store_updated_at").join(latest(target, "table_updated_at"), "_id", "full_outer")
    store, table = F.col("store_updated_at"), F.col("table_updated_at")
    status = (
        F.when(F.col("table_updated_at_seen").isNull(), F.lit("missing_in_table"))
        .when(F.col("store_updated_at_seen").isNull(), F.lit("missing_in_store"))
        .when(store.isNotNull() & (table.isNull() | (store > table)), F.lit("stale_in_table"))
    )
    return joined.select("_id", status.alias("status"), "store_updated_at", "table_updated_at").filter(
        F.col("status").isNotNull()
    )


def review_profile_counts(reviews: DataFrame) -> DataFrame:
    """Per (vehicleType, fuelType): records, distinct real ids, mean stated income."""
    real_id = F.when(F.col("_id") != MISSING_ID, F.col("_id"))
    return reviews.groupBy("vehicleType", "fuelType").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(real_id).alias("distinct_ids"),
        F.avg("monthlyIncome").alias("avg_monthly_income"),
    )


# A well-formed review id: 24 lower-case hexadecimal digits.
REVIEW_ID_PATTERN = r"^[0-9a-f]{24}\z"


def review_request_outcomes(requests: DataFrame, table: DataFrame, store: DataFrame) -> DataFrame:
    """Classify every look-up or delete request by where its id is found.

    ``outcome`` is ``malformed`` for an id that is not 24 lower-case hex
    digits; otherwise ``live`` when the id is in both the review table and
    the document export, ``deleted_from_store`` when only the table holds
    it, ``not_synced`` when only the export holds it, else ``unknown``.
    Both sides are reduced to distinct ids before joining, so no request
    row is multiplied.
    """
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("_id").alias("review_id")).distinct().withColumn(name, F.lit(True))

    joined = requests.join(flag(table, "_in_table"), "review_id", "left").join(flag(store, "_in_store"), "review_id", "left")
    well_formed = F.coalesce(F.col("review_id").rlike(REVIEW_ID_PATTERN), F.lit(False))
    in_table = F.coalesce(F.col("_in_table"), F.lit(False))
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    outcome = (
        F.when(~well_formed, F.lit("malformed"))
        .when(in_table & in_store, F.lit("live"))
        .when(in_table, F.lit("deleted_from_store"))
        .when(in_store, F.lit("not_synced"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select(
        "request_id",
        "action",
        "review_id",
        well_formed.alias("well_formed"),
        in_table.alias("in_table"),
        in_store.alias("in_store"),
        outcome.alias("outcome"),
    )
