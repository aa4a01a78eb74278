"""Reference SQL (DuckDB dialect) for the review jobs.

The document rules are restated with DuckDB's JSON functions, independently
of the Spark variant code. The snapshot clock is 2025-02-01 00:00:00.
"""

SNAPSHOT_SQL = "TIMESTAMP '2025-02-01 00:00:00'"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_ASCII_TRIM = r"regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"


def _trimmed(col: str) -> str:
    return _ASCII_TRIM.replace("{c}", col).replace("\\x0B", "\x0b")


def _text_number(col: str) -> str:
    t = _trimmed(col)
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 0) AS BIGINT) END"


_FORM = ["age", "job", "sector", "monthlyIncome", "gender", "civilState", "familyMembers", "vehicleType", "vehicleBrand", "fuelType"]
_NUMERIC = ["age", "monthlyIncome", "familyMembers"]


def _error(field: str) -> str:
    missing = f"{field} IS NULL OR {field} = ''"
    if field in _NUMERIC:
        return (
            f"CASE WHEN {missing} THEN '{field}: missing' "
            f"WHEN NOT regexp_matches({_trimmed(field)}, '{_NUMBER}') THEN '{field}: not a number' END"
        )
    return f"CASE WHEN {missing} THEN '{field}: missing' END"


_ERRORS = "list_filter([" + ", ".join(_error(f) for f in _FORM) + "], lambda e: e IS NOT NULL)"

VALIDATE_REVIEWS_SQL = f"""
SELECT submission_key, len({_ERRORS}) = 0 AS is_valid, {_ERRORS} AS errors
FROM review_submissions
"""

_STAMPED_SELECT = f"""
SELECT
  substr(md5(submission_key), 1, 24) AS _id,
  {_text_number('age')} AS age,
  civilState,
  {SNAPSHOT_SQL} AS createdAt,
  {_text_number('familyMembers')} AS familyMembers,
  fuelType, gender,
  CASE WHEN image_file IS NOT NULL THEN
    '/uploads/' || substr(md5(submission_key), 1, 24) || regexp_extract(image_file, '^.+(\\.[^.]*)$', 1, 's') END
    AS image,
  job,
  {_text_number('monthlyIncome')} AS monthlyIncome,
  sector,
  {SNAPSHOT_SQL} AS updatedAt,
  vehicleBrand, vehicleType
FROM review_submissions
WHERE len({_ERRORS}) = 0
"""

STAMP_REVIEWS_SQL = _STAMPED_SELECT

INTAKE_REVIEW_SUBMISSIONS_SQL = f"""
SELECT * FROM ({_STAMPED_SELECT}) s
WHERE NOT EXISTS (SELECT 1 FROM survey_reviews t WHERE t._id = s._id)
"""


def _doc_number(key: str) -> str:
    path = f"'$.\"{key}\"'"
    kind = f"json_type(doc, {path})"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, {path}) AS BIGINT) "
        f"WHEN {kind} = 'DOUBLE' THEN TRY_CAST(round(TRY_CAST(json_extract(doc, {path}) AS DOUBLE)) AS BIGINT) "
        f"WHEN {kind} = 'VARCHAR' THEN {_text_number(f'json_extract_string(doc, {path})')} END"
    )


def _doc_text(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return f"CASE WHEN json_type(doc, {path}) = 'VARCHAR' THEN json_extract_string(doc, {path}) END"


def _doc_time(key: str) -> str:
    path = f"'$.\"{key}\"'"
    inner = f"'$.\"{key}\".\"$date\"'"
    long_path = f"'$.\"{key}\".\"$date\".\"$numberLong\"'"
    return (
        f"CASE WHEN json_type(doc, {path}) IS NULL THEN {SNAPSHOT_SQL} "
        f"WHEN json_type(doc, {path}) = 'OBJECT' AND json_type(doc, {inner}) = 'VARCHAR' "
        f"THEN CAST(TRY_CAST(json_extract_string(doc, {inner}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) "
        f"WHEN json_type(doc, {path}) = 'OBJECT' AND json_type(doc, {inner}) = 'OBJECT' "
        f"THEN epoch_ms(TRY_CAST(json_extract_string(doc, {long_path}) AS BIGINT)) END"
    )


_DOC_ID = (
    "CASE WHEN json_type(doc, '$._id') = 'OBJECT' AND json_type(doc, '$._id.\"$oid\"') = 'VARCHAR' "
    "THEN json_extract_string(doc, '$._id.\"$oid\"') "
    "WHEN json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') ELSE 'NULL' END"
)

_FLAT_COLUMNS = f"""
  {_DOC_ID} AS _id,
  {_doc_number('age')} AS age,
  {_doc_text('civilState')} AS civilState,
  {_doc_time('createdAt')} AS createdAt,
  {_doc_number('familyMembers')} AS familyMembers,
  {_doc_text('fuelType')} AS fuelType,
  {_doc_text('gender')} AS gender,
  {_doc_text('image')} AS image,
  {_doc_text('job')} AS job,
  {_doc_number('monthlyIncome')} AS monthlyIncome,
  {_doc_text('sector')} AS sector,
  {_doc_time('updatedAt')} AS updatedAt,
  {_doc_text('vehicleBrand')} AS vehicleBrand,
  {_doc_text('vehicleType')} AS vehicleType
"""

FLATTEN_REVIEW_DOCUMENTS_SQL = f"SELECT {_FLAT_COLUMNS} FROM review_documents"

SYNC_REVIEW_DOCUMENTS_SQL = f"""
SELECT * FROM ({FLATTEN_REVIEW_DOCUMENTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM survey_reviews t WHERE t._id = s._id)
"""

REVIEW_SYNC_GAPS_SQL = f"""
WITH s AS (SELECT _id, max(updatedAt) AS u FROM ({FLATTEN_REVIEW_DOCUMENTS_SQL}) WHERE _id <> 'NULL' GROUP BY _id),
     t AS (SELECT _id, max(updatedAt) AS u FROM survey_reviews WHERE _id <> 'NULL' GROUP BY _id)
SELECT coalesce(s._id, t._id) AS _id,
  CASE WHEN t._id IS NULL THEN 'missing_in_table'
       WHEN s._id IS NULL THEN 'missing_in_store'
       ELSE 'stale_in_table' END AS status,
  s.u AS store_updated_at, t.u AS table_updated_at
FROM s FULL OUTER JOIN t ON s._id = t._id
WHERE t._id IS NULL OR s._id IS NULL OR (s.u IS NOT NULL AND (t.u IS NULL OR s.u > t.u))
"""

UPSERT_REVIEW_DOCUMENTS_SQL = f"""
WITH src AS (SELECT export_file, line_number, {_FLAT_COLUMNS} FROM review_documents),
cand AS (
  SELECT _id, age, civilState, createdAt, familyMembers, fuelType, gender, image, job, monthlyIncome, sector,
         updatedAt, vehicleBrand, vehicleType, 1 AS from_source, export_file, line_number
  FROM src WHERE _id <> 'NULL'
  UNION ALL
  SELECT *, 0, NULL, NULL FROM survey_reviews WHERE _id <> 'NULL'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC NULLS LAST, from_source DESC,
                                export_file DESC, line_number DESC) AS r
  FROM cand)
SELECT _id, age, civilState, createdAt, familyMembers, fuelType, gender, image, job, monthlyIncome, sector,
       updatedAt, vehicleBrand, vehicleType
FROM ranked WHERE r = 1
UNION ALL
SELECT * FROM survey_reviews WHERE _id = 'NULL'
"""


def _profile_row(field: str) -> str:
    path = f"'$.\"{field}\"'"
    kind = f"json_type(doc, {path})"
    if field == "_id":
        right = "json_type(doc, '$._id') = 'OBJECT' AND json_type(doc, '$._id.\"$oid\"') = 'VARCHAR'"
    elif field in _NUMERIC:
        right = f"{kind} IN ('BIGINT', 'UBIGINT')"
    elif field in ("createdAt", "updatedAt"):
        right = f"{kind} = 'OBJECT' AND json_type(doc, '$.\"{field}\".\"$date\"') IS NOT NULL"
    else:
        right = f"{kind} = 'VARCHAR'"
    return f"""SELECT '{field}' AS field_name, count(*) AS documents,
  count(*) FILTER (WHERE {kind} IS NOT NULL) AS present,
  count(*) FILTER (WHERE {kind} IS NULL) AS absent,
  count(*) FILTER (WHERE {kind} = 'NULL') AS nulls,
  count(*) FILTER (WHERE {kind} IS NOT NULL AND {kind} <> 'NULL' AND NOT coalesce({right}, false)) AS mistyped
FROM review_documents"""


REVIEW_DOCUMENT_FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(f)
    for f in ["_id", "age", "civilState", "createdAt", "familyMembers", "fuelType", "gender", "image", "job",
              "monthlyIncome", "sector", "updatedAt", "vehicleBrand", "vehicleType"]
)

LIST_REVIEWS_SQL = """
SELECT *, row_number() OVER (ORDER BY createdAt DESC NULLS LAST, _id ASC NULLS LAST, updatedAt DESC NULLS LAST,
  age, civilState, familyMembers, fuelType, gender, image, job, monthlyIncome, sector, vehicleBrand, vehicleType)
  AS list_position
FROM survey_reviews
"""

FIND_REVIEWS_SQL = """
SELECT r.request_id, r.review_id, count(t._id) AS matches, count(t._id) > 0 AS found
FROM review_requests r LEFT JOIN survey_reviews t ON t._id = r.review_id
WHERE r.action = 'get'
GROUP BY r.request_id, r.review_id
"""

DELETE_REVIEWS_SQL = """
SELECT * FROM survey_reviews t
WHERE NOT EXISTS (SELECT 1 FROM review_requests r WHERE r.action = 'delete' AND r.review_id = t._id)
"""

REFRESH_REVIEW_TABLE_SQL = f"""
WITH synced AS ({SYNC_REVIEW_DOCUMENTS_SQL}),
refreshed AS (
  SELECT _id, age, civilState, createdAt, familyMembers, fuelType, gender, image, job, monthlyIncome, sector,
         updatedAt, vehicleBrand, vehicleType FROM survey_reviews
  UNION ALL SELECT * FROM synced
  UNION ALL SELECT * FROM ({INTAKE_REVIEW_SUBMISSIONS_SQL}) i WHERE i._id NOT IN (SELECT _id FROM synced))
SELECT * FROM refreshed WHERE _id NOT IN (SELECT review_id FROM review_requests WHERE action = 'delete')
"""

REVIEW_PROFILE_COUNTS_SQL = """
SELECT vehicleType, fuelType, count(*) AS reviews,
  count(DISTINCT CASE WHEN _id <> 'NULL' THEN _id END) AS distinct_ids,
  avg(monthlyIncome) AS avg_monthly_income
FROM survey_reviews GROUP BY vehicleType, fuelType
"""

REVIEW_REQUEST_OUTCOMES_SQL = f"""
WITH t AS (SELECT DISTINCT _id FROM survey_reviews),
s AS (SELECT DISTINCT _id FROM ({FLATTEN_REVIEW_DOCUMENTS_SQL})),
flags AS (
  SELECT r.request_id, r.action, r.review_id,
    coalesce(regexp_full_match(r.review_id, '[0-9a-f]{{24}}'), false) AS well_formed,
    t._id IS NOT NULL AS in_table,
    s._id IS NOT NULL AS in_store
  FROM review_requests r
  LEFT JOIN t ON t._id = r.review_id
  LEFT JOIN s ON s._id = r.review_id)
SELECT *,
  CASE WHEN NOT well_formed THEN 'malformed'
       WHEN in_table AND in_store THEN 'live'
       WHEN in_table THEN 'deleted_from_store'
       WHEN in_store THEN 'not_synced'
       ELSE 'unknown' END AS outcome
FROM flags
"""
