"""Reference SQL (DuckDB dialect) for the staged-file loading jobs.

DuckDB's strict JSON reader restates the line rules: ``json_valid`` rejects
trailing text, keys are matched by lower-casing ``json_keys``, and each value
is converted by its JSON type.
"""

_COLUMNS = [
    ("indexid", "bigint"), ("user_id", "text"), ("gender", "text"), ("location", "text"),
    ("product_id", "text"), ("product_name", "text"), ("stock_date", "date"), ("unit_price", "bigint"),
    ("quantity", "bigint"), ("total_price", "bigint"), ("device_type", "text"),
    ("purchasing_type", "text"), ("purchase_date", "date"),
]
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TRIM = "regexp_replace({x}, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g')"


def _path(col: str) -> str:
    return f"'$.\"' || list_filter(json_keys(line), lambda k: lower(k) = '{col}')[1] || '\"'"


def _value(col: str, kind: str) -> str:
    path = _path(col)
    jtype = f"json_type(line, {path})"
    text = f"json_extract_string(line, {path})"
    if kind == "bigint":
        trimmed = _TRIM.replace("{x}", text)
        return (
            f"CASE WHEN {jtype} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, {path}) AS BIGINT) "
            f"WHEN {jtype} = 'DOUBLE' THEN TRY_CAST(round(TRY_CAST(json_extract(line, {path}) AS DOUBLE)) AS BIGINT) "
            f"WHEN {jtype} = 'VARCHAR' AND regexp_matches({trimmed}, '{_NUMBER}') "
            f"THEN TRY_CAST(round(TRY_CAST({trimmed} AS DECIMAL(38,18)), 0) AS BIGINT) END"
        )
    if kind == "date":
        return (
            f"CASE WHEN {jtype} = 'VARCHAR' AND regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST({text} AS DATE) END"
        )
    return f"CASE WHEN {jtype} = 'VARCHAR' THEN {text} END"


def _given(col: str) -> str:
    jtype = f"json_type(line, {_path(col)})"
    return f"({jtype} IS NOT NULL AND {jtype} <> 'NULL')"


_FIRST_BAD = "CASE " + " ".join(
    f"WHEN {_given(c)} AND ({_value(c, k)}) IS NULL THEN '{c}'" for c, k in _COLUMNS
) + " END"

_OBJECT = "(json_valid(line) AND json_type(line) = 'OBJECT')"
_DUPES = "(len(list_distinct(list_transform(json_keys(line), lambda k: lower(k)))) < len(json_keys(line)))"

CHECKED_LINES_SQL = f"""
SELECT file_name, line_number, staged_at, line,
  CASE WHEN NOT {_OBJECT} THEN 'not_json_object'
       WHEN {_DUPES} THEN 'duplicate_key'
       WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_value' END AS reason,
  {", ".join(f"{_value(c, k)} AS {c}" for c, k in _COLUMNS)}
FROM sales_staged_lines
"""

STAGED_SALES_BAD_LINES_SQL = f"""
WITH checked AS (
  SELECT file_name, line_number, line,
    CASE WHEN NOT {_OBJECT} THEN 'not_json_object'
         WHEN {_DUPES} THEN 'duplicate_key'
         WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_value' END AS reason
  FROM sales_staged_lines)
SELECT file_name, line_number, reason,
  CASE WHEN reason = 'bad_value' THEN {_FIRST_BAD} END AS bad_column,
  line
FROM checked WHERE reason IS NOT NULL
"""

VALIDATE_STAGED_SALES_FILES_SQL = f"""
WITH checked AS ({CHECKED_LINES_SQL}),
per_file AS (
  SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
         min(CASE WHEN reason IS NOT NULL THEN line_number END) AS first_bad_line
  FROM checked GROUP BY file_name),
loaded AS (SELECT DISTINCT file_name FROM sales_load_history WHERE status = 'LOADED')
SELECT p.file_name, p.line_count, p.bad_lines, p.first_bad_line,
  l.file_name IS NOT NULL AS already_loaded,
  CASE WHEN l.file_name IS NOT NULL THEN 'LOADED' WHEN p.bad_lines > 0 THEN 'REJECTED' ELSE 'PENDING' END AS status
FROM per_file p LEFT JOIN loaded l ON p.file_name = l.file_name
"""

INGEST_STAGED_SALES_SQL = f"""
WITH checked AS ({CHECKED_LINES_SQL}),
pending AS (
  SELECT * FROM checked c
  WHERE NOT EXISTS (SELECT 1 FROM sales_load_history h WHERE h.status = 'LOADED' AND h.file_name = c.file_name)),
good_files AS (SELECT file_name FROM pending GROUP BY file_name HAVING count(reason) = 0)
SELECT {", ".join(c for c, _ in _COLUMNS)}, file_name, line_number
FROM pending WHERE file_name IN (SELECT file_name FROM good_files)
"""

EXPORT_SALES_NDJSON_SQL = "SELECT * FROM raw_sales"

STAGED_SALES_LATENESS_SQL = f"""
WITH checked AS ({CHECKED_LINES_SQL}),
good AS (SELECT purchase_date, CAST(staged_at AS DATE) - purchase_date AS delay
         FROM checked WHERE reason IS NULL AND purchase_date IS NOT NULL)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS lines,
  count(*) FILTER (WHERE delay > 7) AS late_lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM good GROUP BY 1
"""

REPEATED_STAGED_FILES_SQL = """
WITH files AS (
    SELECT file_name, count(*) AS line_count, min(staged_at) AS staged,
           list((line_number, line) ORDER BY line_number) AS content
    FROM sales_staged_lines GROUP BY file_name
), originals AS (
    SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY staged, file_name) AS original_file FROM files
)
SELECT file_name, original_file, line_count,
       file_name IN (SELECT file_name FROM sales_load_history WHERE status = 'LOADED') AS already_loaded
FROM originals WHERE file_name <> original_file
"""

UNDO_REPEATED_LOADS_SQL = """
SELECT * FROM sales_loaded_rows
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY file_name)
"""

LATE_SALES_ROWS_SQL = """
SELECT purchase_date, location, count(*) AS late_rows, CAST(sum(total_price) AS BIGINT) AS late_revenue,
       CAST(max(CAST(loaded_at AS DATE) - purchase_date) AS INTEGER) AS longest_delay_days
FROM sales_loaded_rows WHERE CAST(loaded_at AS DATE) > purchase_date
GROUP BY purchase_date, location
"""
