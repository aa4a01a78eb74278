"""Parsing staged NDJSON sales lines into typed sales rows.

Loading rules, per line:

* The line must be exactly one JSON object (trailing text makes it bad).
* Keys match the 13 sales columns ignoring case; extra keys are ignored;
  absent keys and JSON null give NULL. Two keys equal ignoring case make the
  line bad.
* Bigint columns take JSON numbers or numeric text, fractions rounded half
  away from zero; date columns take YYYY-MM-DD text of a real date; text
  columns take strings unchanged. Any other value makes the line bad.

Each line is parsed once into a VARIANT inside the JVM; the result carries
the typed columns plus ``reason`` and ``bad_column`` (NULL for a good line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import variants
from storelens.functions.values import iso_text_to_date, text_to_long
from storelens.schemas import SALES_SCHEMA

NOT_JSON_OBJECT = "not_json_object"
DUPLICATE_KEY = "duplicate_key"
BAD_VALUE = "bad_value"


def _single_object(line: Column) -> Column:
    """True when the text is exactly one JSON object, with nothing after it.

    Spark's JSON readers stop after the first value, so the line is also
    read as the first element of ``[line,0]``, which must have exactly two
    elements: any text after the object breaks that array or adds to it.
    """
    keys = F.json_object_keys(line)
    wrapped = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    return keys.isNotNull() & F.coalesce(wrapped == 2, F.lit(False))


def _convert(kind: Column, text: Column, data_type: T.DataType) -> Column:
    """Typed value from a field's JSON type name and its text form; NULL when it does not convert."""
    if isinstance(data_type, T.LongType):
        return (
            F.when(kind.isin(*variants.INTEGER_TYPES), text.try_cast("bigint"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), text_to_long(text))
            .when(kind == "STRING", text_to_long(text))
        )
    if isinstance(data_type, T.DateType):
        return F.when(kind == "STRING", iso_text_to_date(text))
    return F.when(kind == "STRING", text)


def parse_sales_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """``lines`` plus the 13 typed sales columns, ``reason`` and ``bad_column``."""
    line = F.col(line_column)
    keys = F.json_object_keys(line)
    lowered = F.transform(keys, lambda k: F.lower(k))
    # Repeated keys are judged below, for the 13 columns only; inside ignored fields they do no harm.
    variants.ignore_repeated_keys(lines)
    parsed = variants.with_computed_once(
        lines,
        {
            "_object": _single_object(line),
            "_dupes": F.size(F.array_distinct(lowered)) < F.size(keys),
            "_v": F.try_parse_json(line),
        },
    )
    by_name = F.transform_keys(
        F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), lambda k, _: F.lower(k)
    )
    # Folding keys to lower case would raise on colliding keys; those lines are bad anyway.
    parsed = variants.with_computed_once(parsed, {"_fields": F.when(~F.col("_dupes"), by_name)})
    # Each field's JSON type name and text form, computed once; absent keys give NULL for both.
    forms = {}
    for f in SALES_SCHEMA.fields:
        raw = F.col("_fields")[f.name]
        forms[f"_k_{f.name}"] = variants.kind(raw)
        forms[f"_s_{f.name}"] = F.try_variant_get(raw, "$", "string")
    parsed = variants.with_computed_once(parsed, forms)
    converted = {}
    for f in SALES_SCHEMA.fields:
        kind, text = F.col(f"_k_{f.name}"), F.col(f"_s_{f.name}")
        value = _convert(kind, text, f.dataType)
        converted[f"_v_{f.name}"] = value
        converted[f"_bad_{f.name}"] = kind.isNotNull() & (kind != "VOID") & value.isNull()
    parsed = variants.with_computed_once(parsed, converted)
    first_bad = None
    for f in SALES_SCHEMA.fields:
        test, name = F.col(f"_bad_{f.name}"), F.lit(f.name)
        first_bad = F.when(test, name) if first_bad is None else first_bad.when(test, name)
    reason = (
        F.when(~F.col("_object"), F.lit(NOT_JSON_OBJECT))
        .when(F.col("_dupes"), F.lit(DUPLICATE_KEY))
        .when(F.col("_v").isNull(), F.lit(NOT_JSON_OBJECT))
        .when(first_bad.isNotNull(), F.lit(BAD_VALUE))
    )
    with_reason = parsed.withColumns({"reason": reason, "_first_bad": first_bad})
    bad_column = F.when(F.col("reason") == BAD_VALUE, F.col("_first_bad"))
    good = F.col("reason").isNull()
    return with_reason.select(
        *lines.columns,
        *[F.when(good, F.col(f"_v_{f.name}")).alias(f.name) for f in SALES_SCHEMA.fields],
        "reason",
        bad_column.alias("bad_column"),
    )


class BadSalesFile(ValueError):
    """Raised when a file of sales lines holds a line that cannot load."""


def read_sales_json(spark, path: str) -> DataFrame:
    """Lines of NDJSON sales files (gzip or plain) with their file name.

    Each row is one text line; ``file_name`` comes from the file metadata.
    """
    text = spark.read.text(path)
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def ingest_json(spark, path: str) -> DataFrame:
    """Load NDJSON sales files into the 13 typed sales columns, all or nothing.

    Keys match columns ignoring case, absent keys give NULL, extra keys are
    ignored. The lines are parsed once into a stored table under the
    shared work folder; if any line is bad the load raises
    :class:`BadSalesFile` naming the first bad file, reason and column, and
    returns nothing.
    """
    from storelens.session import fresh_dir
    from storelens.sources.tables import materialize

    parsed = materialize(parse_sales_lines(read_sales_json(spark, path)), fresh_dir(spark, "ingest-json"), "parsed_lines")
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "reason", "bad_column", "line").limit(1).collect()
    if bad:
        first = bad[0]
        raise BadSalesFile(f"{first.file_name}: {first.reason} {first.bad_column or ''}: {first.line}")
    return parsed.select(*[f.name for f in SALES_SCHEMA.fields])


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzipped NDJSON: one object per row, nulls kept, ISO dates."""
    df.write.mode("overwrite").json(path, compression="gzip", ignoreNullFields=False, dateFormat="yyyy-MM-dd")
