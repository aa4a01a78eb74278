"""Reading exported questionnaire documents (one JSON document per line).

Each ``doc`` is parsed once into Spark's VARIANT type. A variant keeps the
JSON types, so a field can be told apart as absent (SQL NULL), explicit
``null`` (a variant null), a string, an integer, a fraction or an object --
all inside the JVM, with no Python per row. Keys are matched exactly.

Document ids come as ``{"$oid": "<hex>"}`` and instants as
``{"$date": "<ISO text>"}`` or ``{"$date": {"$numberLong": <ms>}}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.variants import ignore_repeated_keys, is_string, kind, with_computed_once
from storelens.sources.text_files import read_text_lines

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_documents(docs: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Add ``v``, the document as a variant (NULL when the text is not JSON); of repeated keys the last one counts."""
    ignore_repeated_keys(docs)
    return with_computed_once(docs, {"v": F.try_parse_json(F.col(doc_column))})


def field(name: str, parent: str = "v") -> Column:
    """The variant at key ``name`` (exact match); SQL NULL when the key is absent."""
    return F.expr(f"variant_get({parent}, '$[\"{name}\"]')")


def is_object_id(value: Column) -> Column:
    """An object whose ``$oid`` is a string."""
    oid = F.variant_get(value, '$["$oid"]', "variant")
    return kind(value).startswith("OBJECT") & (kind(oid) == "STRING")


def document_id(value: Column) -> Column:
    """The ``$oid`` text, a plain string id as it is, or the text NULL otherwise."""
    return (
        F.when(is_object_id(value), F.try_variant_get(value, '$["$oid"]', "string"))
        .when(is_string(value), F.try_variant_get(value, "$", "string"))
        .otherwise(F.lit("NULL"))
    )


def is_date_object(value: Column) -> Column:
    """An object holding a ``$date`` key."""
    return kind(value).startswith("OBJECT") & F.variant_get(value, '$["$date"]', "variant").isNotNull()


def instant(value: Column) -> Column:
    """A ``$date`` instant as a UTC wall-clock timestamp without zone; NULL otherwise."""
    inner = F.variant_get(value, '$["$date"]', "variant")
    iso_micros = F.unix_micros(F.try_variant_get(inner, "$", "string").try_cast("timestamp"))
    long_ms = F.try_variant_get(F.variant_get(inner, '$["$numberLong"]', "variant"), "$", "string").try_cast("bigint")
    micros = F.when(is_string(inner), iso_micros).when(kind(inner).startswith("OBJECT"), long_ms * F.lit(1000))
    return F.when(is_date_object(value), F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ)))


def read_review_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exported documents from the JSON-lines files in ``folder``: (export_file, doc)."""
    return read_text_lines(spark, folder).select(F.col("file_name").alias("export_file"), F.col("line").alias("doc"))
