"""Helpers over Spark VARIANT values parsed from JSON text.

A variant keeps JSON types, so these tests run inside the JVM: an absent key
is SQL NULL, an explicit ``null`` is a variant null, and ``schema_of_variant``
names the type (BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<...>,
ARRAY<...>, VOID for null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.values import text_to_long

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def kind(value: Column) -> Column:
    """The JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>, VOID for null, ..."""
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    return value.isNotNull()


def is_json_null(value: Column) -> Column:
    return value.isNotNull() & F.is_variant_null(value)


def is_integer(value: Column) -> Column:
    """A JSON integer: an integral type, or a decimal without fraction digits."""
    k = kind(value)
    return k.isin(*INTEGER_TYPES) | k.rlike(r"^DECIMAL\([0-9]+,0\)$")


def is_string(value: Column) -> Column:
    return kind(value) == "STRING"


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def as_text(value: Column) -> Column:
    """The string value; NULL for any other JSON type."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_whole_number(value: Column) -> Column:
    """Integers as they are; fractions and numeric text rounded half away from zero; else NULL."""
    return (
        F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))
        .when(is_number(value) | is_string(value), text_to_long(F.try_variant_get(value, "$", "string")))
    )


def ignore_repeated_keys(df: DataFrame) -> None:
    """Let JSON objects repeat a key, the last one counting; otherwise such a text does not parse at all.

    Spark reads this from the session when a plan runs, so every parser of JSON text calls it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each expression runs once per row.

    Catalyst substitutes a column's defining expression into every later
    reference (and into filters pushed below it). For cheap expressions that
    is free, but a JSON parse referenced by 13 conversions would run 13
    times. A generator's output cannot be substituted, so the expressions
    are produced through ``inline`` of a one-element array.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
