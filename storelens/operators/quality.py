"""Load-quality checks on the raw sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import cleaning as rules
from storelens.schemas import SALES_COLUMNS, SALES_SCHEMA
from storelens.session import fresh_dir
from storelens.sources.tables import materialize

_MAX_BROADCAST_HASHES = 1_000_000


def raw_sales_quality_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank text values and exact distinct non-NULL values.

    The table is unpivoted to (column, value) pairs, counted per pair with
    partial aggregation (so a dominant value collapses map-side), and the
    per-pair counts are folded into one row per column. One scan, and the
    shuffle carries one row per distinct value, not per table row.
    """
    text_columns = {f.name for f in SALES_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in SALES_COLUMNS])
    pairs = as_text.unpivot([], SALES_COLUMNS, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(*sorted(text_columns))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("nulls"),
        F.coalesce(F.sum(F.when(F.trim(F.col("value")) == "", F.col("n"))), F.lit(0).cast("bigint")).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in SALES_COLUMNS]), F.col("column_name"))
    return profile.select(
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(is_text, F.col("blanks")).cast("bigint").alias("blanks"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    ).orderBy(order)


def repeated_sales_rows(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once (all 13 columns equal, NULL equal to NULL), with copies.

    Most rows occur once. Counting 64-bit hashes first finds those that may
    not, and only they are shuffled and compared whole.
    """
    hashed = raw.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias("_hash"))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2).select("_hash")
    shared = materialize(shared, fresh_dir(raw.sparkSession, "repeats"), "shared_hashes")
    # Both joins build their table from the hashes, so the rows are never sorted.
    few = shared.count() <= _MAX_BROADCAST_HASHES
    rows = hashed.join(shared.hint("broadcast" if few else "shuffle_hash"), "_hash", "left_semi")
    copies = rows.groupBy("_hash", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter(F.col("copies") >= 2).drop("_hash")


def product_name_conflicts(clean: DataFrame) -> DataFrame:
    """Product ids sold under more than one name (NULL counting as a name).

    Dimension joins pair each sale with every name of its id, so these ids
    count their sales once per name; the report shows the rows and revenue
    under each name. Sales are aggregated per (id, name) first; the window
    then counts names over that small table.
    """
    pairs = clean.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_price").alias("revenue")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return (
        pairs.withColumn("names", names)
        .filter(F.col("names") > 1)
        .select("product_id", "product_name", F.col("names").cast("bigint").alias("names"), "rows", "revenue")
    )


def location_spellings(raw: DataFrame) -> DataFrame:
    """Every stored location spelling, the cleaned location it becomes, and its rows.

    ``spellings`` counts how many stored spellings share that cleaned
    location, so a clean location fed by many variants stands out.
    """
    per_spelling = raw.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = rules.normalize_location(F.col("location"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("clean_location"))
    return (
        per_spelling.withColumn("clean_location", cleaned)
        .withColumn("spellings", spellings.cast("bigint"))
        .select("location", "clean_location", "rows", "spellings")
    )
