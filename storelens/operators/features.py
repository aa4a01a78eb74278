"""Sales-rate features per location and product, global numbering and the seeded split.

Global row numbers are computed without moving all rows into one task: rows
are numbered inside buckets (a bucket is a value of the leading sort key, or
a hash prefix), and each bucket's offset is the running total of the bucket
sizes before it. Only the bucket sizes -- one row per bucket -- meet in a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.values import as_of_date
from storelens.operators.ordering import global_positions

FEATURE_COLUMNS = [
    "transaction_count",
    "total_quantity_sold",
    "avg_quantity_per_transaction",
    "sales_period_days",
    "days_since_last_sale",
]
LABEL_COLUMN = "daily_sales_rate"
FEATURE_KEYS = ["location", "product_id", "product_name"]
# Hash-prefix length of the seeded permutation's buckets: three hex digits give
# 4096 buckets, so a bucket stays small even for billions of rows.
PERMUTATION_BUCKET_CHARS = 3


def sales_features(raw: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per stored (location, product_id, product_name): the model's five features and label.

    The label, units per day of the selling period, is computed from two of
    the features, so model accuracy says nothing about future sales; it is
    kept because the ranking job is defined on it.
    """
    per_key = raw.groupBy(*FEATURE_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.avg("quantity").alias("avg_quantity_per_transaction"),
        F.min("purchase_date").alias("first_sale"),
        F.max("purchase_date").alias("last_sale"),
    )
    period = F.datediff(F.col("last_sale"), F.col("first_sale"))
    return per_key.select(
        *FEATURE_KEYS,
        "transaction_count",
        "total_quantity_sold",
        "avg_quantity_per_transaction",
        period.alias("sales_period_days"),
        F.datediff(as_of_date(as_of), F.col("last_sale")).alias("days_since_last_sale"),
        F.try_divide(F.col("total_quantity_sold").cast("double"), period).alias(LABEL_COLUMN),
    )


def number_rows(df: DataFrame, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1..n in the order (bucket ascending NULL last, then ``order``).

    Rows are numbered within each bucket by a window partitioned on the
    bucket; bucket offsets come from the per-bucket counts.
    """
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy(F.asc_nulls_last("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    joined = tagged.join(offsets, tagged["_bucket"].eqNullSafe(offsets["_bucket"])).drop(offsets["_bucket"])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return joined.withColumn(name, (F.col("_offset") + within).cast("bigint")).drop("_bucket", "_offset")


def number_feature_rows(features: DataFrame) -> DataFrame:
    """Add ``row_num`` 1..n ordered by product_id, location, product_name (NULLs last)."""
    order = [F.asc_nulls_last(c) for c in ("product_id", "location", "product_name")]
    return global_positions(features, order, "row_num")


def seeded_permutation(nums: DataFrame, seed: int = 42) -> DataFrame:
    """``(num, random_order)``: a repeatable shuffle of the ``num`` values 1..n.

    ``random_order`` is the rank of md5(seed, num), so the pairs depend only
    on the seed and n, never on partitioning or run.
    """
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("num").cast("string")))
    keyed = nums.select(F.col("num").cast("bigint").alias("num")).withColumn("_key", key)
    bucket = F.substring(F.col("_key"), 1, PERMUTATION_BUCKET_CHARS)
    ranked = number_rows(keyed, bucket, [F.col("_key"), F.col("num")], "random_order")
    return ranked.select("num", "random_order")


def permutation_of_range(spark, n: int, seed: int = 42) -> DataFrame:
    """The seeded permutation of 1..n."""
    return seeded_permutation(spark.range(1, n + 1).withColumnRenamed("id", "num"), seed)


def train_test_split(numbered: DataFrame, permutation: DataFrame, train_pct: int = 70) -> DataFrame:
    """Every numbered feature row with ``split``: exactly floor(n * pct / 100) rows are train."""
    n = numbered.count()
    n_train = n * train_pct // 100
    paired = numbered.join(permutation, numbered["row_num"] == permutation["num"], "inner")
    split = F.when(F.col("random_order") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    return paired.select(*numbered.columns, split.alias("split"))
