"""Bounds on memory, and intermediate results kept as Parquet in the shared folder.

Reading a stored table back cuts the lineage, survives lost executors, and
computes the table once, where ``checkpoint`` runs its last stage twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import fresh_dir
from storelens.sources.tables import materialize


def bound_text_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send whole texts to Python workers in batches that end with the text that fills ``size`` bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(df: DataFrame, name: str) -> DataFrame:
    return materialize(df, fresh_dir(df.sparkSession, "llm"), name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a unique number per row, stored so that every later read sees the same numbers."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered")
