"""Global positions 1..n in a sort order, without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned and sorted within partitions (the
distributed sort Spark uses for ORDER BY), written once to the checkpoint
folder so every later pass sees the same partitions, and numbered as
``offset of the partition + index within it``. Only the per-partition row
counts -- one row per partition, a number the job itself fixes -- meet in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_positions(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1..n following ``order``; make ``order`` total for stable positions."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_id_in_run", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_id_in_run") - F.shiftleft(F.col("_part").cast("bigint"), _INDEX_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + within + 1).cast("bigint")).drop(
        "_part", "_id_in_run", "_offset"
    )
