"""Row layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Inputs of this many splits or more stay as they are, whatever the cluster's size.
ENOUGH_SPLITS = 8


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over all cores when the source arrives in very few partitions.

    An unsplittable source (one Parquet row group, one gzip file) reads as a
    single partition, so everything before the first shuffle would run in
    one task. Round-robin spreading costs one shuffle of the columns the
    query reads (Catalyst prunes the others below it) and lets the
    CPU-heavy per-row work and the partial aggregation use every core. On
    a large table the source already has many splits and nothing changes;
    streams, and sessions that do not expose partition counts, pass
    through unchanged.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the layout as it is.
        return df
    return df if current >= min(target, ENOUGH_SPLITS) else df.repartition(target)
