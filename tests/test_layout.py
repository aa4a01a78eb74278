"""Global positions and row spreading."""

from pyspark.sql import functions as F

from storelens.operators.layout import spread_rows
from storelens.operators.ordering import global_positions


def test_positions_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("v"), F.when(F.col("id") % 13 == 0, None).otherwise(F.col("id") % 5).alias("n")
    )
    order = [F.desc_nulls_last("n"), F.asc("k"), F.asc("v")]
    rows = global_positions(df, order, "pos", partitions=5).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    keys = [(r.n is None, -(r.n or 0), r.k, r.v) for r in rows]
    assert keys == sorted(keys)


def test_positions_of_an_empty_frame(spark):
    empty = spark.range(0).select(F.col("id").alias("v"))
    assert global_positions(empty, [F.asc("v")], "pos").count() == 0


def test_spread_only_single_partition_inputs(spark):
    single = spark.range(0, 100, numPartitions=1)
    spread = spread_rows(single)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    many = spark.range(0, 100, numPartitions=16)
    assert spread_rows(many) is many


def test_large_inputs_are_not_spread_on_a_large_cluster(spark):
    many = spark.range(0, 100, numPartitions=16)
    assert spread_rows(many, min_partitions=10_000) is many
