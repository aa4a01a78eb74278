"""Connected components of a graph of any size, by alternating star operations.

Every round hangs each node's neighbours on the smallest node it knows, first
from above and then from below, until every component is a star around its
smallest node. A node's links are never gathered: each step is a minimum per
node and a join, and each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links of longs -> (node, component): the smallest node that links lead to, for each node with a link."""
    # A link leads from the larger node to the smaller one.
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    down = stored(down, "links")
    seen = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        down = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        down = stored(down.where("a != b").distinct(), "links")
        facts = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if facts == seen:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = facts
