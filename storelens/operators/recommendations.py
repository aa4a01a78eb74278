"""Products bought by the same customers.

Customers are numbered, and each product keeps one bit per customer, 64 to a
long. Two products' common customers are then counted 64 at a time, by joining
their words and counting the bits that both have set. However much one account
buys, it is one bit in one word, so no key grows with a customer's purchases.
Customers with many products come first, which packs the busiest into few words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ordering import global_positions

WORD_BITS = 64


def customer_bits(bought: DataFrame) -> DataFrame:
    """(user_id, product_id) pairs -> (product_id, word, bits)."""
    products = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    numbers = global_positions(products, [F.desc("products"), F.col("user_id")], "number").select("user_id", "number")
    bit = F.expr(f"shiftleft(1L, cast(number % {WORD_BITS} as int))")
    words = bought.join(numbers, "user_id").groupBy("product_id", F.expr(f"number div {WORD_BITS}").alias("word"))
    return words.agg(F.bit_or(bit).alias("bits"))


def also_bought(bits: DataFrame, customers: int) -> DataFrame:
    """Per ordered pair of products with a common customer: their number, its share of the first's customers, and the lift.

    ``bits`` is a stored table of ``customer_bits``; ``customers`` counts all customers.
    """
    own = bits.groupBy("product_id").agg(F.sum(F.bit_count("bits")).alias("buyers"))
    a = bits.select("word", F.col("product_id").alias("a"), F.col("bits").alias("bits_a"))
    b = bits.select("word", F.col("product_id").alias("b"), F.col("bits").alias("bits_b"))
    common = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    both = a.join(b, "word").where("a < b").groupBy("a", "b").agg(F.sum(common).alias("customers_both")).where("customers_both > 0")
    sides = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")])
    pairs = both.select(F.inline(sides), "customers_both")
    other = own.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    share = F.col("customers_both") / F.col("buyers")
    # Multiplied before dividing, so that both orders of a pair round alike.
    lift = F.col("customers_both") * F.lit(float(customers)) / (F.col("buyers") * F.col("other_buyers"))
    return pairs.join(own, "product_id").join(other, "other_product_id").select(
        "product_id", "other_product_id", "customers_both", share.alias("also_bought_share"), lift.alias("lift")
    )
