"""Mix sources to target weights, in blocks of a fixed number of words.

The words of each source are laid end to end and cut into blocks of
``BLOCK_WORDS``. The mix is a list of slots, each filled by one block. A
source gets as many slots as its target needs, and every slot falls into an
output shard at random, so each shard's source counts are a multinomial draw
whose totals meet the targets. Slot numbers become block numbers through a
pseudorandom permutation per source and pass over the source: within a pass no
block comes twice, and nothing but the slot number is needed to find a block.
Slots and blocks then meet in a join on (source, block).

Everything runs as DataFrame expressions, and all draws are hashes of slot
numbers and a seed, so reruns and recomputed partitions agree.

Defined results: texts without words take no part; a null source is a source
of its own; texts are told apart by their row number, so those that share an id
or have none are texts of their own. The last slot of a source is trimmed, so
each source gives its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 512
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"

_PERMUTATION_ROUNDS = 32
_BUCKET_ROWS = 100_000
_LEAST_BUCKETS = 256
_SLOTS_PER_ROW = 10_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words per source: all words by weight, but at most ``most`` times a source's own; the excess is shared again."""
    targets = {s: 0.0 for s in sizes}
    left, open_sources = float(sum(sizes.values())), {s for s in sizes if sizes[s] > 0}
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def permuted(index: Column, n: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1 ("swap or not"): each round pairs the indexes up and swaps some pairs."""

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(i, *seed), n) - x, n)
        chosen = F.xxhash64(i, F.greatest(x, partner), *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(chosen, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index.cast("long"), swap)


def pack_blocks(texts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, doc_id, row, size) -> one row per text and block it lies in.

    ``at`` is the part's place in the block, ``first_word`` its place in the
    text, ``n_words`` its length. Word offsets are summed within buckets of a
    source's texts, then over the buckets, so a dominant source spreads out.
    """
    buckets = F.lit(max(_LEAST_BUCKETS, texts.count() // _BUCKET_ROWS))
    # Ids decide the order, so reruns agree however the rows are numbered; row numbers only spread texts without an id.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("doc_id"))
    placed = texts.where(F.col("size") > 0).withColumn("bucket", F.pmod(spread, buckets))
    upto = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.withColumn("start", F.sum("size").over(upto) - F.col("size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), (F.sum("words").over(before) - F.col("words")).alias("offset"))
    )
    start = F.col("start") + F.col("offset")
    joined = inside.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    laid = joined.select("source", "doc_id", "row", "size", start.alias("start")).withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return laid.select(
        "source",
        "block",
        "doc_id",
        "row",
        (first - F.col("block") * block_words).alias("at"),
        (first - F.col("start")).alias("first_word"),
        (end - first).alias("n_words"),
    )


def plan_slots(sources: DataFrame, shards: int, seed: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, source_size, target) -> the slots: (source, pass, block, shard, take), ``take`` in words."""
    # A source's short last block always comes last in a pass, so slot k starts at word k * block_words.
    blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    wanted = sources.select("source", "source_size", F.round("target").cast("long").alias("want"), blocks.alias("blocks"))
    passes = wanted.withColumn("pass", F.explode(F.expr("sequence(0, want div source_size)"))).withColumn(
        "words", F.least(F.col("source_size"), F.expr("want - pass * source_size"))
    )
    runs = passes.where("words > 0").withColumn(
        "run", F.explode(F.expr(f"sequence(0, (words - 1) div {block_words * _SLOTS_PER_ROW})"))
    )
    ends = F.expr(f"least((run + 1) * {_SLOTS_PER_ROW}, (words + {block_words - 1}) div {block_words}) - 1")
    # The plan is a few short rows; they are dealt out before they unfold into slots.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(tasks, "source", "pass", "run").withColumn("slot", F.explode(F.sequence(F.col("run") * _SLOTS_PER_ROW, ends)))
    n = F.col("blocks") - 1
    key = (F.col("source"), F.col("pass"), F.lit(seed))
    block = F.when(F.col("slot") < n, permuted(F.col("slot"), F.greatest(n, F.lit(1)), *key)).otherwise(F.col("slot"))
    return slots.select(
        "source",
        "pass",
        block.alias("block"),
        F.pmod(F.xxhash64(F.col("slot"), *key, F.lit("shard")), F.lit(shards)).cast("int").alias("shard"),
        F.least(F.lit(block_words), F.expr(f"words - slot * {block_words}")).alias("take"),
    )


def mix_sources(texts: DataFrame, targets: DataFrame, shards: int = 64, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: one row per slot and text part in it.

    ``texts`` is (source, doc_id, row, size) with a unique ``row`` each,
    ``targets`` (source, source_size, target). Returns shard, source, pass,
    block, doc_id, row, at, first_word, n_words: words ``first_word`` to ``first_word + n_words`` of the text
    stand at place ``at`` of the block.
    """
    slots = plan_slots(targets, shards, seed, block_words).select(
        F.col("source").alias("s"), "pass", F.col("block").alias("b"), "shard", "take"
    )
    pieces = pack_blocks(texts, block_words)
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))
    taken = F.least(F.col("n_words"), F.col("take") - F.col("at"))
    # Slots unfold from a few rows, so their size looks small; they grow with the texts and must not be broadcast.
    return (
        pieces.join(slots.hint("merge"), same)
        .where(taken > 0)
        .select("shard", "source", "pass", "block", "doc_id", "row", "at", "first_word", taken.cast("long").alias("n_words"))
    )


def taken_texts(docs: DataFrame, mix: DataFrame, row: str, text: str = "text") -> DataFrame:
    """The texts of the mix: each document once per pass, with the words that pass takes.

    ``row`` names the column of row numbers. A document taken whole keeps its text as it is. Other columns stay.
    """
    parts = mix.groupBy("row", "pass").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_parts"), F.sum("n_words").alias("_taken")
    )
    # Inside a struct, no column of the documents can clash with those of the mix.
    rows = docs.select(F.col(row).alias("row"), F.struct("*").alias("doc")).join(parts, "row")
    own = F.col("doc")[text]
    words = F.regexp_extract_all(own, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("_parts", lambda p: F.array_join(F.slice(words, p["first_word"].cast("int") + 1, p["n_words"].cast("int")), ""))
    taken = F.when(F.col("_taken") == count_words(own), own).otherwise(F.array_join(cut, ""))
    return rows.select(*[(taken if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
