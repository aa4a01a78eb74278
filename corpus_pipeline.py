"""Prepare a text corpus: identify languages, remove near duplicates and benchmark passages, mix sources, shard.

Each stage takes (spark, docs, data_dir) and returns documents for the next
one; ``run`` stores the result of every stage in the shared folder, so a lost
executor costs no more than its stage. Rows that share an id or have none are
documents of their own: stages that compare rows number them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, language_id, mixing, sharding, similarity_join
from storelens.llm.jobs import source_targets, word_counts
from storelens.llm.storage import free_name, numbered, stored
from storelens.session import fresh_dir
from storelens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.4
SHARDS = 8


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach; null texts, texts without letters and undecided ones go."""
    model = language_id.fit_language_model(docs)
    found = language_id.detect_language(F.col("text"), model)
    return docs.where((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones; those without an id come last."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    groups = similarity_join.similarity_groups(rows, row).select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", row)
    members = stored(rows.select(row, "doc_id").join(groups, row).select(row, "group", order.alias("place")), "members")
    # Stored, so that adaptive execution can split the join where a group is large.
    first = stored(members.groupBy("group").agg(F.min("place").alias("first")), "first")
    copies = stored(members.join(first, "group").where("place != first").select(row), "copies")
    return rows.join(similarity_join.broadcast_if_small(copies), row, "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    n, parts = decontamination.benchmark_parts(benchmark, "item_id", "text", decontamination.MAX_ITEM_CHARS)
    for items in parts:
        docs = docs.where(F.size(decontamination.find_items(F.col("text"), items)["spans"]) == 0)
        if n > 1:  # the rows left are stored, so that no task holds the automata of two parts
            docs = stored(docs, "clean")
    return docs


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight: documents come as often, and as far, as the mix takes them."""
    row = free_name(docs, "_row")
    rows = numbered(docs, row)
    sizes = word_counts(rows, F.col(row))
    mix = mixing.mix_sources(sizes, source_targets(spark, sizes))
    taken = mixing.taken_texts(rows, mix, row)
    return taken.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: shards of nearly equal bytes, slots gapless in each."""
    rows = docs.withColumns(
        {
            "_size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
            "_key": sharding.sort_key(F.col("text"), F.col("doc_id")),
        }
    )
    return sharding.shard_rows(rows, SHARDS, "_size", "_key").drop("_size", "_key")


STAGES = [
    ("language identification", identified_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
