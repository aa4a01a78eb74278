"""Corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    resampling,
    sharding,
    similarity_join,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from storelens.llm.storage import stored
from storelens.sources.tables import read_table


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on;
    no source is taken more than three times.
    """
    sizes = word_counts(read_table(spark, data_dir, "documents"), F.monotonically_increasing_id())
    targets = source_targets(spark, sizes)
    taken = mixing.mix_sources(sizes, targets).groupBy("row").agg(F.sum("n_words").alias("taken"))
    facts = targets.withColumnRenamed("source", "s")
    return (
        sizes.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("s")))
        .join(taken, "row", "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs, directly or through others."""
    return similarity_join.similarity_groups(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines, of 50 words or more, that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def word_counts(docs: DataFrame, row: Column) -> DataFrame:
    """(row, doc_id, source, size), stored, as the mix reads it several times; ``row`` numbers the rows."""
    return stored(docs.select(row.alias("row"), "doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "sizes")


def source_targets(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) with the weights 1, 2, 3 in turn; one row per source."""
    found = {r.source: r.words for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    order = sorted(found, key=lambda s: (s is None, s or ""))
    targets = mixing.share_targets(found, {s: 1 + i % 3 for i, s in enumerate(order)})
    return spark.createDataFrame([(s, found[s], targets[s]) for s in order], "source string, source_size long, target double")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it; shards have nearly equal bytes and keep copies of a text together."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.sort_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    return sharding.shard_rows(rows, shards, "size", "key").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return vector_search.exact_top_k(rows, F.col("vec_id") % 50 == 0, k=5)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside passages of benchmark items, and a digest of the items found."""
    found = decontamination.contaminated_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    hit = decontamination.words_hit(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _held_out(doc_id: str) -> Column:
    """One document in four, by a checksum of its id, teaches no classifier."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out("doc_id")
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.detect_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out("doc_id"))
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the quarter of them drawn by it."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 32 leading components, each scaled to variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
