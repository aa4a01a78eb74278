"""Token counts of whole texts without tokenising any text whole.

A SentencePiece BPE model merges neighbouring symbols into vocabulary pieces.
No piece of a fitting model continues past a word into the next space or holds
a line break, so texts can be cut there and their counts add up. Each distinct
pre-token of the corpus is tokenised once; documents then look up and sum the
counts of their own pre-tokens, and token ids are never stored.

Look-ups come in two ways. Pre-tokens that make up at least one in
``COMMON_SHARE`` of all occurrences number at most ``COMMON_SHARE``, whatever
the corpus, so this table is broadcast. The rare rest joins through a shuffle.

Counts are summed per id and hash of the text, and equal rows share their sum,
so every row gets its own count whether or not its id is unique.

Defined results: null and empty texts have 0 tokens; rows that share an id or
have none each get a result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored

COMMON_SHARE = 2_000_000
_COPIES_PER_STEP = 10_000
SPACE = "▁"  # the model's visible space

#: A word with the spaces before it, spaces at the end of a line, or line breaks.
_PRE_TOKEN = rf"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n+"


def pre_tokens(text: Column) -> Column:
    """The parts that the model tokenises independently; the model puts a space before a text."""
    whole = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise(F.lit(""))
    return F.regexp_extract_all(whole, F.lit(_PRE_TOKEN), F.lit(0))


def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model, after checking that its pieces never cross a cut."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if SPACE in piece.lstrip(SPACE) or "\n" in piece:
            raise ValueError(f"{path}: piece {piece!r} crosses a word or line end, so counts would not add up")
    return model


def count_pieces(distinct: DataFrame, model_path: str) -> DataFrame:
    """(piece, uses) -> (piece, uses, tokens), each piece tokenised once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        # The line break keeps the model from adding a space; it never merges with what follows.
        extra = len(model.encode("\n"))
        for batch in batches:
            ids = model.encode(["\n" + p for p in batch.column("piece").to_pylist()], num_threads=1)
            tokens = pa.array([len(i) - extra for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["piece", "uses", "tokens"])

    return distinct.select("piece", "uses").mapInArrow(count, "piece string, uses long, tokens long")


def token_counts(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every document."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    pieces = rows.select("doc_id", "version", F.explode(pre_tokens(F.col("text"))).alias("piece"))

    distinct = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    counted = stored(count_pieces(distinct, model_path), "pieces")
    total = counted.agg(F.sum("uses")).first()[0] or 0
    is_common = F.col("uses") * COMMON_SHARE >= total
    common = F.broadcast(counted.where(is_common).select("piece", "tokens"))
    rare = counted.where(~is_common).select("piece", "tokens")

    # The rows of one document lie together, so its sum forms before any exchange.
    from_common = pieces.join(common, "piece").groupBy("doc_id", "version").agg(F.sum("tokens").alias("tokens"))
    from_rare = (
        pieces.join(common, "piece", "left_anti")
        .join(rare, "piece")
        .groupBy("doc_id", "version")
        .agg(F.sum("tokens").alias("tokens"))
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = rows.select("doc_id", "version", n_bytes.alias("n_bytes"), F.lit(1).cast("long").alias("copies"), F.lit(0).cast("long").alias("tokens"))
    parts = sizes.unionByName(from_common, allowMissingColumns=True).unionByName(from_rare, allowMissingColumns=True)
    counts = parts.groupBy("doc_id", "version").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum("copies").alias("copies"), F.sum("tokens").alias("tokens")
    )
    # Two steps, so that no array grows with the number of equal rows.
    steps = counts.withColumn("step", F.explode(F.expr(f"sequence(0, (copies - 1) div {_COPIES_PER_STEP})")))
    copy = F.explode(F.expr(f"sequence(1, least({_COPIES_PER_STEP}, copies - step * {_COPIES_PER_STEP}))"))
    return steps.select("doc_id", "n_bytes", F.expr("tokens div copies").alias("n_tokens"), copy.alias("copy")).drop("copy")
