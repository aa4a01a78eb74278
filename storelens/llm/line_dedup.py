"""Delete runs of lines that repeat an earlier run, in the same or another text.

The lines of all texts form sequences of line ids. Prefix doubling ranks every
position by its next 1, 2, 4, ... lines, as for a suffix array: the rank of a
doubled block comes from sorting the pairs of ranks of its halves. Positions
that share a rank form an interval of suffixes with a common prefix of that
length. Only intervals of two or more positions go on, so the work soon
shrinks to what truly repeats.

Two blocks that overlap name a run of any length. From every line, the
shortest run of ``min_words`` words that starts or ends there is looked up in
this way; where an earlier position has the same run, it is a later copy.
Together such runs cover every repeated run of ``min_words`` or more exactly,
and their lines are deleted.

Only DataFrame expressions are used. Common lines are counted before they are
exchanged, and no step gathers the copies of a line or block.

Defined results: lines without words are no part of the sequences and stay;
null texts stay null; texts come in the order of their ids, those without an id
last; rows that share an id or have none are texts of their own; other columns
stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import free_name, numbered, stored
from storelens.operators.ordering import global_positions
from storelens.session import shared_dir

MIN_WORDS = 50


def text_lines(docs: DataFrame, row: str, doc_id: str, text: str) -> DataFrame:
    """(row, doc_id, line, at, words, hash): ``line`` counts all lines from 0, ``at`` those with words."""
    own = F.col(row).alias("row"), F.col(doc_id).alias("doc_id")
    lines = docs.select(*own, F.posexplode(_texts_with_words(text)).alias("at", "part"))
    return lines.select("row", "doc_id", "part.line", "at", "part.words", "part.hash")


def _texts_with_words(text: str) -> Column:
    parts = F.transform(
        F.split(F.col(text), "\n"),
        lambda s, i: F.struct(
            i.alias("line"),
            F.regexp_count(s, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
            F.xxhash64(F.trim(s), F.length(F.trim(s))).alias("hash"),
        ),
    )
    return F.filter(parts, lambda p: p["words"] > 0)


def ranked_blocks(lines: DataFrame, levels: int) -> DataFrame:
    """(level, row, at, rank): rank of the 2**level lines from each position, where at least two positions share it."""
    shared_dir(lines.sparkSession)
    blocks = lines.select("row", "at", F.col("hash").alias("rank"), F.lit(0).cast("long").alias("next"))
    found = []
    for level in range(levels):
        groups = blocks.groupBy("rank", "next").count().where("count > 1").drop("count")
        ranked = global_positions(groups, [F.col("rank"), F.col("next")], "new_rank")
        blocks = stored(blocks.join(ranked, ["rank", "next"]).select("row", "at", F.col("new_rank").alias("rank")), "blocks")
        found.append(blocks.withColumn("level", F.lit(level)))
        after = blocks.select("row", (F.col("at") - 2**level).alias("at"), F.col("rank").alias("next"))
        blocks = blocks.join(after, ["row", "at"])
    return reduce(DataFrame.unionByName, found)


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(row, doc_id, at, n): the fewest lines of ``min_words`` words from each line on, and up to each line."""
    in_text = Window.partitionBy("row")
    upto = lines.withColumn("end", F.sum("words").over(in_text.orderBy("at"))).withColumn("start", F.col("end") - F.col("words"))
    ahead = in_text.orderBy("start").rangeBetween(0, min_words - 1)
    back = in_text.orderBy("end").rangeBetween(1 - min_words, 0)
    onward = F.struct(F.col("at").alias("at"), F.count("at").over(ahead).alias("n"), F.sum("words").over(ahead).alias("words"))
    backward = F.struct(F.min("at").over(back).alias("at"), F.count("at").over(back).alias("n"), F.sum("words").over(back).alias("words"))
    runs = upto.select("row", "doc_id", onward.alias("onward"), backward.alias("backward"))
    runs = runs.select("row", "doc_id", F.explode(F.array("onward", "backward")).alias("run"))
    return runs.where(F.col("run.words") >= min_words).select("row", "doc_id", "run.at", "run.n").distinct()


def repeated_lines(docs: DataFrame, row: str, doc_id: str, text: str, min_words: int) -> DataFrame:
    """(row, lines, words): the line numbers to delete from each text that has any, and their words."""
    lines = stored(text_lines(docs, row, doc_id, text), "lines")
    level = F.length(F.bin("n")) - 1
    runs = stored(shortest_runs(lines, min_words).withColumn("level", level), "runs")
    blocks = ranked_blocks(lines, (runs.agg(F.max("level")).first()[0] or 0) + 1)
    tail = blocks.select("level", "row", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row", "at")
    named = (
        runs.join(blocks, ["level", "row", "at"])
        .withColumn("tail_at", (F.col("at") + F.col("n") - F.pow(F.lit(2), "level")).cast("int"))
        .join(tail, ["level", "row", "tail_at"])
        .select("row", "doc_id", "at", "n", "rank", "tail")
    )
    named = stored(named, "named")
    first = named.groupBy("n", "rank", "tail").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    # Stored, so that adaptive execution can split a run with very many copies.
    first = stored(first.where("times > 1").drop("times"), "first")
    copies = named.join(first, ["n", "rank", "tail"]).where(F.col("first") < place)
    ends = copies.groupBy("row", "at").agg(F.max(F.col("at") + F.col("n")).alias("end"))
    reach = F.max("end").over(Window.partitionBy("row").orderBy("at"))
    return (
        lines.join(ends, ["row", "at"], "left")
        .withColumn("reach", reach)
        .where(F.col("reach") > F.col("at"))
        .groupBy("row")
        .agg(F.collect_list("line").alias("lines"), F.sum("words").alias("words"))
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs, plus ``n_deleted_lines`` and ``n_deleted_words``."""
    row = free_name(docs, "_row")
    docs = numbered(docs, row)
    found = repeated_lines(docs, row, doc_id, text, min_words).select(
        F.col("row").alias(row), F.col("lines").alias("_lines"), F.col("words").alias("_words")
    )
    lines = F.transform(F.split(F.col(text), "\n"), lambda s, i: F.when(~F.array_contains("_lines", i), s))
    kept = F.array_join(F.filter(lines, lambda s: s.isNotNull()), "\n")
    return (
        docs.join(found, row, "left")
        .withColumns(
            {
                text: F.when(F.col("_lines").isNull(), F.col(text)).otherwise(kept),
                "n_deleted_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
                "n_deleted_words": F.coalesce("_words", F.lit(0)).cast("long"),
            }
        )
        .drop(row, "_lines", "_words")
    )
