"""Rebuild conversations from messages that quote what they answer.

Lines that start with ``>`` marks are quotes, one level per mark. All text of
one level is normalised (lower case, single spaces) and hashed. A reply holds
the message it answers one level deeper, with that message's own quotes deeper
still, so both have the same run of hashes; replies may leave out the deepest
quotes. The original that agrees with most levels is the parent, which tells
messages apart that say the same in different conversations.

A reply that quotes parts of a message, or of several, is led by passages: runs
of lines of one level, ended by a blank line. A passage together with the
deeper quote right before it counts more than a passage alone.

Among equal originals the latest one before the reply counts. It is looked up
within ranges of ids, then across them, so a phrase that thousands of messages
share does not gather in one place. Parents give each message its conversation
and depth, and its text keeps only what it adds. Paths to the root are found by
doubling: every round, each message learns the ancestor of its ancestor. Only
DataFrame expressions are used.

Defined results: a message that quotes nothing known starts a conversation; of
several equally well quoted messages the latest is the parent; a message never
answers itself or a later one; null texts give null texts; blank messages give
empty ones. Ids are non-null, unique longs that rise with time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

_MARKS = r"^(?:[ \t]*>)+"


def passages(messages: DataFrame) -> DataFrame:
    """(message_id, level, passage, words) of every passage in ``messages`` (message_id, text), numbered in order."""
    lines = messages.select("message_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    marks = F.regexp_extract("text", _MARKS, 0)
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("text", _MARKS, "")), r"\s+", " "))
    lines = lines.select("message_id", "line", F.regexp_count(marks, F.lit(">")).alias("level"), words.alias("words"))
    order = Window.partitionBy("message_id").orderBy("line")
    begins = (F.col("level") != F.lag("level", 1, -1).over(order)) | (F.col("words") == "")
    return (
        lines.withColumn("passage", F.sum(begins.cast("int")).over(order))
        .where(F.col("words") != "")
        .groupBy("message_id", "level", "passage")
        .agg(F.array_sort(F.collect_list(F.struct("line", "words"))).alias("lines"))
        .select("message_id", "level", "passage", F.array_join("lines.words", " ").alias("words"))
    )


def quotable_parts(messages: DataFrame) -> DataFrame:
    """(message_id, quoted, rank, hash): what each message wrote, and what it quotes of others; a higher rank says more.

    Rank 0 is a passage, 1 all text of a level, 2 a passage after the quote it answers, and n + 1 the texts of n levels.
    """
    found = stored(passages(messages), "passages")
    order = Window.partitionBy("message_id").orderBy("passage")
    answers = F.when(F.lag("level").over(order) == F.col("level") + 1, F.xxhash64("words", F.lag("words").over(order)))
    single = found.select("message_id", "level", F.array(F.xxhash64("words"), answers).alias("hashes")).where("level < 2")
    single = single.select("message_id", (F.col("level") == 1).alias("quoted"), F.posexplode("hashes").alias("place", "hash"))
    single = single.select("message_id", "quoted", (2 * F.col("place")).alias("rank"), "hash").where("hash is not null")

    levels = found.groupBy("message_id", "level").agg(F.array_sort(F.collect_list(F.struct("passage", "words"))).alias("parts"))
    levels = levels.select("message_id", F.struct("level", F.xxhash64(F.array_join("parts.words", " ")).alias("hash")).alias("of_level"))
    levels = levels.groupBy("message_id").agg(F.array_sort(F.collect_list("of_level")).alias("levels"))

    def runs(first: int) -> Column:
        """Hashes of the first one, two, ... levels from level ``first`` on."""
        own = F.transform(
            F.filter("levels", lambda x: x["level"] >= first), lambda x: F.struct((x["level"] - first).alias("level"), x["hash"].alias("hash"))
        )
        step = lambda done, x: F.concat(done, F.array(F.xxhash64(F.element_at(F.concat(F.array(F.lit(0).cast("long")), done), -1), x["level"], x["hash"])))
        return F.aggregate(own, F.array().cast("array<long>"), step)

    whole = levels.select("message_id", F.explode(F.array(F.struct(F.lit(False).alias("quoted"), runs(0).alias("runs")), F.struct(F.lit(True).alias("quoted"), runs(1).alias("runs")))).alias("side"))
    whole = whole.select("message_id", "side.quoted", F.posexplode("side.runs").alias("place", "hash"))
    rank = F.when(F.col("place") == 0, 1).otherwise(F.col("place") + 2)
    return single.unionByName(whole.select("message_id", "quoted", rank.alias("rank"), "hash")).distinct()


def parents(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every message that quotes an earlier one."""
    parts = stored(quotable_parts(messages), "parts")
    low, high = parts.agg(F.min("message_id"), F.max("message_id")).first()
    ranges = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = ((high or 0) - (low or 0)) // ranges + 1
    part = F.floor((F.col("message_id") - F.lit(low or 0)) / F.lit(width))
    written = F.when(~F.col("quoted"), F.col("message_id"))
    parts = parts.withColumns({"range": part, "written": written})

    same = ["rank", "hash"]
    ends = parts.groupBy(*same, "range").agg(F.max("written").alias("last"))
    earlier = Window.partitionBy(*same).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = stored(ends.select(*same, "range", F.max("last").over(earlier).alias("before")).where("before is not null"), "ends")
    inside = Window.partitionBy(*same, "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = parts.withColumn("near", F.max("written").over(inside)).where("quoted")
    return (
        near.join(ends, [*same, "range"], "left")
        .select("message_id", "rank", F.coalesce("near", "before").alias("parent_id"))
        .where("parent_id is not null")
        .groupBy("message_id")
        .agg(F.max(F.struct("rank", "parent_id")).alias("best"))
        .select("message_id", "best.parent_id")
    )


def conversations_from_quotes(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text); order by the first three to read replies in order."""
    messages = messages.select(F.col(message_id).cast("long").alias("message_id"), F.col(text).alias("text"))
    linked = stored(messages.select("message_id").join(parents(messages), "message_id", "left"), "parents")
    # ``top`` is the ancestor reached so far, ``depth`` the steps to it; only paths below a root move on.
    done = linked.where("parent_id is null").select("message_id", F.col("message_id").alias("top"), F.lit(0).alias("depth"), F.lit(True).alias("done"))
    open_paths = linked.where("parent_id is not null").select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    while not open_paths.isEmpty():
        known = done.unionByName(open_paths).select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), "done"
        )
        step = open_paths.drop("done").join(known, "top")
        step = stored(step.select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "done"), "paths")
        done, open_paths = done.unionByName(step.where("done")), step.where("not done")
    own = F.filter(F.split("text", "\n"), lambda s: ~s.rlike(_MARKS))
    return (
        messages.join(linked, "message_id")
        .join(done, "message_id")
        .select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("text"))
    )
