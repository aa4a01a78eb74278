"""Source mixing and sharding. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from storelens.llm import jobs, mixing, sharding
from storelens.session import fresh_dir


def test_targets_reshare_what_small_sources_cannot_take():
    sizes = {"a": 100, "b": 10, "c": 0, None: 90}
    targets = mixing.share_targets(sizes, {"a": 1, "b": 3, "c": 2, None: 1})
    assert targets == {"a": 85.0, "b": 30.0, "c": 0.0, None: 85.0}
    assert mixing.share_targets({}, {}) == {}


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_permutation_hits_every_index_once(spark, n):
    got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("seed")).alias("x"))
    assert sorted(r.x for r in got.collect()) == list(range(n))


def test_mix_takes_the_target_and_rebuilds_texts(spark):
    rows = [(i, " ".join(f"{s}{i}_{j}" for j in range(i * 7 % 90)), s) for s in ("a", "b", None) for i in range({"a": 0, "b": 100, None: 200}[s], {"a": 40, "b": 110, None: 230}[s])]
    rows += [(900, None, "a"), (901, " \n", "b")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    sizes = docs.select("doc_id", F.col("doc_id").alias("row"), "source", mixing.count_words(F.col("text")).alias("size"))
    own = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = {"a": own["a"] * 0.5, "b": own["b"] * 3.0, None: own[None] * 1.25}
    targets = spark.createDataFrame([(s, own[s], wanted[s]) for s in own], "source string, source_size long, target double")
    mix = mixing.mix_sources(sizes, targets, shards=4, block_words=32)
    assert {r.source: r.n for r in mix.groupBy("source").agg(F.sum("n_words").alias("n")).collect()} == {s: round(t) for s, t in wanted.items()}
    assert mix.exceptAll(mixing.mix_sources(sizes, targets, shards=4, block_words=32)).count() == 0
    texts = mixing.taken_texts(docs, mix, "doc_id")
    assert texts.columns == docs.columns
    original = {r[0]: (r[1] or "").split() for r in rows}
    for row in texts.collect():
        words = iter(original[row.doc_id])
        assert all(w in words for w in row.text.split())  # the taken words keep their order
    assert texts.agg(F.sum(mixing.count_words(F.col("text")))).first()[0] == sum(round(t) for t in wanted.values())


def test_texts_may_share_ids_and_columns_may_clash(spark):
    rows = [(1, "a b", "s"), (1, "c " * 100, "s"), (None, "d e f", "s"), (None, "g", "s")]
    docs = spark.createDataFrame([(*r, i, 9, 8) for i, r in enumerate(rows)], "doc_id long, text string, source string, _id long, _parts int, row int")
    numbers = docs.select("doc_id", F.col("_id").alias("row"), "source", mixing.count_words(F.col("text")).alias("size"))
    targets = spark.createDataFrame([("s", 106, 106.0)], "source string, source_size long, target double")
    mix = mixing.mix_sources(numbers, targets)
    assert {r.row: r.n for r in mix.groupBy("row").agg(F.sum("n_words").alias("n")).collect()} == {0: 2, 1: 100, 2: 3, 3: 1}
    assert sorted(map(str, mixing.taken_texts(docs, mix, "_id").collect())) == sorted(map(str, docs.collect()))


def test_taken_words_per_document(spark):
    """Every row of a documents table gets its own count, near its source's target in sum."""
    rows = [(i % 50 or None, "w " * (i % 13), "abc"[i % 3]) for i in range(300)] + [(7, None, None), (7, "x y", None)]
    folder = fresh_dir(spark, "mix-case")
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    got = jobs.mix_documents(spark, folder).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    targets = mixing.share_targets(sizes, {"a": 1, "b": 2, "c": 3, None: 1})
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {(r.source_size, r.target) for r in own} == {(size, targets[source])}
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "source string, doc_id long, row long, size long")
    targets = spark.createDataFrame([], "source string, source_size long, target double")
    assert mixing.mix_sources(none, targets).count() == 0


def shards_of(spark, rows, shards=4):
    docs = spark.createDataFrame(rows, "id long, text string, shard string").repartition(3)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    docs = docs.withColumns({"size": size, "key": sharding.sort_key(F.col("text"), F.col("id"))})
    return sharding.shard_rows(docs, shards, "size", "key").collect()


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    # A third of all rows are copies of one text; the other texts come in pairs.
    rows = [(i, "same text" if i % 3 == 0 else f"text {i // 6 * 6 + i % 3}" * (i % 5 + 1), "old") for i in range(6000)]
    rows += [(7000, None, None), (7002, "", "x")]
    got = shards_of(spark, rows)
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    where = {}
    for r in got:
        where.setdefault(r.text, set()).add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 3


def test_shards_follow_the_sorted_keys(spark):
    """The same cuts as sorting all rows by key and walking along their bytes, within the tolerance."""
    rows = [(i, f"text {i}" * (1 + i % 9), None) for i in range(3000)]
    got = sorted(shards_of(spark, rows), key=lambda r: r.key)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, reached = sum(r["size"] for r in got), 0
    for r in got:
        middle = 4 * (reached + r["size"] / 2) / total
        assert r.shard == int(middle) or abs(middle - round(middle)) < 0.02
        reached += r["size"]


def test_shards_of_few_rows(spark):
    assert shards_of(spark, []) == []
    got = shards_of(spark, [(1, "a", None), (1, "a", None), (2, "b" * 100_000, None)])
    assert len(got) == 3 and all(0 <= r.shard < 4 for r in got)
