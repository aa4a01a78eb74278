"""The corpus pipeline, stage by stage. All texts are made up for the tests."""

import random

import corpus_pipeline
from storelens.llm import decontamination
from storelens.session import fresh_dir

WORDS = {"en": "the of and to in is that with for was".split(), "de": "der die und das nicht ist mit für über auch".split()}


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    rand = random.Random(8)
    text = lambda lang, n=60: " ".join(rand.choice(WORDS[lang]) + str(rand.randrange(99)) for _ in range(n))
    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de", "ab"[i % 3 == 0], 0, "kept") for i in range(80)]
    question = text("en", 15)
    rows += [(100, rows[3][1], "en", "a", 0, "copy"), (101, f"{text('en')} {question} {text('en')}", "en", "a", 0, "leak")]
    rows += [(102, None, None, None, None, None), (103, "", "en", "a", 0, "x"), (104, "12 34 !", "en", "b", 0, "x"), rows[5]]
    columns = "doc_id long, text string, lang string, source string, n_chars long, shard string"
    folder = fresh_dir(spark, "pipeline-case")
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        names = docs.columns
        docs = spark.read.parquet(f"{folder}/{i}")
        assert set(docs.columns) == (set(names) if i < 4 else {*names, "slot"})
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(80))
    assert left[0] == clean | {100, 101}
    assert left[1] == clean | {101}
    assert left[2] == clean
    assert left[3] <= clean and left[4] == left[3]


def test_rows_with_shared_or_missing_ids_are_documents_of_their_own(spark):
    rand = random.Random(9)
    text = lambda n: " ".join(f"w{rand.randrange(9999)}" for _ in range(n))
    copy = text(50)
    clean = [(1, text(40)), (1, text(300)), (None, text(30)), (None, text(500)), (2, copy)]
    rows = [(*r, "en", "a", 0) for r in [*clean, (1, copy), (None, copy), (2, copy)]]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns).repartition(3)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {*clean[:4], (1, copy)} and left.count() == 5
    mixed = corpus_pipeline.mixed_sources(spark, left, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(r.text for r in left.collect())


def test_large_benchmarks_are_scanned_one_part_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEM_CHARS", 30)
    folder = fresh_dir(spark, "pipeline-case")
    items = [(i, f"item{i} asks for this very thing") for i in range(4)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, f"well {text} indeed") for i, text in items] + [(9, "clean text"), (10, None)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmark_passages(spark, docs, folder)
    assert {r.doc_id for r in left.collect()} == {9, 10}
    assert "ArrowEvalPython" not in left._jdf.queryExecution().toString()


def test_empty_documents(spark):
    folder = fresh_dir(spark, "pipeline-case")
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
