"""Benchmark passages, token counts, languages and vector search. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from storelens.llm import decontamination, language_id
from storelens.llm.token_counts import token_counts
from storelens.llm.vector_search import exact_top_k

FOLDED = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def plain_hits(text, items, window=10):
    words = FOLDED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hit, found = set(), set()
    for item, content in items:
        own = FOLDED.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in content or ""))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("max_item_chars", [10_000_000, 150])
def test_benchmark_passages_equal_a_plain_search(spark, max_item_chars):
    rand = random.Random(2)
    items = [(str(i), " ".join(f"q{rand.randrange(30)}" for _ in range(rand.randrange(1, 25)))) for i in range(15)]
    items += [("20", None), ("21", "?!"), ("22", "Café au lait"), ("23", items[0][1].upper())]
    texts = [" ".join(f"q{rand.randrange(30)}" for _ in range(40)) for _ in range(20)]
    texts += [f"so: {t}, {u}!" for (_, t), (_, u) in zip(items[:15], items[1:16], strict=True)]
    texts += [None, "", "CAFÉ au lait", "café AU\nlait?", "x " * 20_000 + items[3][1]]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame([(i, t) for i, t in items], "item_id string, text string")
    got = decontamination.contaminated_passages(docs, bench, max_item_chars=max_item_chars)
    got = got.withColumn("hit", decontamination.words_hit(F.col("spans"))).collect()
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in got} == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    for r in got:
        for s in r.spans:
            words = FOLDED.findall(texts[r.doc_id][s.first_char : s.end_char].lower())
            assert len(words) == s.end_word - s.first_word


def test_large_benchmarks_keep_rows_with_shared_or_missing_ids(spark):
    rows = [(1, "red green blue"), (1, "one two three"), (None, "red green blue"), (None, "none"), (None, None), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(["red green", "two three", "blue", "seven"])], "item_id long, text string")
    one, many = (decontamination.contaminated_passages(docs, bench, max_item_chars=n).select("doc_id", "n_words", "items") for n in (1000, 5))
    assert sorted(map(tuple, many.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    assert many.count() == len(rows)


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "say some text now"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "some text"), (None, None), (3, "now")], "item_id long, text string")
    assert {r.doc_id: r["items"] for r in decontamination.contaminated_passages(docs, items).collect()} == {1: ["", "3"], 2: []}


def test_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated_passages(docs, none).first().spans == []
    assert decontamination.contaminated_passages(docs.limit(0), none).count() == 0


def test_token_counts_equal_whole_text_tokenising(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "\n", "a\n\n b  c \t d", "<s> </s> <unk> <0x0A>", "▁a ▁▁ b▁", "naïve 日本語 🙂 x", "  lead", "trail  ", "word " * 30_000]
    texts += ["x" * 2000, "a\r\nb\x00c", "1,234.5 (ok)?!", "The same words, the same words."]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts(docs.limit(0), path).count() == 0


def test_token_counts_of_rows_with_shared_or_missing_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(1, "one text"), (1, "another, longer text"), (1, "one text"), (None, "without an id"), (None, None), (None, "")]
    rows += [(None, "many times")] * 10_001
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path).collect()
    count = {t: (len((t or "").encode()), len(model.encode(t or ""))) for _, t in rows}
    assert sorted((tuple(r) for r in got), key=str) == sorted(((d, *count[t]) for d, t in rows), key=str)


def test_languages_of_held_out_texts(spark):
    rand = random.Random(1)
    words = {"en": "the of and to in is that with for was".split(), "de": "der die und das nicht ist mit für über auch".split()}
    text = lambda lang, n: " ".join(rand.choice(words[lang]) for _ in range(n))
    rows = [(text(lang, rand.randrange(5, 80)), lang) for lang in words for _ in range(60)]
    train = spark.createDataFrame([*rows, (None, "en"), ("???", "de"), ("the", None)], "text string, lang string")
    model = language_id.fit_language_model(train)
    assert model.labels == ("de", "en")
    fresh = [(text(lang, n), lang) for lang in words for n in (4, 30, 3000) for _ in range(10)]
    fresh += [(None, "und"), ("", "und"), ("12 !?", "und")]
    docs = spark.createDataFrame(fresh, "text string, lang string")
    got = docs.select("lang", language_id.detect_language(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == "und" and r.found.score == 0 for r in got if r.lang == "und")
    assert np.mean([r.found.lang == r.lang for r in got]) > 0.95
    assert all(0 <= r.found.score <= 1 for r in got)
    assert language_id.fit_language_model(train.where("lang is null")) is None
    assert docs.select(language_id.detect_language(F.col("text"), None)["lang"]).distinct().count() == 1


def test_copies_displace_no_training_texts(spark):
    copies = spark.range(20_000).select(F.lit("one text").alias("text"))
    wordless = spark.range(20_000).select(F.col("id").cast("string").alias("text"))
    others = spark.range(300).select(F.concat(F.lit("other "), "id").alias("text"))
    docs = copies.unionByName(wordless).unionByName(others).withColumn("lang", F.lit("en"))
    assert language_id.training_sample(docs, per_label=100).count() == 100
    assert language_id.training_sample(docs).count() == 301


def test_training_windows_come_from_whole_texts(spark):
    words = " ".join(f"word{i}" for i in range(50_000))
    docs = spark.createDataFrame([(words, "en"), ("ein kurzer Text", "de")], "text string, lang string")
    drawn = [r.text for r in language_id.training_sample(docs, per_label=1200).where("lang = 'en'").collect()]
    assert len(drawn) == 1200 and all(len(t) <= language_id.WINDOW and t in words for t in drawn)
    places = sorted(words.index(t) for t in drawn)
    assert places[0] < 0.01 * len(words) and places[-1] > 0.99 * len(words)
    assert language_id.training_sample(docs, per_label=10**6).count() == -(-len(words) // language_id.WINDOW) + 1
    assert language_id.training_sample(docs.limit(0)).count() == 0


def test_languages_of_clashing_columns_and_repeated_rows(spark):
    rows = [("the cat and the dog", "en", 1), ("der Hund und die Katze", "de", 2)] * 30
    docs = spark.createDataFrame(rows, "text string, lang string, hash int")
    model = language_id.fit_language_model(docs)
    found = docs.select("lang", language_id.detect_language(F.col("text"), model).alias("all")).collect()
    assert len(found) == 60 and len({tuple(r) for r in found}) == 2


def test_top_k_equals_sorting_all_scores(spark):
    rand = np.random.default_rng(4)
    vectors = [(i, rand.normal(0, 0.2, 8).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 420)]  # many equal vectors, so many ties
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, [0.5, 0.5]), (510, [])]
    docs = spark.createDataFrame([(i, v, 1) for i, v in vectors + odd], "vec_id long, embedding array<float>, score int").repartition(5)
    whole = {i: np.pad(np.floor(np.array(v, np.float32).astype(float) * 256), (0, 8 - len(v))).astype(int) for i, v in [*vectors, odd[4], odd[5]]}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in exact_top_k(docs, F.col("vec_id") % 10 == 0).collect()} == expected


def test_top_k_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in exact_top_k(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert exact_top_k(few.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert exact_top_k(few.limit(0), F.col("vec_id") == 0).count() == 0
