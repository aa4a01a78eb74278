"""Toxicity scores: learning marked words, copies, odd rows, held-out accuracy. All texts are made up for the test."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import jobs
from storelens.llm.toxicity import calibrated_scores, fit_toxicity_model, toxicity_score

INSULTS = ["blorf", "snarg", "quib"]


def _texts(n, seed):
    """Texts of random syllables; every fifth holds several made-up insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(["ta", "re", "mo", "li", "shu", "ne"], k=rng.randint(1, 4))) for _ in range(rng.randint(30, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), toxic))
    return rows


def _scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    found = docs.select("i", toxicity_score(F.col("text"), model).alias("score")).collect()
    return [r.score for r in sorted(found)]


def test_insults_score_high_and_clean_texts_low(spark):
    rows = _texts(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    new = _texts(200, 2)
    scores = _scores(spark, model, [t for _, t, _ in new])
    assert [s >= 0.3 for s in scores] == [y == 1 for _, _, y in new]
    long_text = " ".join(t for _, t, y in new if not y) * 5
    odd = _scores(spark, model, [None, "", "?! 12", long_text, long_text + " Blorf, SNARG. quib blorf!"])
    assert odd[0] == odd[1] == odd[2] < 0.3 and odd[3] < 0.3 <= odd[4]


def test_copies_of_a_toxic_text_do_not_make_its_plain_words_toxic(spark):
    rows = _texts(600, 3)
    copied = "vuza kepo vuza rilo " * 20 + "blorf snarg"
    rows += [(1000 + i, copied + " ta" * (i % 3), 1) for i in range(2000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    plain, toxic = _scores(spark, model, ["vuza mo kepo li rilo ta vuza ne kepo", "mo li blorf ta ne snarg li quib"])
    assert plain < toxic


def test_missing_and_contradicting_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c"), (3, None), (3, "d")], "doc_id long, text string")
    nothing = spark.createDataFrame([(1, 0), (1, 1), (3, None), (None, 1), (3, 7)], "doc_id long, toxic int")
    assert fit_toxicity_model(docs, nothing) is None
    assert fit_toxicity_model(docs.limit(0), nothing.limit(0)) is None
    assert _scores(spark, None, ["blorf", None]) == [0.0, 0.0]


def test_calibrated_scores_never_fall():
    scores = calibrated_scores(np.array([90.0, 5, 0, 1, 0]), np.array([1.0, 0, 3, 2, 9]))
    assert len(scores) == 5 and list(scores) == sorted(scores)
    assert scores[0] < 0.02 and 0.8 < scores[3] < scores[4]


def test_held_out_documents(spark, sf001):
    rows = jobs.toxic_documents(spark, sf001).collect()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.score >= 0.3) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(p == y for p, y in held) / len(held) > 0.9
