"""Importance resampling against a plain restatement, and the distributed selection against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm.resampling import among_largest, kth_largest, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(docs, target, percent=25, min_words=20):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(_features(text))
    for text in target:
        wanted.update(_features(text))
    in_corpus, in_target = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    rows = []
    for doc_id, text in docs:
        found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target))) for b in found]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = fit[: percent * len(fit) // 100]
    return Counter(rows), [r[0] for r in drawn]


def test_matches_plain_restatement(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "Ärger", "x1", "the", "of", "数据"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "--"), (None, "alpha " * 30), (7, "beta, gamma; " * 20), (500, docs[3][1]), (501, "of the " * 5000)]
    target = ["gamma x1 alpha", None, "gamma gamma Ärger"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    rows, drawn = _expected(docs, target)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == rows
    ranked = sorted((r.rank, r.doc_id) for r in got if r.rank is not None)
    assert [r for r, _ in ranked] == list(range(1, len(drawn) + 1))
    assert [d for _, d in ranked] == drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(none, some).collect() == []
    assert [r["rank"] for r in resample(some, none, percent=100).collect()] == [1]
    assert [r["rank"] for r in resample(some, none).collect()] == [None]


@pytest.mark.parametrize("values", [[5], [3] * 500, list(range(1000)), [-(2**63), 2**63 - 1, 0, 0, 7], [i % 7 for i in range(2000)]])
def test_kth_largest_of_any_values(spark, values):
    random.Random(2).shuffle(values)
    frame = spark.createDataFrame([(v,) for v in values], "value long").repartition(6)
    order = sorted(values, reverse=True)
    for k in {1, (len(values) + 1) // 2, len(values)}:
        assert kth_largest(frame, k) == (order[k - 1], sum(v > order[k - 1] for v in values), values.count(order[k - 1]))


def test_ties_fall_to_the_next_key(spark):
    rows = [(i % 3, i // 3) for i in range(300)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    for k in (0, 1, 100, 150, 300):
        chosen = frame.where(among_largest(frame, k, ["a", "b"])).collect()
        assert sorted(map(tuple, chosen), reverse=True) == sorted(rows, reverse=True)[:k]
    assert frame.where(F.lit(True)).count() == 300
