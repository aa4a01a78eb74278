"""Corpus jobs over a small table against plain restatements. All texts and vectors are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
import sentencepiece

from storelens.llm import jobs
from storelens.session import fresh_dir

PASSAGE = "one shop sells nine cables for every charger that it takes back in spring"
WORDS = {"en": "the of and to in is that with for was".split(), "de": "der die und das nicht ist mit auch bei von".split()}
RAND = random.Random(4)


def sentence(lang, n):
    return " ".join(RAND.choice(WORDS[lang]) for _ in range(n))


DOCUMENTS = [(i, sentence(lang, RAND.randrange(20, 60)), lang) for i, lang in enumerate(["en", "de"] * 60)]
DOCUMENTS += [(200, None, "en"), (201, "", "de"), (202, "12 !?", None), (203, "Grüße 日本 🙂", None)]
DOCUMENTS += [(300, f"before {PASSAGE.upper()}, after", "en"), (301, PASSAGE, None), (302, DOCUMENTS[0][1], "en")]
DOCUMENTS += [(303, "short note", "en"), (304, "a short, note", "en"), (305, "Short  NOTE", "en")]
BENCHMARK = [(10, PASSAGE), (9, "short note"), (8, None), (7, "never written anywhere")]
EMBEDDINGS = [(i, [RAND.choice([-0.5, -0.1, 0.0, 0.3, 0.7]) for _ in range(6)]) for i in range(160)]
EMBEDDINGS += [(200, None), (250, [math.nan] * 6), (251, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (252, EMBEDDINGS[3][1])]


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_dir(spark, "corpus-case")
    tables = {
        "documents": ([(*d, f"s{d[0] % 3}") for d in DOCUMENTS], "doc_id long, text string, lang string, source string"),
        "benchmark": (BENCHMARK, "item_id long, text string"),
        "embeddings": (EMBEDDINGS, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_similar_documents(spark, folder):
    sets = {}
    for doc_id, text, _ in DOCUMENTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                joined = {group[a], group[b]}
                group = {d: min(joined) if g in joined else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.similar_documents(spark, folder).collect()}
    assert got == {d: (len(sets[d]), group[d]) for d in sets}
    assert group[302] == 0 and group[305] == 303


def test_shard_documents(spark, folder):
    got = jobs.shard_documents(spark, folder, shards=3).collect()
    data = {d: (t or "").encode() for d, t, _ in DOCUMENTS}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in got} == {(d, len(b) + 1, zlib.crc32(b)) for d, b in data.items()}
    assert {(r.law, r.grown_shard) for r in got} == {("bytes", None)}
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)


def test_nearest_embeddings(spark, folder):
    grid = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in grid if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    wanted = set()
    for query in (v for v in whole if v % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], x)), v) for v, x in whole.items() if v != query)
        wanted |= {(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:5], 1)}
    got = jobs.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_contaminated_documents(spark, folder):
    got = {r.doc_id: r for r in jobs.contaminated_documents(spark, folder).collect()}
    n = len(PASSAGE.split())
    hits = {300: (n, ["10"]), 301: (n, ["10"]), 303: (2, ["9"]), 304: (2, ["9"]), 305: (2, ["9"])}
    assert len(got) == len(DOCUMENTS)
    for doc_id, text, _ in DOCUMENTS:
        n_hit, items = hits.get(doc_id, (0, []))
        row, digest = got[doc_id], hashlib.sha256(",".join(items).encode()).hexdigest()
        assert row.n_words == len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))
        assert (row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (n_hit, len(items), digest, n_hit > 0)


def test_document_token_counts(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = {d: len(model.encode(t or "")) for d, t, _ in DOCUMENTS}
    limit = sorted(counts.values())[len(counts) // 2]
    got = {r.doc_id: (r.n_tokens, r.over_limit) for r in jobs.document_token_counts(spark, folder, path, limit).collect()}
    assert got == {d: (n, n > limit) for d, n in counts.items()}


def test_document_languages(spark, folder):
    got = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert {d: r.held_out for d, r in got.items()} == {d: zlib.crc32(str(d).encode()) % 4 == 2 for d, _, _ in DOCUMENTS}
    assert {d for d, r in got.items() if r.lang_pred == "und"} == {200, 201, 202}
    unseen = [(got[d].lang_pred, lang) for d, _, lang in DOCUMENTS[:120] if got[d].held_out]
    assert len(unseen) > 15 and sum(a == b for a, b in unseen) >= 0.95 * len(unseen)
