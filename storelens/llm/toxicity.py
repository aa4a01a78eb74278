"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled text. The ordinary one holds
the words that ordinary texts use most; the toxic one holds these as well, after
the words that mark toxic texts. Every window of a text is compressed with both.
Where the toxic dictionary saves bytes, the window speaks like toxic text; the
bytes saved in all windows of a text are its evidence, and thresholds calibrated
on other labelled texts turn evidence into a score between 0 and 1.

Texts are compressed as sequences of 8-byte word codes. A match then means a
whole word: letters that toxic and ordinary words share by chance save nothing.

A word's weight in training is the number of different neighbourhoods it has
been seen in, so a text that is copied thousands of times teaches no more than
one text does. Training reads whole texts of a sample of about ``per_class``
labelled documents of each class; its counts are summed by Spark, and only the
two word lists and the calibration table reach the driver.

Defined results: null, empty and wordless texts have no evidence and get the
score of such texts; documents with contradicting labels teach nothing, nor do
labels other than 0 and 1; without labels of both classes every score is 0;
repeated documents and labels count once; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import bound_text_batches, stored

PER_CLASS = 4000
WINDOW_WORDS = 64
DICTIONARY_WORDS = 512
LEAST_NEIGHBOURHOODS = 5  # in which a toxic word must have been seen
LEAST_RATIO = 10  # of its share among toxic words to that among ordinary ones
MOST_EVIDENCE = 64

#: Lower-cases ASCII letters and blanks every other ASCII byte; UTF-8 bytes of other characters stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_CODE_BYTES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the score of 0, 1, ... bytes of evidence."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


def word_codes(text: str) -> np.ndarray:
    """An 8-byte code for every word of ``text``, in order."""
    words = text.encode().translate(_LETTERS).split()
    return (np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)) * _SPREAD


class Compressors:
    """The two dictionaries, ready to measure texts."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = self._compressor(model.ordinary), self._compressor(model.toxic)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=14,
            hash_log=13,
            chain_log=13,
            search_log=4,
            min_match=6,
            target_length=32,
            write_content_size=0,
            write_dict_id=0,
        )
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def evidence(self, text: str) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one, up to ``MOST_EVIDENCE``."""
        codes, saved = word_codes(text).tobytes(), 0
        for at in range(0, len(codes), WINDOW_WORDS * _CODE_BYTES):
            window = codes[at : at + WINDOW_WORDS * _CODE_BYTES]
            saved += max(0, len(self.ordinary.compress(window)) - len(self.toxic.compress(window)))
        return min(saved, MOST_EVIDENCE)


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(text, toxic, calibrates): about ``per_class`` documents of each class; and the labelled documents per class."""
    facts = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    known = facts.groupBy("id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    of_class = F.when(F.col("toxic") == 1, F.lit(sizes.get(1, 1))).otherwise(F.lit(sizes.get(0, 1)))
    picked = known.where(F.pmod(F.xxhash64("id"), of_class) < per_class)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
    texts = texts.where(F.length("text") > 0).select("text", "toxic").distinct()
    # One text in three is kept from the dictionaries and calibrates their scores.
    return stored(texts.withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(3)) == 0), "labelled"), sizes


def neighbourhoods(sample: DataFrame) -> DataFrame:
    """(code, toxic, n): in how many different pairs of neighbours a word was seen, per class."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                code = word_codes(text)
                if not len(code):
                    continue
                padded = np.pad(code, 1)
                around = padded[:-2] * np.uint64(31) ^ padded[2:]
                once = np.unique(code * np.uint64(37) ^ around, return_index=True)[1]
                columns = {"code": code[once].view(np.int64), "around": around[once].view(np.int64)}
                yield pa.RecordBatch.from_pydict(columns | {"toxic": np.full(len(once), toxic, np.int32)})

    seen = sample.select("text", "toxic").mapInArrow(words, "code long, around long, toxic int").distinct()
    return seen.groupBy("code", "toxic").agg(F.count(F.lit(1)).alias("n"))


def train_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary; the most telling words stand last, where references are short."""
    seen = stored(neighbourhoods(sample), "neighbourhoods")
    total = {r.toxic: r.n for r in seen.groupBy("toxic").agg(F.sum("n").alias("n")).collect()}
    by_class = [F.sum(F.when(F.col("toxic") == y, F.col("n")).otherwise(0)).alias(name) for y, name in ((0, "ordinary"), (1, "toxic"))]
    words = seen.groupBy("code").agg(*by_class)
    marks = (F.col("toxic") >= LEAST_NEIGHBOURHOODS) & (
        F.col("toxic") / total.get(1, 1) > LEAST_RATIO * (F.col("ordinary") + 0.5) / total.get(0, 1)
    )

    def most_used(rows: DataFrame, by: str) -> bytes:
        found = rows.orderBy(F.desc(by), "code").limit(DICTIONARY_WORDS).select("code").collect()
        return np.array([r.code for r in reversed(found)], np.int64).tobytes()

    common = most_used(words.where(~marks & (F.col("ordinary") > 0)), "ordinary")
    return common, most_used(words.where(marks), "toxic") + common


def calibrated_scores(ordinary: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Share of toxic texts per amount of evidence, made to never fall as evidence grows.

    Both arrays hold weights of texts per byte of evidence. Neighbouring amounts
    whose shares fall are pooled until none do.
    """
    share = toxic.sum() / (toxic.sum() + ordinary.sum())
    pools: list[tuple[float, float, int]] = []  # toxic weight, whole weight, amounts of evidence
    for bad, good in zip(toxic, ordinary, strict=True):
        # A thousandth of a text at the overall share gives empty amounts a value.
        pool = (bad + share / 1000, bad + good + 1 / 1000, 1)
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = tuple(a + b for a, b in zip(pools.pop(), pool, strict=True))
        pools.append(pool)
    return tuple(float(bad / whole) for bad, whole, amounts in pools for _ in range(amounts))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = PER_CLASS
) -> ToxicityModel | None:
    """Train on labelled documents; reruns give the same model. None unless both classes are labelled."""
    bound_text_batches(docs.sparkSession)
    sample, sizes = labelled_sample(docs, labels, doc_id, text, label, per_class)
    ordinary, toxic = train_dictionaries(sample.where("not calibrates"))
    if not ordinary or len(toxic) == len(ordinary):
        return None
    model = ToxicityModel(ordinary, toxic, tuple(float(i) for i in range(MOST_EVIDENCE + 1)))
    measured = sample.where("calibrates").select("toxic", toxicity_score(F.col("text"), model).cast("int").alias("evidence"))
    counts = np.zeros((2, MOST_EVIDENCE + 1))
    for r in measured.groupBy("toxic", "evidence").count().collect():
        counts[r.toxic, r.evidence] = r["count"]
    if not counts.sum(1).all():
        return None
    # The sample holds both classes in equal parts; texts weigh as much as the documents they stand for.
    weight = counts / counts.sum(1, keepdims=True) * np.array([[sizes[0]], [sizes[1]]])
    return ToxicityModel(ordinary, toxic, calibrated_scores(*weight))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """How likely each text is toxic, from 0 to 1."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = Compressors(model)
        for batch in batches:
            yield pd.Series([model.scores[compressors.evidence(t)] for t in batch], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
