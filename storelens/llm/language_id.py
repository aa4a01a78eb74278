"""Language identification with a small convolutional network over UTF-8 bytes.

Every text is cut into windows of ``WINDOW`` bytes. Filters of two, three and
four bytes slide over a window, each filter keeps its largest response, and a
softmax layer turns the responses into language probabilities. A text's
answer averages all of its windows, so whole texts count, however long.

Training runs in numpy on the driver over a sample of windows from whole labelled
texts; ``per_label`` bounds the windows of each language.
Prediction is an Arrow-batched UDF: rows never move, memory is one batch.

Defined results: a text that is null or has no letter is ``und`` with score 0;
without any labelled text there is nothing to learn and every text is ``und``;
equal likelihoods go to the language first by code point; repeated rows each get
a result and teach once; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import bound_text_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOWS_PER_LABEL = 3000
UNDETERMINED = "und"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK_WINDOWS = 512


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network; ``filters[i]`` has shape (width, 256 byte values, FILTERS)."""

    labels: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    dense: np.ndarray
    bias: np.ndarray


def training_sample(docs: DataFrame, text: str = "text", lang: str = "lang", per_label: int = WINDOWS_PER_LABEL) -> DataFrame:
    """(lang, text): up to ``per_label`` windows per language, drawn by hash from all windows of all labelled texts.

    Counts of each language's windows, copies of a text left out, first thin
    them out to about twice that number, so a dominant language never gathers
    in one place and copies displace no other text.
    """
    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    windows = F.ceil(F.char_length("text") / WINDOW)
    counts = labelled.select("lang", "hash", windows.alias("n")).distinct().groupBy("lang").agg(F.sum("n").alias("all"))

    def place(i: Column) -> Column:
        return F.pmod(F.xxhash64("hash", i), F.col("all"))

    drawn = F.filter(F.sequence(F.lit(0).cast("long"), windows - 1), lambda i: place(i) < 2 * per_label)
    picked = labelled.join(F.broadcast(counts.withColumnRenamed("lang", "l")), F.col("lang") == F.col("l"))
    picked = picked.select("lang", "hash", "all", "text", F.explode(drawn).alias("i"))
    start = (F.col("i") * WINDOW + 1).cast("int")
    thinned = picked.select("lang", place(F.col("i")).alias("pick"), F.substring("text", start, F.lit(WINDOW)).alias("text"))
    thinned = thinned.where(F.col("text").rlike(r"\p{L}")).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    return thinned.withColumn("rank", rank).where(F.col("rank") <= per_label).select("lang", "text")


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded byte windows, the text each belongs to, and its share of real bytes."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    padded = b"".join(t.translate(_LOWER).ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    used = np.repeat([len(t) for t in texts], counts) - (np.arange(len(owner)) - first) * WINDOW
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), owner, np.clip(used, 1, WINDOW) / WINDOW


def train(texts: list[str], langs: list[str], epochs: int = 5, rate: float = 0.01, seed: int = 7) -> LanguageModel | None:
    """Fit the network with Adam on windows of the given texts; None without texts."""
    labels = tuple(sorted(set(langs)))
    if not labels:
        return None
    random = np.random.default_rng(seed)
    raw = [t.encode() for t in texts]
    x, owner, _ = _windows(raw)
    y = np.array([labels.index(name) for name in langs])[owner]
    # A second copy with most of each window blanked teaches the network short texts.
    keep = random.integers(12, WINDOW, len(x))
    x = np.concatenate([x, np.where(np.arange(WINDOW) < keep[:, None], x, 0).astype(np.uint8)])
    y = np.concatenate([y, y])

    filters = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
    params = [*filters, dense, np.zeros(len(labels), np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(order), 128):
            batch, truth = x[order[at : at + 128]], y[order[at : at + 128]]
            pooled, places = [], []
            for table in params[: len(WIDTHS)]:
                span = WINDOW - len(table) + 1
                response = sum(table[j][batch[:, j : j + span]] for j in range(len(table)))
                place = response.argmax(1)
                places.append(place)
                pooled.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, 1), 0)
            error = _softmax(hidden @ params[-2] + params[-1])
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = (error @ params[-2].T) * (hidden > 0)
            grads = [np.zeros_like(p) for p in params[: len(WIDTHS)]] + [hidden.T @ error, error.sum(0)]
            rows = np.arange(len(batch))[:, None]
            for i, place in enumerate(places):
                for j in range(WIDTHS[i]):
                    np.add.at(grads[i][j], (batch[rows, place + j], np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(labels, tuple(params[: len(WIDTHS)]), params[-2], params[-1])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", per_label: int = WINDOWS_PER_LABEL) -> LanguageModel | None:
    """Train on the bounded sample of ``docs``; reruns give the same model."""
    bound_text_batches(docs.sparkSession)
    sample = sorted((r.lang, r.text) for r in training_sample(docs, text, lang, per_label).collect())
    return train([t for _, t in sample], [name for name, _ in sample])


class Predictor:
    """The trained network with its filters folded into tables over byte pairs."""

    def __init__(self, model: LanguageModel):
        self.model = model
        # Two neighbouring bytes index one table row, which halves the look-ups per position.
        self.pairs = [(t[0][:, None] + t[1][None]).reshape(-1, FILTERS) for t in model.filters]
        last = model.filters[2]
        self.tail = (last[2][:, None] + last[3][None]).reshape(-1, FILTERS)

    def logits(self, x: np.ndarray) -> np.ndarray:
        pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        two = np.take(self.pairs[0], pair, axis=0).max(1)
        three = (np.take(self.pairs[1], pair[:, :-1], axis=0) + np.take(self.model.filters[1][2], x[:, 2:], axis=0)).max(1)
        four = (np.take(self.pairs[2], pair[:, :-2], axis=0) + np.take(self.tail, pair[:, 2:], axis=0)).max(1)
        return np.maximum(np.concatenate([two, three, four], 1), 0) @ self.model.dense + self.model.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Language probabilities of every text, from the weighted mean over its windows."""
        x, owner, weight = _windows(texts)
        total = np.zeros((len(texts), len(self.model.labels)))
        for at in range(0, len(x), _CHUNK_WINDOWS):
            part = slice(at, at + _CHUNK_WINDOWS)
            np.add.at(total, owner[part], self.logits(x[part]) * weight[part, None])
        return _softmax(total / np.bincount(owner, weight, len(texts))[:, None])


def detect_language(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` of each text."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = Predictor(model)
        for batch in batches:
            langs, scores = [], []
            for texts in _slices(batch):
                p = network.probabilities(texts)
                langs += [model.labels[i] for i in p.argmax(1)]
                scores += p.max(1).tolist()
            yield pd.DataFrame({"lang": langs, "score": scores}, columns=["lang", "score"])

    found = predict(F.coalesce(text, F.lit("")))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)


def _slices(batch: pd.Series, most: int = 1 << 21) -> Iterator[list[bytes]]:
    """The texts as bytes in runs of about ``most`` bytes, to bound working memory."""
    held, size = [], 0
    for text in batch:
        held.append(text.encode())
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
