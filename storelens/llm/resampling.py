"""Draw the documents that look most like a target text collection.

Importance resampling: words and pairs of neighbouring words are hashed into
``BUCKETS`` buckets. A bucket's gain says how much more common it is in the
target than in the corpus, a document's weight is the mean gain of its
features, and random noise on top of the weights makes the highest scores a
sample without replacement that favours high weights.

The draw needs the exact score that separates drawn from undrawn documents.
Instead of sorting everything, each pass takes the median of what remains in
every partition and splits at their median, weighted by partition sizes. At
least an eighth of the remaining keys lies on either side of it, so each pass
discards a guaranteed share until the exact cut is found. Only the winners are
sorted.

Scores are integers in thousandths, and every draw is a hash of the document's
id, so reruns agree. Bucket counts cover all texts, whatever their number; the
driver sees one number per bucket and one row per partition.

Defined results: null and wordless texts have no features and weight 0; the
draw leaves out texts of fewer than ``min_words`` words; ties go to smaller ids,
missing ids last, and rows that share an id are documents of their own; an empty
target makes corpus-rare words gain; other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.decontamination import folded_words
from storelens.llm.storage import bound_text_batches, numbered
from storelens.operators.ordering import global_positions

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20


def feature_buckets(text: str | None) -> np.ndarray:
    """Buckets of all words and of all pairs of neighbouring words, joined by a space."""
    words = folded_words(text or "")
    if not words:
        return np.empty(0, np.int64)
    single = list(map(zlib.crc32, words))
    # A checksum can be continued, so a pair costs no new string.
    pairs = map(zlib.crc32, words[1:], map(zlib.crc32, repeat(b" "), single))
    hashes = np.fromiter(single, np.int64, len(words)), np.fromiter(pairs, np.int64, len(words) - 1)
    return np.concatenate(hashes) % BUCKETS


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """Features of all texts per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch.column(0):
                counts += np.bincount(feature_buckets(t.as_py()), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's share in the target to that in the corpus, smoothed, in whole thousandths."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * in_corpus / ((corpus + 1.0) * in_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_features, weight) of every document; the weight is the floored mean of its features' gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, t in enumerate(batch.column("text")):
                buckets = feature_buckets(t.as_py())
                n[i], total[i] = len(buckets), gains[buckets].sum()
            columns = [batch.column("doc_id"), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, from a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _weighted_median(medians: np.ndarray, sizes: np.ndarray) -> int:
    """The median that half of the weight does not exceed."""
    order = np.argsort(medians, kind="stable")
    reached = np.cumsum(sizes[order])
    return int(medians[order][np.searchsorted(reached, reached[-1] / 2)])


def kth_largest(values: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th largest of the long column ``value``, how many are larger, and how many equal it.

    ``k`` must be at least 1 and at most the number of rows.
    """
    low, high, pivot, larger = -(2**63), 2**63 - 1, None, 0

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sizes and medians of what remains above and below the pivot; without one, all is above."""
        equal, sizes, medians = 0, ([], []), ([], [])
        for batch in batches:
            values = batch.column("value").to_numpy()
            values = values[(values >= low) & (values <= high)]
            sides = (values, values[:0]) if pivot is None else (values[values > pivot], values[values < pivot])
            equal += len(values) - len(sides[0]) - len(sides[1])
            for side, size, median in zip(sides, sizes, medians, strict=True):
                if len(side):
                    size.append(len(side))
                    median.append(np.partition(side, len(side) // 2)[len(side) // 2])
        whole = [int(np.sum(s)) for s in sizes]
        middle = [_weighted_median(np.array(m), np.array(s)) if m else 0 for m, s in zip(medians, sizes, strict=True)]
        row = {"equal": equal, "above": whole[0], "above_median": middle[0], "below": whole[1], "below_median": middle[1]}
        yield pa.RecordBatch.from_pylist([row])

    schema = "equal long, above long, above_median long, below long, below_median long"
    while True:
        parts = np.array([tuple(r) for r in values.mapInArrow(split, schema).collect()], np.int64).reshape(-1, 5)
        equal, above = int(parts[:, 0].sum()), int(parts[:, 1].sum())
        if larger + above < k <= larger + above + equal:
            return pivot, larger + above, equal
        if k <= larger + above:
            low, side = low if pivot is None else pivot + 1, parts[:, 1:3]
        else:
            high, side, larger = pivot - 1, parts[:, 3:5], larger + above + equal
        side = side[side[:, 0] > 0]
        pivot = _weighted_median(side[:, 1], side[:, 0])


def among_largest(rows: DataFrame, k: int, keys: list[str]) -> Column:
    """Condition that holds for the ``k`` rows with the largest ``keys`` (long columns, the first counts most)."""
    if k <= 0:
        return F.lit(False)
    tied, cuts = rows, []
    for key in keys:
        cut, larger, equal = kth_largest(tied.select(F.col(key).alias("value")), k)
        cuts.append((key, cut))
        k -= larger
        if k == equal:
            break
        tied = tied.where(F.col(key) == cut)
    last = F.col(cuts[-1][0]) >= cuts[-1][1]
    return reduce(lambda rest, c: (F.col(c[0]) > c[1]) | ((F.col(c[0]) == c[1]) & rest), reversed(cuts[:-1]), last)


def resample(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 7,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): ``rank`` counts the drawn documents from 1 and is null for the others."""
    bound_text_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = importance_weights(docs, gains, doc_id, text)
    rows = numbered(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "_row")
    # n words have n features of one word and n - 1 of two. The complement of an id or row number falls as it grows.
    order = {"_id": F.coalesce(F.bitwise_not("doc_id"), F.lit(-(2**63))), "_last": F.bitwise_not("_row")}
    fit = rows.where(F.col("n_features") >= 2 * min_words - 1).withColumns(order)
    chosen = among_largest(fit, percent * fit.count() // 100, ["score", "_id", "_last"])
    drawn = global_positions(fit.where(chosen), [F.desc("score"), F.desc("_id"), F.desc("_last")], "rank")
    others = rows.withColumns(order).where(~chosen | (F.col("n_features") < 2 * min_words - 1))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).unionByName(others.withColumn("rank", F.lit(None).cast("long")).select(*columns))
