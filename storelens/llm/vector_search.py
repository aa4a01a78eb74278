"""Exact nearest neighbours by inner product, found with score histograms.

Every query scores every candidate, yet no list of scores is ever kept. A
first pass counts scores per coarse bin; the bin that holds a query's k-th
best score is cut finer in the next pass, until the bins are single scores and
the k-th best value is known. A last pass returns the candidates above that
value and, among those equal to it, the smallest ids.

Queries run in blocks of ``QUERY_BLOCK``, the only data that tasks receive
from outside their partition; candidates stay where they are and are scored in
matrix products of ``CANDIDATE_CHUNK`` rows. Each task reports only the bins
down to its own k-th best score, as no lower bin can hold the overall one.

Vectors are compared as integers: each component x becomes floor(256 * x).
Defined results: vectors that are null or hold null or non-finite components
take no part; shorter vectors count as padded with zeros; rows with the
query's own id are no candidates; a query id that repeats counts once, with
its smallest vector; repeated candidate rows each take a place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

QUERY_BLOCK = 4096
CANDIDATE_CHUNK = 1024
BINS = 1024
_EXACT_FLOAT = 2**53  # largest range in which floating-point products of integers are exact


def integer_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector of longs) of every row whose vector can take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(finite)
        .select("vec_id", F.transform("vector", lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    )


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """List column as a zero-padded matrix."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    if (lengths == dims).all():
        return flat.reshape(len(vectors), dims)
    out = np.zeros((len(vectors), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = flat
    return out


def _scored(
    queries: np.ndarray, query_ids: np.ndarray, exact_float: bool
) -> Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Yields (candidate ids ascending, scores by query, mask of the query's own rows) per chunk."""
    kind = np.float64 if exact_float else np.int64
    left = queries.astype(kind)

    def score(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids = batch.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        matrix = _matrix(batch.column("vector"), queries.shape[1])[order].astype(kind)
        ids = ids[order]
        for at in range(0, len(ids), CANDIDATE_CHUNK):
            part = ids[at : at + CANDIDATE_CHUNK]
            scores = (left @ matrix[at : at + CANDIDATE_CHUNK].T).astype(np.int64)
            yield part, scores, query_ids[:, None] == part

    return score


def _block_top_k(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, peak: int) -> DataFrame:
    bound = int(np.abs(queries).sum(1).max()) * peak + 1
    score = _scored(queries, query_ids, bound < _EXACT_FLOAT)
    n = len(query_ids)
    low = np.full(n, -bound, np.int64)  # the k-th best score lies in [low, low + span)
    above = np.zeros(n, np.int64)  # scores over that range
    span = 2 * bound
    width = -(-span // BINS)
    while True:

        def histogram(
            batches: Iterator[pa.RecordBatch], low=low, need=k - above, span=span, width=width
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((n, BINS), np.int64)
            for batch in batches:
                for _, scores, own in score(batch):
                    over_low = scores - low[:, None]
                    inside = (over_low >= 0) & (over_low < span) & ~own
                    cells = (over_low // width + np.arange(n)[:, None] * BINS)[inside]
                    counts += np.bincount(cells, minlength=n * BINS).reshape(n, BINS)
            higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            query, at = np.nonzero((counts > 0) & (higher < need[:, None]))
            yield pa.RecordBatch.from_pydict({"query": query, "need": need[query], "bin": at, "n": counts[query, at]})

        bins = vectors.mapInArrow(histogram, "query long, need long, bin long, n long")
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        higher = F.sum("n").over(down) - F.col("n")
        # The k-th best lies in the lowest bin that still has fewer than k scores above it.
        found = (
            bins.groupBy("query", "need", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("higher", higher)
            .where(F.col("higher") < F.col("need"))
            .groupBy("query")
            .agg(F.min("bin").alias("bin"), F.max("higher").alias("higher"))
        )
        low, above = low.copy(), above.copy()
        for row in found.collect():
            low[row.query] += row.bin * width
            above[row.query] += row.higher
        if width == 1:
            break
        span, width = width, -(-width // BINS)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, scores, own in score(batch):
                tie = (scores == low[:, None]) & ~own
                first_ties = tie & (tie.cumsum(1) <= (k - above)[:, None])
                query, at = np.nonzero(((scores > low[:, None]) & ~own) | first_ties)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[query], "vec_id": ids[at], "score": scores[query, at]}
                )

    return vectors.mapInArrow(select, "query_id long, vec_id long, score long")


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of every row that matches ``is_query``."""
    spark = rows.sparkSession
    vectors = stored(integer_vectors(rows, vec_id, vector), "vectors")
    facts = vectors.agg(
        F.max(F.size("vector")).alias("dims"), F.max(F.array_max(F.transform("vector", F.abs))).alias("peak")
    ).first()
    queries = vectors.withColumnRenamed("vec_id", vec_id).where(is_query).withColumnRenamed(vec_id, "vec_id")
    queries = stored(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    result = spark.createDataFrame([], "query_id long, vec_id long, score long")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    for i in range(blocks):
        held = queries.where(block == i).toArrow().combine_chunks()
        if not held.num_rows:
            continue
        ids = held.column("vec_id").to_numpy()
        matrix = _matrix(held.column("vector").combine_chunks(), max(facts.dims, 1))
        # Stored, so that the unfinished plan does not keep the queries of every block.
        best = stored(_block_top_k(vectors, ids, matrix, k, int(facts.peak or 0)), "best")
        result = result.unionByName(best)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return result.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
