"""Groups of similar texts: an exact Jaccard join on word shingles.

All shingles share one global order, rarest first, so two similar sets must
meet among the first few shingles of both. The order comes from counts over
all documents in a table of fixed size; any counts give right results, good
ones keep frequent shingles out of the way.

1. Documents with equal sets form one class, which appears once below.
2. Each class lists its first shingles; those that no other class lists go.
3. Per shared shingle, the class that has it earliest is compared with the
   others: one pair per class instead of all pairs.
4. Vertical partitioning: the global order is cut into fragments, each pair's
   overlap is counted per fragment, and the partial counts are summed.
5. Linked classes become components. Pairs that could still join two
   components are compared in the same way; pairs inside one are not needed.

No link between components is lost. Filters on set sizes, on places in the
order and on parity bits of the sets only discard pairs that cannot reach the
threshold. Classes are told apart by a 64-bit hash of their set.

Defined results: null, empty and wordless texts have no shingles and are alone
in their component; other columns are ignored; ids must be non-null longs, and
rows that repeat an id each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.shingles import shingle_hashes, small_batches
from storelens.llm.storage import bound_text_batches, stored

PERCENT = 75
FRAGMENTS = 8
MAX_BROADCAST_IDS = 4_000_000

_BUCKET_BITS = 18
_PARTS = 64
_SHORT = 8


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """Shingles of all documents per hash bucket: 2**18 counts, whatever the corpus."""
    width = (1 << _BUCKET_BITS) // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in small_batches(batches):
            for _, _, hashes in shingle_hashes(batch.column("text").to_pylist()):
                counts += np.bincount(_bucket(hashes), minlength=len(counts))
        parts = [counts[i * width : (i + 1) * width].tobytes() for i in range(_PARTS)]
        yield pa.RecordBatch.from_pydict({"part": np.arange(_PARTS), "counts": pa.array(parts, pa.binary())})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"][:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for row in rows:
        counts[row.part * width : (row.part + 1) * width] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(counts, 2**31 - 1).astype(np.int32)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _sets(texts: list[str | None], counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of every text that has shingles, its distinct hashes in the global order, and their counts."""
    for begun, owner, hashes in shingle_hashes(texts):
        often = counts[_bucket(hashes)]
        order = np.lexsort((hashes, often, owner))
        owner, hashes, often = owner[order], hashes[order], often[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        owner, hashes, often = owner[new], hashes[new], often[new]
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for first, end in zip(np.append(0, cuts), np.append(cuts, len(owner)), strict=True):
            if end > first:
                yield begun + int(owner[first]), hashes[first:end], often[first:end]


def _class_of(hashes: np.ndarray) -> int:
    """Hash of a set, whatever the order."""
    spread = hashes * (hashes >> np.uint64(32) | np.uint64(1))
    return int((spread.sum(dtype=np.uint64) ^ np.uint64(len(hashes))).view(np.int64))


def _parity(hashes: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of shingles fall on it: about as many bits as shingles, 512 at least.

    Sets differ by at least as many shingles as their bits do.
    """
    bits = 1 << max(9, len(hashes).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(doc_id, n, class, parity, short) of every document; the last three are null for an empty set.

    ``short`` is the parity folded to ``_SHORT`` longs.
    """

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, kind, parity, short = [0] * len(batch), [None] * len(batch), [None] * len(batch), [None] * len(batch)
            for i, hashes, _ in _sets(batch.column("text").to_pylist(), counts):
                n[i], kind[i], parity[i] = len(hashes), _class_of(hashes), _parity(hashes)
                short[i] = np.bitwise_xor.reduce(parity[i].reshape(-1, _SHORT))
            longs = pa.list_(pa.int64())
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(kind, pa.int64()), pa.array(parity, longs), pa.array(short, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "class", "parity", "short"])

    return docs.mapInArrow(facts, "doc_id long, n long, class long, parity array<long>, short array<long>")


def shared_shingles(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """(shingle, place, n, class) where at least two classes have the shingle among their first ones.

    Shingles that are surely frequent need no look at their other rows, so
    these are dealt by class as well and never meet in one task.
    """
    frequent = max(1000, int(counts.mean() * 4))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a partition are listed once
        for batch in small_batches(batches):
            shingle, place, size, kind, often = [], [], [], [], []
            for _, hashes, count in _sets(batch.column("text").to_pylist(), counts):
                n, own = len(hashes), _class_of(hashes)
                if own in seen:
                    continue
                seen.add(own)
                most = n - -(-percent * n // 100) + 1
                shingle.append(hashes[:most].view(np.int64))
                often.append(count[:most] >= frequent)
                place.append(np.arange(most, dtype=np.int32))
                size.append(np.full(most, n, np.int32))
                kind.append(np.full(most, own))
            if shingle:
                arrays = [pa.array(np.concatenate(x)) for x in (shingle, place, size, kind, often)]
                yield pa.RecordBatch.from_arrays(arrays, ["shingle", "place", "n", "class", "frequent"])

    listed = docs.select("text").mapInArrow(first_shingles, "shingle long, place int, n int, class long, frequent boolean")
    deal = F.when(F.col("frequent"), F.xxhash64("shingle", "class")).otherwise(F.col("shingle"))
    same = Window.partitionBy("deal")
    return (
        listed.select("shingle", "place", "n", "class", deal.alias("deal"))
        .withColumn("others", F.min("class").over(same) != F.max("class").over(same))
        .where(F.col("others") | (F.col("deal") != F.col("shingle")))
        .select("shingle", "place", "n", "class")
        .distinct()
    )


def _reachable(a: str, b: str, percent: int) -> Column:
    """Whether sets that first meet at the given places can still be similar enough."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    smaller, larger = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return ((100 + percent) * rest.cast("long") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n")).cast("long")) & (
        100 * smaller.cast("long") >= percent * larger.cast("long")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """A stored list of ids, marked for broadcast unless it is too long; then it joins by a shuffle."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _few_differences(differ: Column, n_a: str, n_b: str, percent: int) -> Column:
    return (100 + percent) * differ <= (100 - percent) * (F.col(n_a) + F.col(n_b))


def plausible_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose parity bits allow them to be similar."""
    left = classes.select(F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("bits_a"))
    right = classes.select(F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("bits_b"))
    m = F.least(F.size("bits_a"), F.size("bits_b"))

    def folded(bits: str) -> Column:
        """Sets of similar size have equally many bits, or one has twice as many; its halves are then added up."""
        halves = F.zip_with(F.slice(bits, F.lit(1), m), F.slice(bits, m + 1, m), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > m, halves).otherwise(F.col(bits))

    apart = F.zip_with(folded("bits_a"), folded("bits_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(apart, F.lit(0), lambda total, n: total + n)
    return pairs.join(left, "a").join(right, "b").where(_few_differences(differ, "n_a", "n_b", percent)).select("a", "b")


def similar_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets are similar, with overlaps counted per fragment of the global order."""
    pairs = stored(plausible_pairs(pairs, classes, percent), "plausible")
    kinds = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = stored(classes.join(kinds, "class").select("doc_id"), "wanted")
    # Only documents in some pair are read again.
    ids = broadcast_if_small(wanted)
    ranks = np.sort(counts)
    mass = np.cumsum(ranks, dtype=np.int64)
    pivots = ranks[np.searchsorted(mass, mass[-1] * np.arange(1, FRAGMENTS) // FRAGMENTS)]

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kind, fragment, size, part = [], [], [], []
            for _, hashes, count in _sets(batch.column("text").to_pylist(), counts):
                cuts = [0, *np.searchsorted(count, pivots, side="right").tolist(), len(hashes)]
                own = _class_of(hashes)
                for f in range(FRAGMENTS):
                    kind.append(own)
                    fragment.append(f)
                    size.append(len(hashes))
                    part.append(hashes[cuts[f] : cuts[f + 1]].view(np.int64))
            columns = [pa.array(kind, pa.int64()), pa.array(fragment, pa.int32()), pa.array(size, pa.int64()), pa.array(part, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["class", "fragment", "n", "shingles"])

    parts = docs.join(ids, "doc_id", "left_semi").select("text").mapInArrow(fragments, "class long, fragment int, n long, shingles array<long>")
    parts = stored(parts, "fragments")
    left = parts.select(F.col("class").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("shingles").alias("in_a"))
    right = parts.select(F.col("class").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("shingles").alias("in_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    common = partial.select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("in_a", "in_b")).alias("common"))
    # A document stored several times is read several times, so each fragment counts once.
    in_fragment = [F.coalesce(F.max(F.when(F.col("fragment") == f, F.col("common"))), F.lit(0)) for f in range(FRAGMENTS)]
    overlap = common.groupBy("a", "b", "n_a", "n_b").agg(sum(in_fragment, start=F.lit(0)).alias("both"))
    return overlap.where((100 + percent) * F.col("both") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def similarity_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links of similarity ``percent`` or more lead to."""
    bound_text_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    counts = shingle_counts(docs)
    facts = stored(describe(docs, counts), "facts")
    one = [F.first(c).alias(c) for c in ("n", "parity", "short")]
    classes = stored(facts.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("doc_id"), *one), "classes")
    listed = stored(shared_shingles(docs, counts, percent), "shingles")

    earliest = listed.groupBy("shingle").agg(F.min(F.struct("place", "n", "class")).alias("first"))
    centre = earliest.select("shingle", "first.*").alias("c")
    against = listed.alias("x").join(centre, "shingle").where(F.col("x.class") != F.col("c.class"))
    pairs = stored(against.where(_reachable("x", "c", percent)).select(*_ordered("x.class", "c.class")).distinct(), "pairs")
    links = stored(similar_pairs(docs, classes, pairs, counts, percent), "links")
    groups = connected_components(links)

    # Shingles whose classes are all in one component have nothing left to join.
    own = listed.join(groups, F.col("class") == F.col("node"), "left")
    own = own.select("shingle", "place", "n", "class", F.coalesce("component", "class").alias("component"))
    mixed = own.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("low != high").select("shingle")
    open_rows = stored(own.join(mixed, "shingle").join(classes.select("class", "short"), "class"), "open")
    x, y = open_rows.alias("x"), open_rows.alias("y")
    differ = sum(
        (F.bit_count(F.col("x.short")[i].bitwiseXOR(F.col("y.short")[i])) for i in range(_SHORT)), start=F.lit(0)
    )
    possible = _few_differences(differ, "x.n", "y.n", percent)
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
    rest = x.join(y, apart & _reachable("x", "y", percent) & possible).select(*_ordered("x.class", "y.class")).distinct()
    rest = stored(rest.join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = similar_pairs(docs, classes, rest, counts, percent)
    groups = connected_components(links.unionByName(more))

    # Classes find their component's smallest id, then documents look up their class. Both look-up tables are stored
    # first: adaptive execution splits a frequent key only where the join reads a plain exchange on either side.
    member = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("group")
    )
    smallest = stored(member.groupBy("group").agg(F.min("doc_id").alias("component_id")), "smallest")
    of_class = stored(member.join(smallest, "group").select("class", "component_id"), "components")
    return facts.join(of_class, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
