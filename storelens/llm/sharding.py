"""Shards of nearly equal bytes, cut by histogram sort.

Rows are ordered by a 64-bit key: the hash of the text in the upper bits, the
hash of the row's id in the lower ones. Copies of a text are therefore
neighbours and stay in one shard, unless a text has so many copies that equal
shards must cut between them.

The cuts come from counting, not from sampling: each pass counts the exact
bytes between candidate keys in every partition, adds the counts up, and
narrows the range of every cut, until all cuts are within tolerance. Only
these counts (``PROBES`` per cut) reach the driver. Then the rows are exchanged
once, into cells of bounded size, and numbered; exact row counts of the
cells make the numbers of a shard gapless.

Defined results: null texts form one group; rows equal in id and text are
neighbours in either order; with fewer rows than shards some shards stay
empty. Input columns named like the results (shard, slot) are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import stored

CELLS = 32  # per shard, or more where they would exceed CELL_BYTES
CELL_BYTES = 1 << 32
PROBES = 16
TOLERANCE = 0.001  # of a shard's bytes
_ID_BITS = 24
_LOWEST, _END = -(2**63), 2**63


def sort_key(group: Column, row_id: Column) -> Column:
    """Upper 40 bits: hash of ``group``; lower 24 bits: hash of ``row_id``."""
    low = 2**_ID_BITS - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(low)))


def sizes_between(keys: DataFrame, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows in each gap of the sorted ``bounds`` (the first gap lies below them all)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            gap = np.searchsorted(bounds, batch.column("key").to_numpy(), side="right")
            np.add.at(size, gap, batch.column("size").to_numpy())
            rows += np.bincount(gap, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"gap": used, "size": size[used], "rows": rows[used]})

    counted = keys.mapInArrow(count, "gap long, size long, rows long").groupBy("gap")
    size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
    for r in counted.agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r.gap], rows[r.gap] = r["size"], r["rows"]
    return size, rows


def find_cuts(keys: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Keys that cut ``keys`` (key, size) into ``parts`` runs of equal bytes, each within ``tolerance`` bytes."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / parts for i in range(1, parts)]
    ranges = [(_LOWEST, 0, _END, total) for _ in targets]  # key and bytes below it, at either end
    while True:
        probes: set[int] = set()
        for target, (low, below, high, upto) in zip(targets, ranges, strict=True):
            if min(target - below, upto - target) <= tolerance or high - low <= 1:
                continue
            step = max(1, (high - low) // (PROBES + 1))
            if high - low > 2**_ID_BITS:  # try the ends of whole groups first
                step = -(-step >> _ID_BITS << _ID_BITS) or 1
                low = low >> _ID_BITS << _ID_BITS
            probes.update(p for p in range(low + step, high, step))
        if not probes:
            break
        bounds = np.array(sorted(probes), np.int64)
        under = np.cumsum(sizes_between(keys, bounds)[0])[:-1]  # bytes below each probe
        for i, (target, over) in enumerate(zip(targets, np.searchsorted(under, targets, side="right"), strict=True)):
            low, below, high, upto = ranges[i]
            if over > 0 and bounds[over - 1] > low:
                low, below = int(bounds[over - 1]), int(under[over - 1])
            if over < len(bounds) and bounds[over] < high:
                high, upto = int(bounds[over]), int(under[over])
            ranges[i] = (low, below, high, upto)
    return [low if t - below <= upto - t else high for t, (low, below, high, upto) in zip(targets, ranges, strict=True)]


def shard_rows(rows: DataFrame, shards: int, size: str, key: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` names a long column of bytes, ``key`` a long column made by
    ``sort_key``; both stay in the result.
    """
    keys = stored(rows.select(F.col(key).alias("key"), F.col(size).alias("size")), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = find_cuts(keys, shards, TOLERANCE * total / shards)
    # Cells only spread the numbering over tasks, so their cuts may be rough.
    cells = shards * max(CELLS, total // shards // CELL_BYTES)
    inner = find_cuts(keys, cells, total / cells / 4)
    bounds = np.unique(np.clip(np.array(cuts + inner, dtype=object), _LOWEST, _END - 1).astype(np.int64))
    _, counts = sizes_between(keys, bounds)
    shard_of_cell = np.searchsorted(np.array([c for c in cuts if c < _END], np.int64), np.append(_LOWEST, bounds), side="right")
    before = np.cumsum(counts) - counts
    first_of_shard = before[np.searchsorted(shard_of_cell, shard_of_cell, side="left")]

    @F.pandas_udf("long")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.searchsorted(bounds, batch.to_numpy(), side="right"))

    starts = rows.sparkSession.createDataFrame(
        [(i, int(s), int(b - f)) for i, (s, b, f) in enumerate(zip(shard_of_cell, before, first_of_shard, strict=True))],
        "_cell long, shard int, _start long",
    )
    in_cell = F.row_number().over(Window.partitionBy("_cell").orderBy(key)) - 1
    return (
        rows.drop("shard", "slot")
        .withColumn("_cell", cell_of(F.col(key)))
        .withColumn("_in_cell", in_cell)
        .join(F.broadcast(starts), "_cell")
        .withColumn("slot", F.col("_start") + F.col("_in_cell"))
        .drop("_cell", "_start", "_in_cell")
    )
