"""64-bit hashes of word shingles, computed for many texts at once with numpy.

Letters A-Z are lower-cased and words are runs of anything but space and the
control characters 9 to 13. A text's set holds its distinct runs of ``SIZE``
words; a shorter text has its whole word sequence as one element, and a text
without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SIZE = 5
_CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(5)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.cumprod(np.full(SIZE, _STEP, np.uint64))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that keep a worker's Python objects few."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in a byte array."""
    at = np.flatnonzero(_IS_WORD[raw])
    if not len(at):
        return np.empty(0, np.uint64), at
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lengths = np.diff(first, append=len(at))
    inside = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    return _mixed(np.add.reduceat(_BYTE[raw[at]] * powers[inside], first)), at[first]


def shingle_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: index of its first text, owner of every shingle, its hash; repeats included."""
    held: list[bytes] = []
    size = begun = 0
    for i, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= _CHUNK_BYTES or i == len(texts) - 1:
            yield begun, *_chunk_shingles(held)
            begun, size, held = i + 1, 0, []


def _chunk_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, starts = _word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, starts, side="right")
    full = max(0, len(words) - SIZE + 1)
    hashes = np.zeros(full, np.uint64)
    for j in range(SIZE):
        hashes += words[j : j + full] * _PLACE[j]
    same = owner[:full] == owner[SIZE - 1 :][:full]
    owners, hashes = owner[:full][same], _mixed(hashes[same])
    # Texts of fewer words than a shingle.
    counts = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SIZE))
    if len(short):
        first = (np.cumsum(counts) - counts)[short]
        whole = counts[short].astype(np.uint64)
        for j in range(SIZE - 1):
            there = counts[short] > j
            whole[there] += words[first[there] + j] * _PLACE[j]
        owners, hashes = np.append(owners, short), np.append(hashes, _mixed(whole))
    return owners, hashes
