"""Vectorised word, shingle and n-gram hashes over Arrow string columns.

All functions work on the UTF-8 bytes of a run of rows at once, so a task's
memory depends on the run (about ``RUN_BYTES``, or one longer text), not on
the number of rows, and no Python code runs per word.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, RUN_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 2 * RUN_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of at most ``limit`` bytes.

    Yields (first row, bytes, offsets); row i of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``.  A longer text is a run of its own;
    nulls are empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = (np.frombuffer(column.buffers()[2], dtype=np.uint8)
            if column.buffers()[2] is not None else np.zeros(0, np.uint8))
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark reuses Python workers for later stages and jobs; without this each
    keeps the most that any operator once needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """A task's rows in batches of at most ``rows``; gives memory back at the end of the task."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    del batches
    release_memory()


def slices(column: pa.Array, limit: int = 4 * RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into (first row, rows) of at most ``limit`` bytes, or one longer text.

    Work that copies whole columns then holds copies of a slice, not of a batch.
    """
    for first, _, offsets in runs(column, limit):
        yield first, column.slice(first, len(offsets) - 1)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; ``span_hashes`` reads any substring's from them."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of bytes[start:end] for each pair; equal substrings give equal hashes."""
    return mix((prefixes[ends] - prefixes[starts]) * powers(BASE_INVERSE, len(prefixes))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word in text order, number of words of each row)."""
    n_rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n_rows, np.int64)
    data = LOWER[data]
    inside = ~SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # a row starts here
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return span_hashes(prefix_hashes(data), starts, ends), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, number of them in each row).

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the row's end
    place = np.repeat(counts, counts) - left
    total = np.zeros(len(words), dtype=np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    factors = powers(BASE, size + 1)[1:]
    for j in range(size):
        total += np.where(left > j, padded[j:j + len(words)], np.uint64(0)) * factors[j]
    keep = (left >= size) | (place == 0)
    return mix(total[keep]), np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
