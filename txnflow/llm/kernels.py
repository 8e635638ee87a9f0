"""Vectorised text kernels on Arrow string columns.

The kernels work on the UTF-8 bytes of a whole column at once, so that the
Python code inside a Spark task loops over documents at most, never over
words or characters. All hashes are fixed 64-bit functions of the bytes:
equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time: the working arrays take about 40 bytes for
# each byte of text.
SLICE_BYTES = 2 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LINE_FEED = np.arange(256) == 0x0A

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240603)
BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit counts."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows (first, end) of about ``size`` bytes, one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end
        first = end


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first byte of every word: a longest run of bytes that
    ``breaks`` doesn't mark, ASCII white space by default. Words never cross
    rows."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), starts
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, BASE))
    codes = BYTE_CODE[data]
    codes *= powers[place]
    codes[~inside] = 0
    hashes = mix(np.add.reduceat(codes, starts))
    return hashes, np.searchsorted(offsets, starts, "right") - 1, starts


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring word hashes."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, np.uint64(size))
    for k in range(size):
        out = out * BASE + hashes[k : k + count]
    return mix(out)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``size`` words,
    A-Z lower-cased. A row with fewer words has its whole sequence as the one
    element; a row without words has none."""
    data, offsets = text_bytes(column)
    for first, end in slices(offsets):
        own = offsets[first : end + 1] - offsets[first]
        hashes, rows, _ = words(LOWER[data[offsets[first] : offsets[end]]], own)
        bounds = np.searchsorted(rows, np.arange(end - first + 1))
        runs = windows(hashes, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                keep = np.empty(len(found), bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            else:
                yield windows(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)
