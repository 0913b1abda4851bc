"""Whole-column text kernels for Arrow batches: words, hashes, shingles.

A batch of texts is handled as one byte array with offsets, a few megabytes at
a time, so the cost per character is that of a handful of numpy passes and the
memory of a task does not depend on the number of rows in a batch.  Hashes are
64 bits wide, depend only on the content and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTE = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: A-Z as a-z; other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = np.multiply.accumulate(np.full(1 << 16, _BASE))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of rows of about ``limit`` bytes.

    Rows ``first:last`` have their UTF-8 bytes in ``data``; row ``first + i`` is
    ``data[offsets[i]:offsets[i + 1]]``.  Null counts as empty.  A row is never
    split: one that is longer than ``limit`` comes alone.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, bounds)``: byte ranges of all words; row i has words ``bounds[i]:bounds[i + 1]``."""
    inside = WORD_BYTE[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word, equal for words that differ only in the case of A-Z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(heads, lengths)
    letters = LOWER[data[WORD_BYTE[data]]].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * _POWERS[place & 0xFFFF], heads))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(values, places, bounds)``: hashes of all runs of ``size`` words within each row.

    ``places`` are indices of first words.  A row of fewer words has one shingle of all its words.
    """
    count = np.diff(bounds)
    end, begin, here = np.repeat(bounds[1:], count), np.repeat(bounds[:-1], count), np.arange(len(hashes))
    values = hashes * _POWERS[0]
    for j in range(1, size):
        values[:-j] += np.where(here[:-j] + j < end[:-j], hashes[j:] * _POWERS[j], np.uint64(0))
    places = np.flatnonzero((here + size <= end) | (here == begin))
    return mix(values[places]), places, np.searchsorted(places, bounds)


def runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(values, places)``: hashes of all runs of ``size`` words within each row, at the same cost for any size.

    ``places`` are indices of first words.  A row of fewer words has none.
    """
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(np.full(len(hashes), _BASE)))))
    places = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(bounds[1:], np.diff(bounds)))
    return mix((sums[places + size] - sums[places]) * np.multiply.accumulate(np.full(len(hashes), _INVERSE))[places]), places


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The row number of each item, given the items' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
