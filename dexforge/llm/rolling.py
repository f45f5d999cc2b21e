"""Rolling hashes and sampled anchors over the texts of one Arrow batch.

Everything here is plain numpy inside one task; Spark does the partitioning. A polynomial hash
modulo 2**64 has an odd base, which has an inverse, so the hash of any slice comes from two prefix
sums. Slices that start at different places are then comparable.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(4)
def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(n: int, base: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; sizes are rounded up so that batches share them."""
    return _powers(1 << max(16, int(n).bit_length()), base)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Slices:
    """Hashes of slices of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self.inverse = powers(len(values) + 1, pow(base, -1, 1 << 64))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values) + 1, base)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all slices of this length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def letters(seed: int = 1) -> np.ndarray:
    """A fixed 64-bit value for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1) * np.uint64(BASE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the len+1 offsets of the texts; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the len+1 word offsets of the texts.

    `between` marks the byte values that separate words, by default ASCII white space.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends_at = inside[:-1].copy()
    ends_at &= ~inside[1:] | begins[1:]
    return starts, np.flatnonzero(ends_at) + 1, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, by start."""
    if len(values) < width:
        return values[:0]
    low, have = values, 1
    while 2 * have <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    rest = width - have
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def anchors(grams: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of `length` items by their smallest gram of `gram` items.

    `grams` holds the gram hash at each item; `offsets` the item offsets of the texts. Returns, for
    each run of windows that share an anchor gram, the first window start, the number of windows and
    the anchor's hash. No window crosses a text. Equal windows have equal anchors wherever they stand.
    """
    low = sliding_min(grams, length - gram + 1)
    sizes = np.diff(offsets)
    fits = np.zeros(len(low) + 1, np.int32)
    whole = sizes >= length
    np.add.at(fits, offsets[:-1][whole], 1)
    np.add.at(fits, offsets[1:][whole] - length + 1, -1)
    inside = np.cumsum(fits[:-1]).astype(bool)
    new = inside.copy()
    # A run ends where the smallest gram changes or drops out, so that it has one anchor only.
    new[1:] &= (low[1:] != low[:-1]) | (grams[: len(low) - 1] == low[:-1]) | ~inside[:-1]
    first = offsets[:-1][whole]
    new[first] = True
    starts = np.flatnonzero(new)
    if not len(starts):
        return starts, starts, grams[:0]
    last = np.zeros(len(low) + 1, bool)
    last[:-1] = inside
    edge = last[:-1] & (~last[1:] | np.append(new[1:], True))
    return starts, np.flatnonzero(edge) - starts + 1, low[starts]
