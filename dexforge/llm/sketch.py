"""A count-min sketch of 64-bit values over a whole table, kept as the cells that were hit often enough.

Each task sketches its own rows; the partition sketches are summed slice by slice, each slice in one
task that reads them as a stream. What reaches the driver is one bit per cell, a fixed size. A value
that occurs twice is always estimated as repeated; some single values are too, more of them when
the table holds far more values than there are cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 256
# Values that a task sketches at a time.
HELD = 500_000
# Bytes of a finished sketch that are fetched at once.
FETCHED = 16_000_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((values * np.uint64(FACTORS[row])) >> np.uint64(64 - bits)).astype(np.int64)


class Repeated:
    """Tells which values are estimated to occur at least so many times, twice by default."""

    def __init__(self, shared, bits: int, depth: int):
        self.shared, self.bits, self.depth = shared, bits, depth

    def _flag(self, flags: np.ndarray, values: np.ndarray, row: int) -> np.ndarray:
        at = cells(values, row, self.bits)
        return (flags[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), bool)
        for row, flags in enumerate(self.shared.value[: self.depth]):
            found &= self._flag(flags, values, row)
        return found

    def often(self, values: np.ndarray) -> np.ndarray:
        """Which values are estimated to reach the higher count that the sketch was made with."""
        return self._flag(self.shared.value[self.depth], values, 0)

    def release(self) -> None:
        """Free the sketch everywhere, once all tables that use it are written."""
        self.shared.destroy()
        self.shared = None  # functions that refer to this object would keep the driver's copy


def repeated(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], bits: int = 27, depth: int = 2, times: int = 2, often: int = 0) -> Repeated:
    """Sketch the values that `values` finds in every batch of the rows.

    The result tells which of them occur at least `times` times and, if `often` is set, which at least
    `often` times; both counts are at most 255.
    """
    width = 1 << (bits - SLICES.bit_length() + 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            own = np.concatenate(held)
            for row in range(depth):
                at = np.sort(cells(own, row, bits))
                cuts = np.searchsorted(at, np.arange(SLICES + 1) * width)
                parts = [(at[a:b] % width).astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES, dtype=np.int32) + row * SLICES), pa.array(parts, pa.binary())], names=["slice", "cells"])

        held, n = [], 0
        for whole in batches:
            for first in range(0, whole.num_rows, 200):
                held.append(values(whole.slice(first, 200)))
                n += len(held[-1])
                if n > HELD:
                    yield from flush(held)
                    held, n = [], 0
        if n:
            yield from flush(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for number in np.unique(numbers).tolist():
                own = b"".join(batch.column(1).filter(pa.array(numbers == number)).to_pylist())
                total = np.bincount(np.frombuffer(own, np.uint32), minlength=width) + sums.get(number, 0)
                sums[number] = np.minimum(total, max(times, often)).astype(np.uint8)
        for number, x in sums.items():
            marks = [(number, x >= times)]
            if often and number < SLICES:
                marks.append((number + depth * SLICES, x >= often))
            numbers, flags = zip(*((at, np.packbits(m, bitorder="little").tobytes()) for at, m in marks), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(flags, pa.binary())], names=["slice", "flags"])

    merged = rows.mapInArrow(sketch, "slice int, cells binary").repartition("slice").mapInArrow(merge, "slice int, flags binary").persist(StorageLevel.DISK_ONLY)
    merged.count()
    flags = np.zeros((depth + (often > 0), (1 << bits) // 8), np.uint8)
    # The iterator runs one job per partition, so the slices are merged before, side by side, and fetched in a few large parts.
    for r in merged.coalesce(1 + flags.nbytes // FETCHED).toLocalIterator():
        row, at = divmod(r.slice, SLICES)
        flags[row, at * width // 8 : (at + 1) * width // 8] = np.frombuffer(r.flags, np.uint8)
    merged.unpersist()
    return Repeated(rows.sparkSession.sparkContext.broadcast(flags), bits, depth)


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Rows whose key, a bigint without NULLs, is not in the written table `gone` of distinct keys.

    Only rows whose key is in a bitmap of `gone` are joined with it, so the others, with all their text,
    are not moved.
    """
    bits = min(28, max(16, gone.count().bit_length() + 4))
    found = repeated(gone.select(key), lambda batch: batch.column(0).to_numpy().view(np.uint64), bits, 1, times=1)

    @F.pandas_udf("boolean")
    def maybe(keys: pd.Series) -> pd.Series:
        return pd.Series(found(keys.to_numpy(np.int64).view(np.uint64)))

    return rows.where(~maybe(key)).unionByName(rows.where(maybe(key)).join(gone, key, "left_anti"))
