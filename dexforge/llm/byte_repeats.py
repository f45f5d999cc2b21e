"""Remove long byte strings that repeat anywhere in the corpus, by suffix arrays.

Shards of text get a suffix array by prefix doubling (each round sorts only the groups that are still
tied) and common prefixes by Kasai's rule that they shrink by at most one from a suffix to the next.
Suffixes whose neighbours share a whole window mark repeats. Texts that can't share a window never meet;
a group of texts too large for one shard is split. Each shard then settles what repeats inside it and
lists each of its distinct windows once; the sorted lists are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.llm.repeats import Windows, covered, find_runs, keyed, remove, repeated_windows, written
from dexforge.llm.rolling import Slices, letters

# Pieces of one group in a shard, and bytes sorted together.
SHARD = 2_000
TOGETHER = 2_000_000


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = padded[: len(data)] << np.uint64(56)
    for j in range(1, 8):
        out |= padded[j : j + len(data)] << np.uint64(56 - 8 * j)
    return out


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the rank of each; a suffix that ends early comes first."""
    n = len(data)
    keys = _eights(data)
    # Last first, so that of suffixes tied by zero padding the shorter ones lead.
    order = n - 1 - np.argsort(keys[::-1], kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    # The last suffixes are tied with none: they end where others go on with zero bytes.
    new |= order > n - 8
    new[1:] |= order[:-1] > n - 8
    slots = np.arange(n)
    group = np.maximum.accumulate(np.where(new, slots, 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    depth = 8
    tied = np.flatnonzero(~new | np.append(~new[1:], False))
    while len(tied):
        own = order[tied]
        key = (rank[own] << 32) | (rank[np.minimum(own + depth, n)] + 1)
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[tied] = own
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[own] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | np.append(~new[1:], False)]
        depth *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix, in order, with the one before it.

    Only suffixes whose preceding byte differs from their neighbour's are compared byte by byte; the
    others follow from the suffix one byte earlier.
    """
    n = len(data)
    before = np.where(rank > 0, order[rank - 1], -1)
    at = np.flatnonzero((before <= 0) | (np.arange(n) == 0) | (data[np.arange(n) - 1] != data[before - 1]))
    lengths = np.zeros(len(at), np.int64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = _eights(data)
    live = np.flatnonzero(before[at] >= 0)
    while len(live):
        a, b = at[live] + lengths[live], before[at[live]] + lengths[live]
        room = np.maximum(a, b) + 8 <= n
        same = room.copy()
        same[room] = eights[a[room]] == eights[b[room]]
        lengths[live[same]] += 8
        ends, live = live[~same], live[same]
        a, b = at[ends] + lengths[ends], before[at[ends]] + lengths[ends]
        open_ = np.ones(len(ends), bool)
        for j in range(8):
            open_ &= (np.maximum(a, b) + j < n) & (padded[np.minimum(a + j, n)] == padded[np.minimum(b + j, n)])
            lengths[ends] += open_
    reach = np.zeros(n, np.int64)
    reach[at] = lengths + at
    return (np.maximum.accumulate(reach) - np.arange(n))[order]


def equal_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of equal windows in some texts: piece and start of each window, and its class."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = sizes.cumsum() - sizes
    order, rank = suffix_array(data)
    same = np.cumsum(common_prefixes(data, order, rank) < length)
    piece = np.repeat(np.arange(len(pieces)), np.maximum(0, sizes - length + 1))
    start = np.arange(len(piece)) - np.repeat(np.maximum(0, sizes - length + 1).cumsum() - np.maximum(0, sizes - length + 1), np.maximum(0, sizes - length + 1))
    return piece, start, same[rank[begins[piece] + start]]


def _ranges(grams: np.ndarray, runs: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Join neighbouring windows of a run, given in order, into ranges."""
    new = np.ones(len(starts), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (grams[1:] != grams[:-1]) | (starts[1:] != starts[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)[: new.sum()]
    return pd.DataFrame({"gram": grams[new], "run": runs[new], "lo": starts[new], "hi": starts[last]})


def _settle(length: int):
    result = "gram long, run long, lo int, hi int"

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Whole groups, about TOGETHER bytes at a time."""
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            keys = batch.column("gram").to_numpy(), batch.column("part").to_numpy()
            cuts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
            if last is not None and last != (keys[0][0], keys[1][0]):
                cuts = np.append(0, cuts)
            first = 0
            for cut in cuts:
                held.append(batch.slice(first, cut - first))
                size += (cut - first) * 3 * length // 2
                first = cut
                if size >= TOGETHER:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
            held.append(batch.slice(first))
            size += (batch.num_rows - first) * 3 * length // 2
            last = keys[0][-1], keys[1][-1]
        if held:
            yield pa.Table.from_batches(held)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            if not table.num_rows:
                continue
            piece, start, same = equal_windows(table["piece"].to_pylist(), length)
            copies = table["copies"].to_numpy()
            places = np.bincount(same, copies[piece])
            good = (places[same] > 1) & (copies[piece] == 1)
            if good.any():
                grams, runs = table["gram"].to_numpy()[piece[good]], table["run"].to_numpy()[piece[good]]
                yield pa.RecordBatch.from_pandas(_ranges(grams, runs, start[good]).astype({"lo": "int32", "hi": "int32"}), preserve_index=False)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats inside a shard, as ranges, and one sorted list of its distinct windows per range of hashes."""
        for table in shards(batches):
            if not table.num_rows:
                continue
            texts, parts = table["piece"].to_pylist(), table["parts"].to_numpy()
            piece, start, same = equal_windows(texts, length)
            copies, grams, runs = (table[c].to_numpy()[piece] for c in ("copies", "gram", "run"))
            places = np.bincount(same, copies).astype(np.int64)[same]
            good = (places > 1) & (copies == 1)
            if good.any():
                ranges = _ranges(grams[good], runs[good], start[good])
                yield pa.RecordBatch.from_arrays([pa.array(ranges[f.name], f.type) if f.name in ranges else pa.nulls(len(ranges), f.type) for f in lists], schema=lists)
            one = np.unique(same, return_index=True)[1]
            sizes = np.array([len(p) for p in texts])
            at = (sizes.cumsum() - sizes)[piece[one]] + start[one]
            hashes = Slices(letters()[np.frombuffer(b"".join(texts), np.uint8)])(at, at + length)
            places, grams, runs, start = places[one], grams[one], runs[one], start[one]
            bucket = (hashes % parts[piece[one]].astype(np.uint64)).astype(np.int64)
            by = np.lexsort((hashes, bucket, grams))
            cuts = np.flatnonzero((grams[by][1:] != grams[by][:-1]) | (bucket[by][1:] != bucket[by][:-1])) + 1
            rows = [{"gram": int(grams[b[0]]), "bucket": int(bucket[b[0]]), "windows": hashes[b].astype("u8").tobytes(), "runs": runs[b].astype("i8").tobytes(),
                     "starts": start[b].astype("i4").tobytes(), "places": places[b].astype("i8").tobytes()} for b in np.split(by, cuts)]
            yield pa.RecordBatch.from_pylist(rows, lists)

    lists = pa.schema([("gram", pa.int64()), ("run", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32()), ("bucket", pa.int64()),
                       *((c, pa.binary()) for c in ("windows", "runs", "starts", "places"))])

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        """Windows that stand once in their own shard, but also in another."""
        join = lambda c, k: np.frombuffer(b"".join(pdf[c]), k)
        windows, runs, starts, places = join("windows", "u8"), join("runs", "i8"), join("starts", "i4"), join("places", "i8")
        ordered = np.sort(windows, kind="stable")
        shards = np.searchsorted(ordered, windows, "right") - np.searchsorted(ordered, windows, "left")
        good = np.flatnonzero((shards > 1) & (places == 1))
        good = good[np.lexsort((starts[good], runs[good]))]
        if not len(good):
            return pd.DataFrame({"gram": [], "run": [], "lo": [], "hi": []})
        return _ranges(np.full(len(good), pdf.gram.iloc[0]), runs[good], starts[good])

    def settle(pieces: DataFrame) -> DataFrame:
        dealt = pieces.withColumn("parts", F.ceil(F.col("kinds") / SHARD)).withColumn("part", F.pmod("run", "parts"))
        ready = lambda df: df.repartition("gram", "part").sortWithinPartitions("gram", "part")
        small = ready(dealt.where("parts = 1")).mapInArrow(alone, result)
        large = written(ready(dealt.where("parts > 1")).mapInArrow(
            listed, "gram long, run long, lo int, hi int, bucket long, windows binary, runs binary, starts binary, places binary"), "lists")
        inside = large.where("windows IS NULL").select("gram", "run", "lo", "hi")
        return small.unionByName(inside).unionByName(large.where("windows IS NOT NULL").groupBy("gram", "bucket").applyInPandas(merged, result))

    return settle


def remove_repeated_bytes(docs: DataFrame, key: str, text: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte inside a string of `length` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, NULL as empty; strings lie in one document and are judged on the input.
    Returns the key, n_bytes, n_removed, n_spans (removed stretches) and kept (the other bytes; a character
    may be cut). Rows that repeat a row count as further documents.
    """
    windows = Windows(length, max(1, length // 2), False)
    source = keyed(docs, key, text)
    runs = written(find_runs(source, windows), "runs")

    def strip(data: bytes, spans: list | None) -> tuple:
        if not spans:
            return len(data), 0, 0, data
        gone = covered(spans, length, len(data))
        starts = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(data), int(gone.sum()), starts, np.frombuffer(data, np.uint8)[~gone].tobytes()

    return remove(source, repeated_windows(source, runs, _settle(length)), key, strip, "n_bytes long, n_removed long, n_spans long, kept binary")
