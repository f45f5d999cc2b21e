"""Remove passages that repeat anywhere in the corpus, by windows of words.

A count-min sketch over all documents first rules out most windows: its estimates are never too low,
so no repeated window is lost. The second pass groups the remaining windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.llm import sketch
from dexforge.llm.repeats import Windows, covered, find_runs, keyed, remove, repeated_windows, written
from dexforge.llm.rolling import text_bytes


def _settle(windows: Windows):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(4).cast(pa.string()))
            items, at, *_ = windows.items(data, offsets)
            n = batch.column(2).to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            lo = np.arange(len(row)) - np.repeat(n.cumsum() - n, n)
            start = at[:-1][row] + lo
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(lo.astype(np.int32)), pa.array(items(start, start + windows.length).view(np.int64)), batch.column(3).take(take)],
                names=["gram", "run", "lo", "window", "copies"])

    def settle(pieces: DataFrame) -> DataFrame:
        each = pieces.select("gram", "run", "n", "copies", "piece").mapInArrow(explode, "gram long, run long, lo int, window long, copies long")
        often = each.groupBy("gram", "window").agg(F.sum("copies").alias("places")).where("places > 1").select("gram", "window")
        return each.where("copies = 1").join(often, ["gram", "window"]).select("gram", "run", "lo", F.col("lo").alias("hi"))

    return settle


def remove_repeated_words(docs: DataFrame, key: str, text: str = "text", length: int = 35, bits: int = 27) -> DataFrame:
    """Remove every word inside a window of `length` words that also starts anywhere else.

    Words are separated by ASCII white space and compared as they are; windows lie in one document and
    are judged on the input. Returns the key, n_words, n_removed and kept: the other words, joined by one
    space. NULL and empty texts have no words. Rows that repeat a row count as further documents.
    """
    windows = Windows(length, max(1, length // 3), True)
    source = keyed(docs, key, text)
    maybe = sketch.repeated(source.select("_text"), windows.grams, bits)
    runs = written(find_runs(source, windows, maybe), "runs")

    def strip(data: bytes, spans: list | None) -> tuple:
        words = data.split()
        if not spans:
            return len(words), 0, b" ".join(words).decode()
        gone = covered(spans, length, len(words))
        return len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode()

    return remove(source, repeated_windows(source, runs, _settle(windows)), key, strip, "n_words long, n_removed long, kept string")
