"""Find the stretches of text that occur more than once anywhere in a corpus.

A window is a fixed number of consecutive items (bytes or words) of one text. Windows are handled in
runs that share their smallest gram, so equal windows always meet in one group wherever they stand.
Equal runs are counted first; only where runs of a group differ must their windows be compared, and
that is what the two operators built on this do in their own ways.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from dexforge.llm.keys import KEY, keyed
from dexforge.llm.rolling import Slices, anchors, letters, text_bytes, word_spans
from dexforge.session import new_work_dir


# A key with more than one in FREQUENT of all rows is dealt to several parts. There are fewer than FREQUENT such keys.
FREQUENT = 1_000


@dataclass(frozen=True)
class Windows:
    """Windows of `length` items and the grams that group them; items are bytes or, with `words`, words."""

    length: int
    gram: int
    words: bool

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Slices, np.ndarray, np.ndarray, np.ndarray]:
        """Item hashes, item offsets of the texts, and the byte where each item begins and ends."""
        own = Slices(letters()[data])
        if not self.words:
            return own, offsets, np.arange(len(data) + 1), np.arange(1, len(data) + 2)
        begins, ends, at = word_spans(data, offsets)
        return Slices(own(begins, ends)), at, begins, ends

    def grams(self, batch: pa.RecordBatch) -> np.ndarray:
        """The grams that group the windows of the texts in a batch's first column."""
        items, offsets, *_ = self.items(*text_bytes(batch.column(0)))
        return anchors(items.every(self.gram), offsets, self.length, self.gram)[2]


def slices(batch: pa.RecordBatch, column: int, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about `most` bytes of text, which keeps numpy's arrays small."""
    sizes = np.diff(text_bytes(batch.column(column))[1]).cumsum()
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + most)))
        yield batch.slice(first, last - first)
        first = last


def find_runs(source: DataFrame, windows: Windows, keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Runs of windows: the key, first window `at`, number `n`, `gram`, `run` hash, and first and last byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2):
                items, offsets, begins, ends = windows.items(*text_bytes(batch.column(2)))
                starts, n, grams = anchors(items.every(windows.gram), offsets, windows.length, windows.gram)
                if keep:
                    good = keep(grams)
                    starts, n, grams = starts[good], n[good], grams[good]
                if not len(starts):
                    continue
                last = starts + n + windows.length - 1
                doc = np.searchsorted(offsets, starts, "right") - 1
                texts = text_bytes(batch.column(2))[1][doc]
                columns = [(starts - offsets[doc]).astype(np.int32), n.astype(np.int32), grams.view(np.int64), items(starts, last).view(np.int64),
                           (begins[starts] - texts).astype(np.int32), (ends[last - 1] - texts).astype(np.int32)]
                at = pa.array(doc)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, columns)], names=schema.names)

    schema = StructType([*source.select(*KEY).schema.fields, *_parse_datatype_string("at int, n int, gram long, run long, first int, last int").fields])
    return source.select(*KEY, "_text").mapInArrow(run, schema)


def repeated_windows(source: DataFrame, runs: DataFrame, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The repeated windows of each document, as _spans: an array of (lo, hi) window numbers.

    `runs` is a written table. `settle` gets the distinct runs of all groups that have several, with
    columns gram, run, n, copies, kinds and piece (their text), and returns the windows that also occur
    in another place: gram, run, lo, hi.
    """
    group = ["gram", "run", "n"]
    spark = runs.sparkSession
    folder = new_work_dir(spark, "repeats")
    runs.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1").write.parquet(f"{folder}/grams")
    again = spark.read.parquet(f"{folder}/grams")
    total = runs.count()
    grams = _frequent(again, ["gram"], "places", total)
    one = F.min(F.struct(*KEY, "at", "first", "last")).alias("one")
    shared = _dealt(runs, grams, ["gram"], *KEY, "at").join(_everywhere(again, grams, ["gram"]), ["gram", "part"], "left_semi")
    shared.groupBy(*group).agg(F.count("*").alias("copies"), one).write.parquet(f"{folder}/runs")
    counted = spark.read.parquet(f"{folder}/runs")
    kinds = counted.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_runs = _dealt(counted, grams, ["gram"], "run").join(_everywhere(kinds, grams, ["gram"]), ["gram", "part"]).select(F.col("one._id"), F.col("one._hash"), F.struct(*group, "copies", "kinds", "one.first", "one.last").alias("r"))
    wanted = open_runs.groupBy(*KEY).agg(F.collect_list("r").alias("rs"))
    _pieces(source.join(wanted, KEY)).write.parquet(f"{folder}/pieces")
    settled = settle(spark.read.parquet(f"{folder}/pieces"))
    whole = counted.where("copies > 1").select("gram", "run", F.lit(0).alias("lo"), (F.col("n") - 1).alias("hi"))
    same = _frequent(counted, ["gram", "run"], "copies", total)
    found = _everywhere(whole.unionByName(settled), same, ["gram", "run"])
    spans = _dealt(runs, same, ["gram", "run"], *KEY, "at").join(found, ["gram", "run", "part"]).select(*KEY, F.struct((F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi")).alias("hi")).alias("s"))
    return spans.groupBy(*KEY).agg(F.collect_list("s").alias("_spans"))


def _frequent(counts: DataFrame, key: list[str], count: str, total: int) -> DataFrame:
    """Keys with a large share of `total` rows, and the number of parts to deal each to; fewer than FREQUENT rows."""
    return counts.where(F.col(count) > total // FREQUENT).select(*key, F.ceil(F.col(count) * FREQUENT / max(1, total)).alias("parts"))


def _dealt(rows: DataFrame, frequent: DataFrame, key: list[str], *by: str) -> DataFrame:
    """Deal the rows of frequent keys to parts by the columns `by`; all others are in part 0."""
    return rows.join(F.broadcast(frequent), key, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64(*by), "parts"), F.lit(0))).drop("parts")


def _everywhere(rows: DataFrame, frequent: DataFrame, key: list[str]) -> DataFrame:
    """Repeat each row for every part that its key is dealt to."""
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    return rows.join(F.broadcast(frequent), key, "left").withColumn("part", F.explode(parts)).drop("parts")


def _pieces(rows: DataFrame) -> DataFrame:
    """The text of each wanted run."""
    parts = rows.select(F.col("_text").cast("binary").alias("t"), "rs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
                data, out = text.as_py(), pa.RecordBatch.from_struct_array(wanted.values)
                pieces = [data[a:b] for a, b in zip(out["first"].to_pylist(), out["last"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(out[c] for c in names[:-1]), pa.array(pieces, pa.binary())], names=names)

    names = ["gram", "run", "n", "copies", "kinds", "piece"]
    return parts.mapInArrow(cut, "gram long, run long, n int, copies long, kinds long, piece binary")


def covered(spans: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Mark the items inside any of the repeated windows."""
    steps = np.zeros(size + 1, np.int32)
    for s in spans or ():
        steps[s["lo"]] += 1
        steps[s["hi"] + length] -= 1
    return steps.cumsum()[:-1] > 0


def remove(source: DataFrame, found: DataFrame, key: str, strip: Callable[[bytes, list | None], tuple], result: str) -> DataFrame:
    """Apply `strip` (text, spans) to every document; returns the key and the columns of `result`."""
    kinds = _parse_datatype_string(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for whole in batches:
            for first in range(0, whole.num_rows, 200):
                batch = whole.slice(first, 200)
                rows = [strip((t.as_py() or b""), s.as_py()) for t, s in zip(batch.column(1), batch.column(2), strict=True)]
                columns = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*rows, strict=True), kinds.fields, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, *kinds.names])

    all_rows = source.join(found, KEY, "left").select(F.col("_key").alias(key), F.col("_text").cast("binary"), "_spans")
    return all_rows.mapInArrow(run, StructType([all_rows.schema[0], *kinds.fields]))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


