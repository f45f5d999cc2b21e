"""Ranked lexical search with K2-treaps.

The documents of a shard and the terms of the searches span a grid; a cell holds what its term adds to the
document's score. A compressed quadtree over this grid keeps, for every quarter that is not empty, the
largest value inside. A search descends the rows of all its terms together, from the whole range of
documents to single ones: the sum of the largest values bounds what any document of a range can score, the
most promising ranges go first, and ranges that can't reach the best found so far are dropped.

Scores are whole numbers, so they don't depend on the order of addition or on how documents are dealt out.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from dexforge.llm.repeats import slices, written
from dexforge.llm.rolling import Slices, letters, text_bytes, word_spans
from dexforge.session import new_work_dir

#: Bytes between terms: ASCII signs, spaces and control characters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
ONES = np.array([bin(i).count("1") for i in range(16)], np.int32)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and the len+1 term offsets of the texts. A-Z count as lower case."""
    data, offsets = text_bytes(texts)
    table = letters()
    table[65:91] = table[97:123]
    begins, ends, at = word_spans(data, offsets, BETWEEN)
    return Slices(table[data])(begins, ends), at


def impact(tf: np.ndarray, words: np.ndarray, weight: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What terms add to scores: by occurrences, the documents' lengths in words, and the terms' weights."""
    return weight * (1_000_000_000 * tf // (1_000 * tf + 20 * (50 + 50 * words * docs // total)))


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before each bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """Quadtree over a grid of terms by documents. Node 0 is the empty quarter, node 1 the whole grid."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, ids: np.ndarray):
        """`ids` gives the documents of the columns; equal scores go to the smaller id."""
        self.height = max(1, int(max(row.max(), len(ids) - 1)).bit_length())
        code = (_spread(row) << np.uint64(1)) | _spread(column)
        by = np.argsort(code)
        code, value = code[by], value[by]
        levels = [(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64), value)]
        for _ in range(self.height):
            up = code >> np.uint64(2)
            first = np.flatnonzero(np.append(True, up[1:] != up[:-1]))
            value = np.maximum.reduceat(value, first)
            levels.append((np.bitwise_or.reduceat(np.uint8(1) << (code & np.uint64(3)).astype(np.uint8), first), first, value))
            code = up[first]
        levels.reverse()
        starts = np.cumsum([1, *(len(level[0]) for level in levels)])
        self.quarters = np.concatenate([[0], *(level[0] for level in levels)]).astype(np.uint8)
        self.below = np.concatenate([[0], *(level[1] + start for level, start in zip(levels, starts[1:], strict=True))]).astype(np.int32)
        self.largest = np.concatenate([[0], *(level[2] for level in levels)])
        self.ids = ids
        least = np.full(1 << self.height, np.iinfo(np.int64).max)
        least[: len(ids)] = ids
        self.least = [least]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))
        self.least.reverse()

    def search(self, rows: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the documents found before and those here: scores and ids, best first."""
        heap = [(-math.inf, 0, 0, np.zeros(1, np.int64), np.ones((1, len(rows)), np.int32), np.full(1, np.iinfo(np.int64).max))]
        pushed = 0
        while heap:
            top, _, level, column, node, bound = heapq.heappop(heap)
            if len(scores) == k:
                if -top < scores[-1]:
                    break
                good = (bound > scores[-1]) | (bound == scores[-1]) & (self.least[level][column] < ids[-1])
                column, node = column[good], node[good]
                if not len(column):
                    continue
            # Both halves of every range: in each row, the quarter that holds it.
            level += 1
            side = (rows >> (self.height - level) & 1).astype(np.uint8) * 2
            quarter = np.stack([side, side + 1])[None]
            have = self.quarters[node][:, None]
            node = np.where(have >> quarter & 1, self.below[node][:, None] + ONES[have & ((1 << quarter) - 1)], 0).reshape(-1, len(rows))
            column = (column[:, None] * 2 + np.arange(2)).ravel()
            bound = self.largest[node].sum(axis=1)
            order = np.argsort(-bound)
            order = order[: np.count_nonzero(bound)]
            if level == self.height:
                scores, ids = np.append(scores, bound[order]), np.append(ids, self.ids[column[order]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                continue
            for first in range(0, len(order), batch):
                own = order[first : first + batch]
                pushed += 1
                heapq.heappush(heap, (-int(bound[own[0]]), pushed, level, column[own], node[own], bound[own]))
        return scores, ids


def _counted(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Per document: id, number of terms, and which of the known terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                found, at = terms(batch.column(1))
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                met = np.flatnonzero(known[place] == found)
                doc = np.searchsorted(at, met, "right") - 1
                key, n = np.unique(doc * len(known) + place[met], return_counts=True)
                cuts = np.searchsorted(key, np.arange(batch.num_rows + 1) * len(known))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), lists(key % len(known)), lists(n)], names=["id", "words", "terms", "tf"])

    return docs.mapInArrow(run, "id long, words long, terms array<int>, tf array<int>")


def _statistics(counted: DataFrame, known: int) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all terms with repeats, and how many documents hold each known term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(known + 2, np.int64)
        for batch in batches:
            words = batch.column(1).to_numpy()
            out[:2] += np.count_nonzero(words), words.sum()
            out[2:] += np.bincount(batch.column(2).flatten().to_numpy(), minlength=known)
        at = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(out[at])], names=["at", "n"])

    total = np.zeros(known + 2, np.int64)
    for r in counted.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator():
        total[r.at] = r.n
    return int(total[0]), int(total[1]), total[2:]


def _search(counted: DataFrame, shared, k: int, cells: int) -> DataFrame:
    """The k best documents of each search among the rows of a task: search (its number), id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight, docs, total = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(wanted)

        def look(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            row, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            if not len(row):
                return
            ids, words = table["id"].to_numpy(), table["words"].to_numpy()
            doc = np.repeat(np.arange(len(ids)), sizes)
            value = impact(tf, words[doc], weight[row], docs, total)
            # Documents alike in their commonest term, mostly of one language, lie side by side.
            cuts = (sizes.cumsum() - sizes)[sizes > 0]
            common = np.zeros(len(ids), np.int64)
            common[sizes > 0] = np.maximum.reduceat(tf << 32 | row, cuts) & 0xFFFFFFFF
            order = np.lexsort((words, common))
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            tree = Treap(row, place[doc], value, ids[order])
            for i, rows in enumerate(wanted):
                if len(rows):
                    best[i] = tree.search(rows, k, *best[i])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= cells:
                look(held)
                held, size = [], 0
        if held:
            look(held)
        for i, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)], names=["search", "id", "score"])

    return counted.mapInArrow(run, "search int, id long, score long")


def _blocks(searches: DataFrame, most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and distinct term hashes of the searches, about `most` terms at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = terms(batch.column(1))
            own = [np.unique(found[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["key", "terms"])

    keys, sets, size = [], [], 0
    for r in searches.mapInArrow(run, StructType([searches.schema["key"], *_parse_datatype_string("terms array<long>").fields])).toLocalIterator():
        keys.append(r.key)
        sets.append(np.array(r.terms, np.int64).view(np.uint64))
        size += len(r.terms)
        if size >= most:
            yield keys, sets
            keys, sets, size = [], [], 0
    if keys:
        yield keys, sets


def rank(docs: DataFrame, searches: DataFrame, doc_key: str, doc_text: str, key: str, text: str, k: int = 50,
         block_terms: int = 500_000, shard_cells: int = 1_000_000) -> DataFrame:
    """The k best documents for every search text: <key>, rank (from 1), <doc_key>, score.

    A term is a run of ASCII letters, digits and any other characters beyond ASCII; A-Z count as lower case.
    With N documents that have terms, of which df hold a term, it weighs floor(1000 ln((2N+2)/(2df+1))). It
    adds to a document's score that weight times 10^9 tf / (1000 tf + 20 m), rounded down, where tf counts it
    there and m is 50 + 50 times the document's length over the average, rounded down. Only scores above 0
    are returned; ties go to the smaller id.

    NULL and empty texts have no terms. Rows that repeat a document count as further ones. Documents with a
    NULL id count in the statistics but are never found. Searches are taken in blocks of about `block_terms`
    terms, which bounds what is sent to every task; a shard's grid has about `shard_cells` cells in use.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_key).cast("long").alias("id"), F.col(doc_text).alias("_text"))
    asked = searches.select(F.col(key).alias("key"), F.col(text).alias("_text"))
    folder = new_work_dir(spark, "ranking")
    made = []
    for keys, sets in _blocks(asked, block_terms):
        known = np.unique(np.concatenate(sets))
        if not len(known):
            continue
        counted = written(_counted(source, known), "counted-terms")
        n, total, df = _statistics(counted, len(known))
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()])
        shared = spark.sparkContext.broadcast(([np.searchsorted(known, s) for s in sets], weight, n, total))
        found = _search(counted.where("id is not null"), shared, k, shard_cells)
        order = lambda *by: Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        # Every task sends up to k rows a search; they are thinned out in two steps.
        thin = found.withColumn("r", F.row_number().over(order("search", F.pmod(F.xxhash64("id"), F.lit(16))))).where(F.col("r") <= k)
        ranked = thin.withColumn("rank", F.row_number().over(order("search"))).where(F.col("rank") <= k)
        labels = spark.createDataFrame(list(enumerate(keys)), f"search int, key {asked.schema['key'].dataType.simpleString()}")
        made.append(f"{folder}/{len(made)}")
        ranked.join(labels, "search").select("key", "rank", "id", "score").write.parquet(made[-1])
        shared.destroy()
    result = asked.select("key", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).schema
    rows = spark.read.schema(result).parquet(*made) if made else spark.createDataFrame([], result)
    return rows.select(F.col("key").alias(key), "rank", F.col("id").alias(doc_key), "score")
