"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of random-hyperplane bits and keeps the strings sorted. A
query descends to its longest matching prefix in every tree, then all trees ascend together, one bit
at a time, each step adding the vectors that share the shorter prefix. It stops once a neighbour as
near as the k-th best found would have been met with the wanted probability. Clustered vectors stop
early; vectors without near neighbours are searched more widely.

Spark deals the index rows to shards and the queries to blocks; each task searches one shard for one
block and returns k rows a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


def usable(vector: str) -> Column:
    """True for vectors with finite components only that are not all zero."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one shard's vectors, for several trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS))
        self.trees = trees
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, 0)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, BITS)
        return bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def ranges(self, codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree, where the strings that share its first `depth` bits lie."""
        low = codes >> np.uint64(BITS - depth) << np.uint64(BITS - depth)
        high = low + np.uint64((1 << (BITS - depth)) - 1)
        left, right = np.empty(codes.shape, np.int64), np.empty(codes.shape, np.int64)
        for t in range(self.trees):
            left[:, t] = np.searchsorted(self.sorted[:, t], low[:, t], "left")
            right[:, t] = np.searchsorted(self.sorted[:, t], high[:, t], "right")
        return left, right


def search(index: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, trees: int, surety: float, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, ids and cosines of the k nearest found, nearest first, ties to the smaller id."""
    lengths = np.sqrt((index * index).sum(axis=1))
    unit = index / lengths[:, None]
    own = np.sqrt((queries * queries).sum(axis=1))
    forest = Forest(unit, trees, seed)
    codes = forest.codes(queries / own[:, None])
    levels = {}
    for q in range(len(queries)):
        seen = np.zeros(len(index), bool)
        cosines = np.full(len(index), -2.0)
        # Levels with few strings settle nothing; start where a tree's prefix holds about k vectors.
        depth = min(BITS, max(1, math.ceil(math.log2(max(2, len(index) / k)))))
        while True:
            if depth not in levels:
                levels[depth] = forest.ranges(codes, depth) if depth else None
            if depth:
                left, right = levels[depth]
                new = np.zeros(len(index), bool)
                for t in range(trees):
                    new[forest.order[left[q, t] : right[q, t], t]] = True
                new &= ~seen
            else:
                new = ~seen
            rows = np.flatnonzero(new)
            cosines[rows] = unit[rows] @ (queries[q] / own[q])
            seen |= new
            if not depth:
                break
            if np.count_nonzero(seen) >= min(k, len(index)):
                worst = np.partition(cosines, len(index) - min(k, len(index)))[len(index) - min(k, len(index))]
                same = 1 - math.acos(min(1.0, max(-1.0, worst))) / math.pi
                if (1 - same**depth) ** trees <= 1 - surety:
                    break
            depth -= 1
        near = np.flatnonzero(cosines >= np.partition(cosines, max(0, len(index) - k))[max(0, len(index) - k)] - 1e-9)
        near = near[cosines[near] > -2]
        # Exact measure, summed in one order for every row, so that equal vectors tie.
        exact = (index[near] * queries[q]).sum(axis=1) / (lengths[near] * own[q])
        best = np.lexsort((ids[near], -exact))[:k]
        yield q, ids[near][best], exact[best]


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, trees: int = 24, surety: float = 0.97,
            shard_rows: int = 50_000, block_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """The k nearest index rows of every query by cosine: query_id, rank, <key>, score.

    A query's own key is never its neighbour. Fewer candidates than k are all returned. NULL or zero
    vectors and those with NULL or non-finite components take no part, as neighbours or as queries;
    nor do NULL keys. All vectors need one length. Of equal vectors only the k + 1 smallest keys are
    compared, since ties go to the smaller key; the result is the same.
    """
    as_double = F.col(vector).cast("array<double>").alias("v")
    rows = index.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), as_double)
    asked = queries.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), as_double).distinct()
    place = Window.partitionBy("v").orderBy("id")
    rows = rows.distinct().withColumn("r", F.row_number().over(place)).where(F.col("r") <= k + 1).drop("r")
    n_rows, n_asked = rows.count(), asked.count()
    shards, blocks = max(1, math.ceil(n_rows / shard_rows)), max(1, math.ceil(n_asked / block_rows))
    deal = lambda df, n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    left = rows.withColumn("shard", deal(rows, shards, 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("block", deal(asked, blocks, 2)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def run(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(others):
            ids = others.id.to_numpy()
            for q, near, cosines in search(np.stack(own.v.to_numpy()), own.id.to_numpy(), np.stack(others.v.to_numpy()), k + 1, trees, surety, seed):
                keep = near != ids[q]
                parts.append(pd.DataFrame({"query_id": ids[q], "id": near[keep][:k], "score": cosines[keep][:k]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(run, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
