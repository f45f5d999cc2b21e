"""Similarity search without comparing all pairs.

``minhash_candidates`` finds near-duplicate word sets with MinHash and
banding (locality-sensitive hashing): only sets that agree on a whole band
of signature values meet in a join, and their exact Jaccard index is then
computed from the sets themselves.

``exact_knn`` finds the k nearest neighbours of every point exactly. Space is
cut into regions of a few thousand points, each handled by one task. A point
is compared with its own region, which bounds its k-th neighbour distance, and
then with the few other regions that lie within that bound. So the rows moved
grow with the number of points, not with that of the pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# --- MinHash LSH ----------------------------------------------------------------

def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard index of two arrays taken as sets; two empty sets give 1."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(inter.cast("double") / union)


def minhash_signature(word_set: Column, num_hashes: int) -> Column:
    """MinHash signature: per seeded 64-bit hash, the minimum over the set.

    Each word is hashed once; the seeded hashes are then computed from those
    64-bit values, which is cheaper than hashing the text again per seed.
    """
    seeds = F.sequence(F.lit(0), F.lit(num_hashes - 1))
    hashed = F.transform(word_set, lambda w: F.xxhash64(w))
    return F.transform(seeds, lambda i: F.array_min(
        F.transform(hashed, lambda h: F.xxhash64(i, h))))


def minhash_signatures(docs: DataFrame, keys: Sequence[str], word_set: str, num_hashes: int
                       ) -> DataFrame:
    """(keys..., __sig) per document, computed as ``num_hashes`` MIN aggregates
    over the document's exploded words (compiled to generated code, partial
    on the map side). An empty set gets a signature of NULLs."""
    words_df = docs.select(*keys, F.explode_outer(F.array_distinct(word_set)).alias("__w"))
    words_df = words_df.withColumn("__h", F.xxhash64("__w"))
    present = F.col("__w").isNotNull()
    aggs = [F.min(F.when(present, F.xxhash64(F.lit(i), F.col("__h")))).alias(f"__m{i}")
            for i in range(num_hashes)]
    per_doc = words_df.groupBy(*keys).agg(*aggs)
    return per_doc.select(*keys, F.array(*[F.col(f"__m{i}") for i in range(num_hashes)])
                          .alias("__sig"))


def minhash_candidates(docs: DataFrame, group: str, item: str, word_set: str,
                       bands: int = 20, rows: int = 5) -> DataFrame:
    """Candidate pairs (group, item_a, item_b), item_a < item_b, of sets that
    share at least one band. With 20 bands of 5 rows, a pair with Jaccard 0.8
    is found with probability above 0.999, one with 0.5 with about 0.47."""
    sig = minhash_signatures(docs, [group, item], word_set, bands * rows)
    banded = sig.select(
        group, item,
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda b: F.xxhash64(F.slice("__sig", b * rows + 1, rows))))
        .alias("__band", "__bucket"))
    left = banded.select(F.col(group), F.col(item).alias("item_a"), "__band", "__bucket")
    right = banded.select(F.col(group), F.col(item).alias("item_b"), "__band", "__bucket")
    pairs = left.join(right, [group, "__band", "__bucket"]) \
                .filter(F.col("item_a") < F.col("item_b"))
    return pairs.select(group, "item_a", "item_b").distinct()


def similar_sets(docs: DataFrame, group: str, item: str, word_set: str,
                 min_similarity: float = 0.7, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of sets in the same group with exact Jaccard >= ``min_similarity``
    among the LSH candidates."""
    cands = minhash_candidates(docs, group, item, word_set, bands, rows)
    a = docs.select(F.col(group), F.col(item).alias("item_a"), F.col(word_set).alias("__wa"))
    b = docs.select(F.col(group), F.col(item).alias("item_b"), F.col(word_set).alias("__wb"))
    scored = cands.join(a, [group, "item_a"]).join(b, [group, "item_b"]) \
                  .withColumn("similarity", jaccard(F.col("__wa"), F.col("__wb")))
    return scored.filter(F.col("similarity") >= min_similarity) \
                 .select(group, "item_a", "item_b", "similarity")


# --- exact k nearest neighbours ---------------------------------------------------

# Points of a region, sampled points per region that place the cuts, and the most of these.
REGION, PER_REGION, SAMPLE = 4_000, 50, 100_000
# Distances that a task computes at a time.
COMPARED = 2_000_000


class Regions:
    """Space cut in two again and again, each time at the median of the widest coordinate of a sample."""

    def __init__(self, sample: np.ndarray, n: int):
        # By number of the part: the coordinate and value of its cut and its two halves, or the region's number.
        self.cuts: list[tuple] = []
        self.n = 0
        self._cut(sample, n)

    def _cut(self, sample: np.ndarray, n: int) -> int:
        own = len(self.cuts)
        self.cuts.append((self.n,))
        spread = sample.var(axis=0) if len(sample) > 1 else np.zeros(1)
        j = int(spread.argmax())
        at = float(np.median(sample[:, j])) if n > 1 and spread[j] > 0 else 0.0
        low = sample[:, j] <= at if n > 1 and spread[j] > 0 else np.ones(len(sample), bool)
        if low.all() and n > 1 and spread[j] > 0:
            low = sample[:, j] < at
            at = float(sample[low, j].max())
        if low.all():
            self.n += 1
        else:
            self.cuts[own] = (j, at, self._cut(sample[low], n // 2), self._cut(sample[~low], n - n // 2))
        return own

    def home(self, x: np.ndarray) -> np.ndarray:
        """The region of each point."""
        found = np.zeros(len(x), np.int64)
        parts = [(0, np.arange(len(x)))]
        while parts:
            part, rows = parts.pop()
            if len(self.cuts[part]) == 1:
                found[rows] = self.cuts[part][0]
                continue
            j, at, low, high = self.cuts[part]
            left = x[rows, j] <= at
            parts += [(low, rows[left]), (high, rows[~left])]
        return found

    def within(self, x: np.ndarray, bound: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Regions, each with the points whose distance to it is at most their bound."""
        most = bound * bound * (1 + 1e-9)
        parts = [(0, np.arange(len(x)), np.zeros_like(x))]
        while parts:
            part, rows, away = parts.pop()
            if not len(rows):
                continue
            if len(self.cuts[part]) == 1:
                yield self.cuts[part][0], rows
                continue
            j, at, *halves = self.cuts[part]
            for half, gap in zip(halves, (x[rows, j] - at, at - x[rows, j]), strict=True):
                far = away.copy()
                far[:, j] = np.maximum(far[:, j], gap)
                near = (far * far).sum(axis=1) <= most[rows]
                parts.append((half, rows[near], far[near]))


def _nearest(ids: np.ndarray, x: np.ndarray, other: np.ndarray, y: np.ndarray, k: int,
             bound: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k nearest others of each point, within its bound if given: row, id and distance, in order."""
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    # Products tell roughly which pairs are near enough; their distances are then computed exactly.
    slack = 1e-9 * (1 + xx.max(initial=0) + yy.max(initial=0))
    step = max(1, COMPARED // max(1, len(y)))
    for first in range(0, len(x), step):
        rough = yy - 2 * (x[first : first + step] @ y.T) + xx[first : first + step, None]
        if bound is not None:
            most = bound[first : first + step] ** 2
        elif len(y) > k:  # a point itself is among the others
            most = np.partition(rough, k, axis=1)[:, k]
        else:
            most = np.full(len(rough), np.inf)
        row, at = np.nonzero(rough <= most[:, None] + slack)
        row += first
        apart = ids[row] != other[at]
        row, at = row[apart], at[apart]
        distance = np.sqrt(sum((x[row, j] - y[at, j]) ** 2 for j in range(x.shape[1])))
        by = np.lexsort((other[at], distance, row))
        row, at, distance = row[by], at[by], distance[by]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[best], other[at[best]], distance[best]


def exact_knn(points: DataFrame, id_col: str, dims: Sequence[str], k: int = 5,
              region: int = REGION) -> DataFrame:
    """Exact k nearest neighbours (Euclidean, ties by neighbour id).

    Returns (id, rank, neighbour_id, distance) with rank 1..k; a point has
    fewer rows only when fewer than k other points exist. Ids are unique
    integers; points with a NULL take no part. ``region`` is about how many
    points are compared in one group; it changes the work, not the result.

    Identical points are collapsed first: of each group of points with the
    same coordinates only the k + 1 lowest ids can ever be anybody's
    neighbours (equal distances are broken by id), so the search runs over
    those, and every other member of a large group simply gets the k lowest
    ids of its group at distance 0. A coordinate shared by a large share of
    all points therefore never produces all pairs.
    """
    xs = [f"__x{i}" for i in range(len(dims))]
    src = points.select(F.col(id_col).cast("bigint").alias("__id"),
                        *[F.col(d).cast("double").alias(x) for d, x in zip(dims, xs, strict=True)]).dropna()
    # The points are read by every pass below; materialise them once.
    ranked = src.withColumn("__r", F.row_number().over(
        Window.partitionBy(*xs).orderBy("__id"))).checkpoint()
    pts = ranked.filter(F.col("__r") <= k + 1).drop("__r")
    lowest = ranked.filter(F.col("__r") <= k).select(F.col("__id").alias("__nid"), F.col("__r").alias("__nr"), *xs)
    crowd_rows = ranked.filter(F.col("__r") > k + 1).drop("__r").join(lowest, xs).select(
        F.col("__id").alias("id"), F.col("__nr").cast("int").alias("rank"),
        F.col("__nid").alias("neighbour_id"), F.lit(0.0).alias("distance"))

    wanted = min(pts.count() // region + 1, SAMPLE // PER_REGION)
    sample = pts.orderBy(F.xxhash64("__id"), "__id").limit(wanted * PER_REGION).select(*xs).toPandas()
    regions = Regions(sample.to_numpy(float).reshape(-1, len(xs)), wanted)
    tasks = regions.n // 4 + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(region=regions.home(b[xs].to_numpy()))

    def at_home(own: pd.DataFrame) -> pd.DataFrame:
        ids, x = own["__id"].to_numpy(), own[xs].to_numpy()
        row, near, distance = map(np.concatenate, zip(*_nearest(ids, x, ids, x, k), strict=True))
        ends = np.searchsorted(row, np.arange(len(own)), "right")
        full = np.diff(ends, prepend=0) == k
        bound = np.full(len(own), np.inf)
        bound[full] = distance[ends[full] - 1]
        return own.assign(bound=bound, near=np.split(near, ends)[:-1], apart=np.split(distance, ends)[:-1])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            home = b["region"].to_numpy()
            for other, rows in regions.within(b[xs].to_numpy(), b["bound"].to_numpy()):
                rows = rows[home[rows] != other]
                if len(rows):
                    yield b.iloc[rows].assign(region=other)

    def abroad(guests: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        ids = guests["__id"].to_numpy()
        found = [(ids[row], near, distance) for row, near, distance in _nearest(
            ids, guests[xs].to_numpy(), own["__id"].to_numpy(), own[xs].to_numpy(), k, guests["bound"].to_numpy())]
        return pd.DataFrame(dict(zip(("id", "neighbour_id", "distance"), map(np.concatenate, zip(*found, strict=True)), strict=True))
                            if found else {"id": [], "neighbour_id": [], "distance": []})

    columns = "__id bigint, " + "".join(f"{x} double, " for x in xs) + "region bigint"
    placed = pts.mapInPandas(place, columns).repartition(tasks, "region")
    home = placed.groupBy("region").applyInPandas(
        at_home, f"{columns}, bound double, near array<bigint>, apart array<double>").checkpoint()
    guests = home.drop("near", "apart").mapInPandas(visits, f"{columns}, bound double").repartition(tasks, "region")
    further = guests.groupBy("region").cogroup(placed.groupBy("region")).applyInPandas(
        abroad, "id bigint, neighbour_id bigint, distance double")
    nearby = home.select(F.col("__id").alias("id"), F.explode(F.arrays_zip("near", "apart")).alias("n")) \
                 .select("id", F.col("n.near").alias("neighbour_id"), F.col("n.apart").alias("distance"))
    best = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    found = nearby.unionByName(further).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("id", F.col("rank").cast("int"), "neighbour_id", "distance").unionByName(crowd_rows)
