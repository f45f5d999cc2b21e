"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let A be the centred vectors, one row each. Every step multiplies A by a right vector and A's transpose
by the result; both products run in Spark over blocks of rows, and only sums as long as a vector come
back. The step's vectors are made orthogonal to all earlier ones. The small bidiagonal matrix of their
lengths has the singular values of A; its singular vectors give the principal components.

A left vector is as long as the table, so it is never stored: it is A times a short vector, which is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from dexforge.llm.repeats import written

#: Grid steps beyond this are no measurements; up to it, sums stay exact.
LARGEST = 2.0**45


def on_grid(vector: Column, steps: int) -> Column:
    """Each entry's grid step, counted from 0; NULL for vectors with NULL, non-finite or absurdly large entries."""
    v = vector.cast("array<double>")
    good = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / steps))
    return F.when(good, F.transform(v, lambda c: F.floor(c * steps)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def exact(x: np.ndarray, factor: int) -> np.ndarray:
    """The same whole numbers in a type that holds their products with `factor`."""
    return x if not x.size or int(np.abs(x).max()) * abs(factor) < 2**62 else x.astype(object)


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The vectors of a table of packed blocks."""
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


@lru_cache(4)
def _sums(size: int) -> list[Column]:
    """Sums of the entries of v; made once, as every step needs them."""
    return [F.sum(F.col("v")[i]) for i in range(size)]


class Rows:
    """Distinct vectors of whole numbers as a written table, with their exact sums; products with it are Spark jobs."""

    def __init__(self, vectors: DataFrame, width: int):
        """`vectors` has one column, an array of `width` bigints."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b for b in batches if b.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array([matrix(batch.column(0), width).tobytes()], pa.binary())], names=["block"])

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums, squares = 0, np.zeros(width, object), np.zeros(width, object)
            for x in blocks(batches, width):
                n += len(x)
                sums += exact(x, len(x)).sum(axis=0)
                squares += (exact(x, int(np.abs(x).max()) * len(x)) ** 2).sum(axis=0)
            values = [Decimal(int(v)) for v in (n, *sums, *squares)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38, 0))], names=["at", "v"])

        self.width = width
        self.table = written(vectors.distinct().mapInArrow(pack, "block binary"), "distinct-vectors")
        found = {r.at: int(r.v) for r in self.table.mapInArrow(total, "at int, v decimal(38,0)").groupBy("at").agg(F.sum("v").cast("decimal(38,0)").alias("v")).collect()}
        self.n = found.get(0, 0)
        self.sums = [found.get(1 + i, 0) for i in range(width)]
        self.mean = np.array([s / max(1, self.n) for s in self.sums])
        #: Summed squares of all centred entries; exact up to the last division.
        self.spread = sum(self.n * found.get(1 + width + i, 0) - s * s for i, s in enumerate(self.sums)) / max(1, self.n)

    def summed(self, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """Add up what `part` gives for every block of centred rows: `size` doubles each."""
        mean, width = self.mean, self.width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = sum((part(x - mean) for x in blocks(batches, width)), np.zeros(size))
            yield pa.RecordBatch.from_arrays([pa.array([sums])], names=["v"])

        return np.array(self.table.mapInArrow(run, "v array<double>").agg(*_sums(size)).first())

    def multiply(self, z: np.ndarray) -> tuple[float, np.ndarray]:
        """With y = A z: the squared length of y, and A'y."""

        def products(x: np.ndarray) -> np.ndarray:
            y = x @ z
            return np.append(y @ y, y @ x)

        out = self.summed(products, self.width + 1)
        return float(out[0]), out[1:]


def orthogonal(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """What is left of v outside the span of some orthonormal vectors."""
    for _ in range(2 if others else 0):  # the second time removes what rounding left
        v = v - np.array(others).T @ (np.array(others) @ v)
    return v


def principal(rows: Rows, most: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The first `most` principal components, as rows, and their variances; directions without variance are left out."""
    rng = np.random.default_rng(seed)
    right: list[np.ndarray] = []  # orthonormal v
    short: list[np.ndarray] = []  # w, of which A w is the left vector u
    images: list[np.ndarray] = []  # A'u
    diagonal, above = [], []
    step = rng.standard_normal(rows.width)
    size = float(np.sqrt(max(rows.spread, 0.0)))
    values, turned = np.zeros(0), np.zeros((0, 0))
    while size and len(right) < rows.width:
        v = orthogonal(step, right)
        v /= np.linalg.norm(v)
        # A z is A v without its parts along earlier left vectors.
        z = v.copy()
        for _ in range(2 if short else 0):
            z -= np.array(short).T @ (np.array(images) @ z)
        square, image = rows.multiply(z)
        length = float(np.sqrt(square))
        if length <= 1e-14 * size:
            length, w, image = 0.0, np.zeros_like(z), np.zeros_like(z)
        else:
            w, image = z / length, image / length
        right.append(v)
        short.append(w)
        images.append(image)
        diagonal.append(length)
        step = orthogonal(image - length * v, right)
        beyond = float(np.linalg.norm(step))
        if beyond <= 1e-14 * size:  # this start is exhausted; another finds equal variances
            beyond, step = 0.0, rng.standard_normal(rows.width)
        above.append(beyond)
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
        # Nothing outside the span of `right` has a variance above what is left of the total.
        rest = rows.spread - float(np.square(diagonal).sum() + np.square(above[:-1]).sum())
        if len(right) >= most and values[most - 1] ** 2 > 2 * rest and (beyond * np.abs(left[-1, :most])).max() <= 1e-14 * size:
            break
    kept = [i for i, s in enumerate(values[:most]) if s > 1e-12 * size]
    return (turned[kept] @ np.array(right) if kept else np.zeros((0, rows.width))), values[kept] ** 2 / max(1, rows.n)


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 16, steps: int = 64) -> DataFrame:
    """Project every vector on the principal components of all, scaled to variance 1.

    Entries are rounded down to `steps` grid steps a unit. The components are those of the distinct grid
    vectors, by falling variance. Returns per row and component: the key, component (from 1), n (distinct
    vectors), deviation (squared distance from the mean, times n squared; exact, NULL beyond a bigint),
    whitened, explained (the component's share of the total variance) and identity_error (how far the
    whitened vectors' covariance is from the identity at most).

    Left out are rows whose vector is NULL, has another length than most, or holds entries that are NULL,
    not finite or beyond 2^45 grid steps. Fewer components come back where fewer directions vary; without
    any variance there are no rows. Rows that repeat a row, or a key, are returned once each.
    """
    grid = vectors.select(F.col(key).alias("k"), on_grid(F.col(vector), steps).alias("x")).where("x is not null")
    common = grid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 0
    grid = grid.where(F.size("x") == width)
    added = _parse_datatype_string("component int, n long, deviation long, whitened double, explained double, identity_error double")
    result = StructType([grid.schema["k"], *added.fields])
    if not width:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("k", key)
    rows = Rows(grid.select("x"), width)
    axes, variances = principal(rows, components)
    if not len(axes):
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("k", key)
    scaled = (axes / np.sqrt(variances)[:, None]).T
    m = len(axes)

    def moments(x: np.ndarray) -> np.ndarray:
        t = np.column_stack([np.ones(len(x)), x @ scaled])
        return (t.T @ t).ravel()

    found = rows.summed(moments, (m + 1) ** 2).reshape(m + 1, m + 1) / rows.n
    error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(m)).max())
    explained = variances * rows.n / rows.spread
    n, sums, mean = rows.n, rows.sums, rows.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.array(sums, object)
        if max(map(abs, sums)) < 2**62:
            total = total.astype(np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, 2_000):
                batch = whole.slice(first, 2_000)
                x = matrix(batch.column(1), width)
                away = exact(x, 2 * n) * n - total
                far = (exact(away, int(np.abs(away).max()) * width) ** 2).sum(axis=1)
                far = pa.array([int(d) if d < 2**63 else None for d in far], pa.int64())
                each = pa.array(np.repeat(np.arange(len(x)), m))
                tiled = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(each), tiled(np.arange(1, m + 1), pa.int32()), tiled([n], pa.int64()).take(each), far.take(each),
                     pa.array(((x - mean) @ scaled).ravel()), tiled(explained, pa.float64()), tiled([error], pa.float64()).take(each)], names=result.names)

    return grid.mapInArrow(project, result).withColumnRenamed("k", key)
