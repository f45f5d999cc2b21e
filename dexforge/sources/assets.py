"""Fetching feed files and images as a distributed job.

Fetching is a side effect: every task retry fetches again, so results are
written once and read back. The manifest is repartitioned so that the
number of partitions bounds the number of concurrent requests, and the
fetch itself runs in ``mapInPandas`` over Arrow batches; file bytes never
pass through the driver. Any URL scheme that ``urllib`` reads works
(``file://``, ``http(s)://``); paths Spark can read directly are better read
with the ``binaryFile`` source.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexforge.operators.constraints import LoadError

FETCH_SCHEMA = "key string, kind string, url string, content binary, error string"
FETCH_ERRORS = (urllib.error.URLError, http.client.HTTPException, OSError, ValueError)


def _fetch(url: str, timeout: float) -> tuple[bytes | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read(), None
    except FETCH_ERRORS as exc:
        return None, f"{type(exc).__name__}: {exc}"


def _fetcher(timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents, errors = [], []
            for url in batch["url"]:
                data, err = _fetch(url, timeout) if url is not None else (None, "no url")
                contents.append(data)
                errors.append(err)
            yield pd.DataFrame({"key": batch["key"], "kind": batch["kind"], "url": batch["url"],
                                "content": contents, "error": errors})
    return run


def fetch_urls(manifest: DataFrame, concurrency: int = 32, timeout: float = 30.0) -> DataFrame:
    """Fetch every (key, kind, url) of ``manifest``; failures give NULL content
    and an error text. ``concurrency`` partitions run at once at most."""
    m = manifest.select(F.col("key").cast("string"), F.col("kind").cast("string"),
                        F.col("url").cast("string")).repartition(concurrency)
    return m.mapInPandas(_fetcher(timeout), FETCH_SCHEMA)


def file_manifest(spark: SparkSession, folders: Mapping[str, str], kind: str = "feed") -> DataFrame:
    """(key, kind, url) of every data file of some named paths, each a file or a folder of files.

    Spark lists the files without opening them and leaves out empty ones; a
    missing path stops here.
    """
    files = []
    for key, path in folders.items():
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        files.append(listed.select(F.lit(key).alias("key"), F.lit(kind).alias("kind"),
                                   F.regexp_replace("path", "^file:/(?!/)", "file:///").alias("url")))
    return reduce(DataFrame.unionByName, files)


def _block_fetcher(timeout: float, block: int):
    def blocks(row) -> Iterator[tuple]:
        part = 0
        try:
            with urllib.request.urlopen(row.url or "", timeout=timeout) as resp:
                while (data := resp.read(block)) or not part:
                    yield row.key, row.kind, row.url, part, data, None
                    part += 1
        except FETCH_ERRORS as exc:
            yield row.key, row.kind, row.url, part, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", "kind", "url", "part", "content", "error"]
        for batch in batches:
            for row in batch.itertuples():
                for found in blocks(row):
                    yield pd.DataFrame([found], columns=names)
    return run


def fetch_required(manifest: DataFrame, concurrency: int = 32, timeout: float = 30.0,
                   block: int = 16 << 20) -> DataFrame:
    """Fetch all files of a manifest; any failure aborts with ``LoadError``.

    Returns (key, kind, url, part, content): a file comes as numbered parts of
    at most ``block`` bytes, an empty one as one empty part, so a task holds one
    part of a file whatever its size. The result is checkpointed, so the files
    are fetched exactly once by the check and the caller reads the stored copy.
    """
    m = manifest.select(*[F.col(c).cast("string") for c in ("key", "kind", "url")]).repartition(concurrency)
    fetched = m.mapInPandas(_block_fetcher(timeout, block),
                            "key string, kind string, url string, part int, content binary, error string").checkpoint()
    failed = fetched.filter(F.col("error").isNotNull()).limit(1).collect()
    if failed:
        raise LoadError(f"feed fetch failed: {failed[0]['url']}: {failed[0]['error']}")
    return fetched.drop("error")


def expand_assets(keys: DataFrame, key: str, templates: Mapping[str, str]) -> DataFrame:
    """One (key, kind, url) row per key and template; ``{id}`` in a template is
    replaced by the key. A NULL key gives a NULL URL."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"),
                               F.concat(*[F.lit(part) if i % 2 == 0 else F.col(key).cast("string")
                                          for i, part in enumerate(_split_template(t))]
                                        ).alias("url"))
                      for kind, t in templates.items()])
    return keys.select(F.col(key).cast("string").alias("key"),
                       F.explode(pairs).alias("__p")).select("key", "__p.kind", "__p.url")


def _split_template(template: str) -> list[str]:
    """'a{id}b' -> ['a', '{id}', 'b'] with the literal parts at even positions."""
    before, _, after = template.partition("{id}")
    return [before, "{id}", after] if "{id}" in template else [template]


def fetch_optional(keys: DataFrame, key: str, templates: Mapping[str, str],
                   concurrency: int = 32, timeout: float = 30.0) -> DataFrame:
    """Fetch each key's assets (S6). An error or an empty body means absent:
    content is NULL. No retries beyond Spark's own task retries."""
    fetched = fetch_urls(expand_assets(keys, key, templates), concurrency, timeout)
    return fetched.withColumn("content", F.when(F.length("content") > 0, F.col("content")))


def attach_blobs(keys: DataFrame, key: str, assets: DataFrame, kinds: Mapping[str, str]
                 ) -> DataFrame:
    """One row per key with one binary column per asset kind (S7).

    ``assets`` has (key, kind, content); ``kinds`` maps kind to column name.
    A missing asset is NULL and every key keeps its row.
    """
    per_key = assets.groupBy("key").agg(*[
        F.max(F.when(F.col("kind") == k, F.col("content"))).alias(col)
        for k, col in kinds.items()])
    return keys.join(per_key, F.col(key).cast("string") == F.col("key"), "left").drop("key")
