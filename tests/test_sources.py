"""CSV feeds, id lists, asset fetching and versioned publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dexforge.operators.constraints import LoadError
from dexforge.operators.writes import TableStore, publish_batch
from dexforge.sources.assets import attach_blobs, fetch_optional, fetch_required, file_manifest
from dexforge.sources.keylist import export_keys, read_keys


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_id_list_round_trip(spark, scratch):
    ids = spark.createDataFrame([(5,), (1,), (3,), (3,), (None,)], "id bigint")
    path = os.path.join(scratch, "ids")
    assert export_keys(ids, "id", path) == 3
    extra = write(os.path.join(path, "part-extra.txt"), "\n   \n  9 \n")
    assert os.path.exists(extra)
    got = [tuple(r) for r in read_keys(spark, path, "pokemon_id").orderBy("line").collect()]
    assert got == [(1, 1), (2, 3), (3, 5), (4, 9)]


def test_fetch_optional_treats_missing_and_empty_as_absent(spark, scratch):
    os.makedirs(os.path.join(scratch, "shiny"))
    with open(os.path.join(scratch, "1.png"), "wb") as fh:
        fh.write(b"\x89PNG-front")
    open(os.path.join(scratch, "shiny", "1.png"), "wb").close()
    keys = spark.createDataFrame([(1,)], "id bigint")
    root = "file://" + scratch + "/"
    kinds = {"front_default": root + "{id}.png", "front_shiny": root + "shiny/{id}.png",
             "back_default": root + "back/{id}.png"}
    assets = fetch_optional(keys, "id", kinds, concurrency=2)
    row = attach_blobs(keys, "id", assets, {k: k for k in kinds}).first()
    assert bytes(row["front_default"]) == b"\x89PNG-front"
    assert row["front_shiny"] is None and row["back_default"] is None


def test_fetch_required_aborts_on_missing_file(spark, scratch):
    write(os.path.join(scratch, "a.csv"), "x\n")
    manifest = spark.createDataFrame(
        [("a", "feed", "file://" + scratch + "/a.csv"), ("b", "feed", "file://" + scratch + "/b.csv")],
        "key string, kind string, url string")
    with pytest.raises(LoadError):
        fetch_required(manifest, concurrency=2)


def test_folders_are_fetched_file_by_file_in_parts(spark, scratch):
    os.makedirs(os.path.join(scratch, "feed", "day"))
    texts = {"one.csv": "a;b\n1;2\n", "feed/part-0": "0123456789", "feed/day/part-1": "x", "feed/part-2": ""}
    for name, text in texts.items():
        write(os.path.join(scratch, name), text)
    manifest = file_manifest(spark, {"one": scratch + "/one.csv", "many": scratch + "/feed"})
    # Listings leave empty files out; named ones are fetched like any other.
    empty = spark.createDataFrame([("many", "feed", f"file://{scratch}/feed/part-2")], manifest.schema)
    parts = fetch_required(manifest.unionByName(empty), concurrency=3, block=4).collect()
    assert max(len(r["content"]) for r in parts) == 4
    got = {}
    for r in sorted(parts, key=lambda r: r["part"]):
        name = r["url"].removeprefix("file://" + scratch + "/")
        assert r["key"] == ("one" if name == "one.csv" else "many")
        got[name] = got.get(name, "") + bytes(r["content"]).decode()
    assert got == texts


def test_publish_is_atomic_and_keeps_old_version_on_failure(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    publish_batch(store, {"t": spark.createDataFrame([(1,)], "x int")})
    bad = spark.createDataFrame([("a",)], "x string").select(
        F.col("x").cast("int").alias("x"))                      # fails under ANSI casts
    with pytest.raises(Exception):
        publish_batch(store, {"t": bad})
    assert [r["x"] for r in store.read("t").collect()] == [1]
    publish_batch(store, {"t": spark.createDataFrame([(2,)], "x int")})
    assert [r["x"] for r in store.read("t").collect()] == [2]
