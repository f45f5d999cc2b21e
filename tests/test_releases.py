"""CSV feeds with records of uneven length, and the changes between two releases."""

from __future__ import annotations

import os

import pytest

from dexforge.operators.releases import publish_release
from dexforge.operators.writes import TableStore

SCHEMA = "id bigint, level int, image binary"


def test_a_newer_release_replaces_the_old_one_and_logs_its_changes(spark, scratch):
    store = TableStore(spark, scratch + "/dex")
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    links = spark.createDataFrame([(1, 5)], "a bigint, b bigint")
    keys = {"t": ["id"], "links": ["a", "b"]}
    first = publish_release(store, {"t": table([(1, 1, None), (2, 1, b"x"), (3, None, None), (None, 4, None)]), "links": links}, keys)
    assert sorted(map(tuple, first.collect())) == [("links", 1, 0, 0, 0), ("t", 4, 0, 0, 0)]
    new = table([(2, 1, b"y"), (3, None, None), (4, 1, None), (None, 4, None)])
    second = publish_release(store, {"t": new, "links": links}, keys)
    assert sorted(map(tuple, second.collect())) == [("links", 0, 0, 0, 1), ("t", 1, 1, 1, 2)]
    log = spark.read.parquet(store.current()["changes"])
    assert {(r.table, r.key, r.kind) for r in log.collect()} == {
        ("t", '{"id":1}', "removed"), ("t", '{"id":2}', "changed"), ("t", '{"id":4}', "added")}
    assert {r.id for r in store.read("t").collect()} == {2, 3, 4, None}
