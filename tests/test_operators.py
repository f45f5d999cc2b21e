"""Generic operators: first-wins inserts, backfills, ordering, chains, kNN, LSH."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from dexforge.operators import relational as R
from dexforge.operators.constraints import check_foreign_key, check_domain, check_not_null
from dexforge.operators.graph import resolve_chains
from dexforge.operators.similarity import exact_knn, jaccard, similar_sets
from dexforge.operators.writes import insert_ignore, update_from


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_insert_ignore_keeps_existing_and_first_batch_row(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    batch = spark.createDataFrame([(1, "new", 0), (2, "b1", 5), (2, "b0", 1)],
                                  "k int, v string, pos int")
    merged = insert_ignore(target, batch, ["k"], [F.col("pos")])
    assert rows(merged, "k", "v") == [(1, "old"), (2, "b0")]
    again = insert_ignore(merged, batch, ["k"], [F.col("pos")])
    assert rows(again, "k", "v") == rows(merged, "k", "v")


def test_update_from_writes_matched_null_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    source = spark.createDataFrame([(1, None)], "id int, name string")
    out = update_from(target, source, "id", "id", {"name": "name"})
    assert rows(out, "id", "name") == [(1, None), (2, "b")]


def test_top_k_puts_nulls_first(spark):
    df = spark.createDataFrame([(1, 300), (2, None), (3, 500)], "id int, t int")
    assert [r["t"] for r in R.top_k(df, "t", 3, ["id"]).collect()] == [None, 500, 300]
    assert [r["t"] for r in R.top_k(df, "t", 3, ["id"], nulls_first=False).collect()] == \
        [500, 300, None]


def test_sort_by_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "x int")
    assert [r["x"] for r in R.sort_by(df, ["x"]).collect()] == [1, 2, None]


def test_pivot_measures_total_is_null_without_values(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 7, 5)], "k int, a int, m int")
    out = R.pivot_measures(df, "k", "a", {1: "x", 2: "y"}, {"m": ""}, ("m", "total"))
    assert rows(out, "k", "x", "y", "total") == [(1, 10, 20, 30), (2, None, None, None)]


def test_with_row_numbers_is_global_and_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(13)
    out = R.with_row_numbers(df, [F.col("v")])
    assert rows(out, "line", "v") == [(i + 1, i) for i in range(1000)]


def test_constraint_finders(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, p int")
    parent = spark.createDataFrame([(10,)], "id int")
    assert rows(check_foreign_key(child, "p", parent, "id"), "id") == [(3,)]
    assert rows(check_not_null(child, ["p"]), "id") == [(2,)]
    slots = spark.createDataFrame([(1,), (3,), (None,)], "slot int")
    assert rows(check_domain(slots, F.col("slot").isin(1, 2)), "slot") == [(3,)]


def test_resolve_chains_roots_broken_cycles_and_long_chains(spark):
    n = 300
    data = [(i, i - 1 if i > 0 else None) for i in range(n)]       # one chain of 300
    data += [(1000, 1001), (1001, 1000), (1002, 1000)]               # a cycle and its tail
    data += [(2000, 2999), (2001, 2000)]                             # parent missing
    data += [(3000, None)]
    nodes = spark.createDataFrame(data, "id bigint, parent bigint")
    out = {r["id"]: r for r in resolve_chains(nodes).collect()}
    assert out[n - 1]["root_id"] == 0 and out[n - 1]["depth"] == n - 1
    assert out[0]["depth"] == 0
    assert {out[i]["status"] for i in (1000, 1001, 1002)} == {"cycle"}
    assert out[1002]["root_id"] is None and out[1002]["depth"] is None
    assert out[2001]["status"] == "broken" and out[2001]["missing_id"] == 2999
    assert out[3000]["status"] == "root"


def test_exact_knn_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, *[rnd.randint(0, 20) for _ in range(6)]) for i in range(400)]
    pts += [(1000 + i, 500, 500, 500, 500, 500, 500) for i in range(3)]   # far, tied cluster
    pts += [(2000 + i, 7, 7, 7, 7, 7, 7) for i in range(60)]              # many copies
    df = spark.createDataFrame(pts, "id bigint, a int, b int, c int, d int, e int, f int")
    got = rows(exact_knn(df, "id", list("abcdef"), k=5), "id", "rank", "neighbour_id")
    want = []
    for p in pts:
        dists = sorted((math.dist(p[1:], q[1:]), q[0]) for q in pts if q[0] != p[0])
        want += [(p[0], r + 1, qid) for r, (_, qid) in enumerate(dists[:5])]
    assert got == sorted(want)


def test_exact_knn_over_many_regions(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(80, 30, (3_000, 6)).round()
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(x.tolist())], ["id", *"abcdef"])
    got = exact_knn(points, "id", list("abcdef"), k=5, region=200)
    found = {(r.id, r["rank"]): (r.neighbour_id, r.distance) for r in got.collect()}
    for i, p in enumerate(x):
        apart = np.sqrt(((x - p) ** 2).sum(axis=1))
        apart[i] = np.inf
        assert [found[i, r + 1] for r in range(5)] == [(j, apart[j]) for j in np.lexsort((np.arange(len(x)), apart))[:5].tolist()]
    assert len(found) == 15_000


def test_similar_sets_finds_near_copies_and_exact_jaccard(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    docs = []
    for g in range(40):
        base = rnd.sample(vocab, 30)
        docs.append((g, 0, base))
        docs.append((g, 1, base[:28] + ["x1", "x2"]))          # Jaccard 28/32
        docs.append((g, 2, rnd.sample(vocab, 30)))             # unrelated
    docs.append((99, 0, []))
    docs.append((99, 1, []))                                   # two empty sets: 1.0
    df = spark.createDataFrame(docs, "g int, item int, words array<string>")
    out = similar_sets(df, "g", "item", "words", min_similarity=0.7)
    got = {(r["g"], r["item_a"], r["item_b"]): r["similarity"] for r in out.collect()}
    truth = {}
    for g, items in itertools.groupby(sorted(docs), key=lambda d: d[0]):
        for (_, a, wa), (_, b, wb) in itertools.combinations(list(items), 2):
            sa, sb = set(wa), set(wb)
            j = 1.0 if not (sa | sb) else len(sa & sb) / len(sa | sb)
            truth[(g, a, b)] = j
    assert all(abs(truth[k] - v) < 1e-12 and v >= 0.7 for k, v in got.items())
    high = [k for k, j in truth.items() if j >= 0.8]
    assert sum(k in got for k in high) >= 0.95 * len(high)
    assert got[(99, 0, 1)] == 1.0


def test_jaccard_expression(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c"])], "x array<string>, y array<string>")
    assert df.select(jaccard(F.col("x"), F.col("y"))).first()[0] == 1 / 3


def test_apply_defaults_fills_only_absent_columns(spark):
    from dexforge.operators.constraints import apply_defaults
    df = spark.createDataFrame([(1, None)], "id int, is_default boolean")
    out = apply_defaults(df, {"is_default": True, "effort": 0},
                         {"is_default": "boolean", "effort": "int"})
    assert out.first().asDict() == {"id": 1, "is_default": None, "effort": 0}


def test_blank_to_null_and_filters(spark):
    from dexforge.functions.columns import blank_to_null
    df = spark.createDataFrame([(1, ""), (2, " "), (3, None), (4, "x")], "id int, v string")
    assert rows(df.select("id", blank_to_null("v").alias("v")).filter("v IS NULL"), "id") == \
        [(1,), (3,)]
    assert rows(R.filter_present(df, "v"), "id") == [(2,), (4,)]
    assert rows(R.filter_equals(df, v="x", id=4), "id") == [(4,)]
    assert R.filter_equals(df, v=None).count() == 0
    assert R.count_where(df, F.col("v") == "").first()[0] == 1
    assert R.count_where(df.limit(0), F.lit(True)).first()[0] == 0
    assert R.preview(df, 2).count() == 2


def test_lookups_keep_rows_and_slots_become_columns(spark):
    forms = spark.createDataFrame([(1, 10, 20), (2, None, 99)], "id int, a int, b int")
    dim = spark.createDataFrame([(10, "ten"), (20, "twenty")], "id int, label string")
    out = R.lookup_roles(forms, dim, "id", "label", {"first": "a", "second": "b"})
    assert rows(out, "id", "first", "second") == [(1, "ten", "twenty"), (2, None, None)]
    bridge = spark.createDataFrame([(1, 1, "fire"), (1, 2, "rock"), (2, 1, "ice")],
                                   "pid int, slot int, t string")
    wide = R.join_slots(forms, bridge, "id", "pid", "slot", "t", {1: "type1", 2: "type2"})
    assert rows(wide, "id", "type1", "type2") == [(1, "fire", "rock"), (2, "ice", None)]


def test_insert_select_conforms_to_a_schema(spark):
    from dexforge.operators.writes import insert_select
    df = spark.createDataFrame([("7", "x")], "a string, b string")
    out = insert_select(df, [("a", "int"), ("name", "string"), ("b", "string")])
    assert out.dtypes == [("a", "int"), ("name", "string"), ("b", "string")]
    assert tuple(out.first()) == (7, None, "x")
