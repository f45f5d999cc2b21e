"""Whitening, ranked search and line quality against direct computations; all rows are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dexforge.llm import line_quality, ranking, whitening

VECTORS = "k long, v array<double>, n int"


def whitened(spark, rows: list) -> dict:
    out = whitening.whiten(spark.createDataFrame([(k, v, 1) for k, v in rows], VECTORS), "k", "v", components=3).collect()
    return {(r.k, r.component): r for r in out}


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    own = rng.standard_normal((40, 5)) * [3, 2, 1, 1, 0.5]
    own[30:] = own[3]
    odd = [(90, None), (91, [float("nan")] * 5), (92, [1.0, None, 0.0, 0.0, 0.0]), (93, [float("inf")] * 5), (94, [1.0]), (95, [1e30] * 5)]
    got = whitened(spark, [*enumerate(own.tolist()), *odd])
    assert {k for k, _ in got} == set(range(40)) and len(got) == 120
    x = np.floor(64 * own).astype(int)
    fit = np.unique(x, axis=0)
    away = fit - fit.mean(axis=0)
    e, axes = np.linalg.eigh(away.T @ away / len(fit))
    for c in (1, 2, 3):
        expected = (x - fit.mean(axis=0)) @ axes[:, -c] / math.sqrt(e[-c])
        mine = np.array([got[k, c].whitened for k in range(40)])
        assert np.allclose(mine * np.sign(mine @ expected), expected, atol=1e-9)
        assert math.isclose(got[0, c].explained, e[-c] / e.sum(), rel_tol=1e-9) and got[0, c].identity_error < 1e-9
    for k in (0, 35):
        assert got[k, 1].n == len(fit) and got[k, 1].deviation == ((len(fit) * x[k] - fit.sum(axis=0)) ** 2).sum()


def test_whitening_of_equal_variances_and_of_none(spark):
    corners = [[float(a), float(b), 0.0] for a in (-1, 1) for b in (-1, 1)]
    got = whitened(spark, list(enumerate(corners)))
    assert {c for _, c in got} == {1, 2} and all(math.isclose(r.explained, 0.5) for r in got.values())
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == whitened(spark, [(1, None)]) == whitened(spark, []) == {}


@pytest.mark.parametrize("cells, block", [(1_000_000, 500_000), (60, 5)])
def test_ranked_search_equals_brute_force(spark, cells, block):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choice(words[: rng.choice((8, 60))]) for _ in range(n))
    docs = [prose(rng.randrange(1, 60)) for _ in range(150)]
    docs += [docs[0]] * 12 + ["", None, "...", "W1, w1-É w2", "é_É"]
    asked = [("a", prose(20)), ("b", "w1 É"), ("c", None), ("d", "unknown"), ("e", docs[0]), ("f", "")]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [collections.Counter(find(t)) for t in docs]
    n, total = sum(map(bool, held)), sum(h.total() for h in held)
    expected = {}
    for key, text in asked:
        scores = []
        for i, h in enumerate(held):
            score = 0
            for term in set(find(text)) & set(h):
                df = sum(term in x for x in held)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * h[term] // (1000 * h[term] + 20 * (50 + 50 * h.total() * n // total)))
            scores.append((-score, i))
        expected |= {(key, r): (i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:10], 1)}
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(docs)], "id long, text string, score int").repartition(3)
    found = ranking.rank(rows, spark.createDataFrame(asked, "item string, words string"), "id", "text", "item", "words", 10, block, cells)
    assert {(r["item"], r["rank"]): (r["id"], r["score"]) for r in found.collect()} == expected
    assert ranking.rank(rows.where("id < 0"), spark.createDataFrame(asked, "item string, words string"), "id", "text", "item", "words").count() == 0


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    sizes, links = [1, 4, 2, 3], rng.standard_normal((2, 2))
    at = np.cumsum([0, *sizes])
    scores = rng.standard_normal(at[-1])
    good, pairs, total = line_quality.marginals(scores, at, links)
    expected = np.zeros((2, 2))
    for c, n in enumerate(sizes):
        own = scores[at[c] : at[c + 1]]
        weight = {y: math.exp(own @ np.array(y) + sum(links[a, b] for a, b in itertools.pairwise(y))) for y in itertools.product((0, 1), repeat=n)}
        z = sum(weight.values())
        assert math.isclose(math.log(z), total[c])
        for i in range(n):
            assert math.isclose(sum(w for y, w in weight.items() if y[i]) / z, good[at[c] + i])
        for y, w in weight.items():
            for pair in itertools.pairwise(y):
                expected[pair] += w / z
    assert np.allclose(expected, pairs)


def test_quality_is_learnt_and_scored(spark):
    rng = random.Random(6)
    prose = lambda: "\n".join(" ".join(rng.choice("the sun rose over old hills and we went home slowly".split()) for _ in range(12)) + "." for _ in range(rng.randrange(1, 6)))
    junk = lambda: "\n".join(" ".join(rng.choice(("$$$", "BUY!!", "##", "|||")) for _ in range(12)) for _ in range(rng.randrange(1, 6)))
    rows = [(i, junk() if i % 3 == 0 else prose(), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (500, None, 1), (501, "", 0), (502, "\n\n", None)], "k int, text string, label int").repartition(3)
    model = line_quality.fit(docs.where("k < 160 or k >= 500"), group_docs=40)
    got = {r.k: r.s for r in docs.select("k", line_quality.score(docs.text, model).alias("s")).collect()}
    assert all((got[k] > 0.5) == bool(label) for k, _, label in rows) and all(0 <= s <= 1 for s in got.values())
    assert got[500] == got[501]
    assert line_quality.fit(docs.where("label = 1")) is None and docs.select(line_quality.score(docs.text, None)).first()[0] == 0.5


def test_line_signs_do_not_depend_on_neighbouring_texts():
    own = ["a b\nA b!\n\nc", "", None, "x\n", "é é é", "a b\na b"]
    signs, size, at = line_quality.line_signs(pa.array(own))
    assert np.diff(at).tolist() == [4, 1, 1, 2, 1, 2] and size.sum() == sum(len((t or "").encode()) for t in own)
    for i, t in enumerate(own):
        alone, *_ = line_quality.line_signs(pa.array([t], pa.string()))
        assert np.allclose(alone, signs[at[i] : at[i + 1]])
