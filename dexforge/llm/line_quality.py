"""Quality of documents from a chain model over their lines.

A linear-chain conditional random field labels every line good or bad, from signs of the line and of the
lines around it, and from the label of the line before. Forward and backward passes give each line's
probability of being good. Their average, weighted by the lines' lengths, is the document's quality, once
it is calibrated to the documents' labels.

Only whole documents have labels, so in training all lines of a document carry its label. The training
documents are split into groups; each group trains its own model in a task, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexforge.llm.repeats import slices
from dexforge.llm.rolling import Slices, letters, mix, text_bytes, word_spans

#: Classes of bytes that are counted in every line: capitals, small letters, digits, signs of prose, other signs, and the rest.
CLASSES = np.full(256, 5)
CLASSES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
CLASSES[[*b".,;:'\"-?()"]] = 3
CLASSES[48:58], CLASSES[97:123], CLASSES[65:91] = 2, 1, 0
CLASSES[[9, 10, 11, 12, 13, 32]] = 6
SIGNS = 10
#: Longer documents are trained on as several chains.
CHAIN = 200


def line_signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of every line (one row each), the lines' lengths in bytes, and the len+1 line offsets of the texts.

    Lines end at line feeds. A text without any, even an empty one, is one line.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    doc_of_break = np.searchsorted(offsets, breaks - 1, "right") - 1
    counts = 1 + np.bincount(doc_of_break, minlength=len(texts)) if len(texts) else np.zeros(0, np.int64)
    at = np.concatenate([[0], np.cumsum(counts)])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    size = ends - starts
    kinds = CLASSES[data]
    line = np.repeat(np.arange(len(starts)), size)
    seen = np.bincount(line * 7 + kinds, minlength=7 * len(starts)).reshape(-1, 7).astype(float)
    solid = np.maximum(1, seen[:, :6].sum(axis=1))
    own = Slices(letters()[data])
    first, last, words_at = word_spans(data, starts.astype(np.int64) if len(starts) else np.zeros(1, np.int64))
    word_line = np.searchsorted(starts, first, "right") - 1
    words = np.bincount(word_line, minlength=len(starts)).astype(float)
    _, one = np.unique(own(first, last) ^ mix(word_line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(word_line[one], minlength=len(starts))
    doc = np.repeat(np.arange(len(texts)), counts)
    whole = own(starts, np.maximum(starts, ends - (data[np.maximum(ends, 1) - 1] == 10))) if len(data) else np.zeros(len(starts), np.uint64)
    _, place, n = np.unique(whole ^ mix(doc.astype(np.uint64)), return_inverse=True, return_counts=True)
    letters_seen = np.maximum(1, seen[:, 0] + seen[:, 1] + seen[:, 5])
    signs = np.column_stack([
        np.log1p(words) / 5, words == 0, seen[:, 0] / letters_seen, np.sqrt(seen[:, 2] / solid), np.sqrt(seen[:, 3] / solid), np.sqrt(seen[:, 4] / solid),
        np.log1p(solid / np.maximum(1, words)), np.log1p(words) - np.log1p(distinct), (n[place] > 1) & (words > 0), seen[:, 5] / solid])
    return signs, size, at


def around(signs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each line's signs beside those of the lines before and after it in its text, and a constant."""
    before, after = np.roll(signs, 1, axis=0), np.roll(signs, -1, axis=0)
    first, last = at[:-1][np.diff(at) > 0], at[1:][np.diff(at) > 0] - 1
    before[first], after[last] = signs[first], signs[last]
    return np.column_stack([signs, before, after, np.ones(len(signs))])


def marginals(scores: np.ndarray, at: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For chains of lines: each line's probability of being good, expected label pairs, and log normalisers.

    `scores` are log-odds of good by line; `links` the 2 x 2 log weights from a line's label to the next.
    All chains advance together, longest first.
    """
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    start, longest = at[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")  # chains longer than i
    own = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = np.zeros_like(own), np.zeros_like(own)
    joint = lambda x: np.logaddexp(x[:, 0], x[:, 1])
    for i in range(longest):
        row = start[: active[i]] + i
        ahead[row] = own[row]
        if i:
            ahead[row] += joint(ahead[row - 1][:, :, None] + links)
    for i in range(longest - 2, -1, -1):
        row = start[: active[i + 1]] + i
        back[row] = joint((links + (own[row + 1] + back[row + 1])[:, None]).transpose(0, 2, 1))
    total = joint(ahead[np.maximum(at[1:] - 1, 0)]) if len(scores) else np.zeros(len(sizes))
    every = np.repeat(total, sizes)
    good = np.exp(ahead[:, 1] + back[:, 1] - every)
    inner = np.ones(len(scores), bool)
    inner[at[:-1][sizes > 0]] = False
    to = np.flatnonzero(inner)
    pairs = np.exp(ahead[to - 1][:, :, None] + links + (own[to] + back[to])[:, None] - every[to][:, None, None]).sum(axis=0)
    return good, pairs, total


def train(x: np.ndarray, at: np.ndarray, label: np.ndarray, penalty: float = 1.0, steps: int = 120) -> np.ndarray:
    """Weights of the signs, then of the four label pairs, that fit chains whose lines all carry the chain's label."""
    sizes = np.diff(at)
    y = np.repeat(label, sizes)
    pairs_seen = np.zeros((2, 2))
    np.add.at(pairs_seen, (label, label), np.maximum(0, sizes - 1))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        scores, links = x @ w[:-4], w[-4:].reshape(2, 2)
        good, pairs, total = marginals(scores, at, links)
        value = total.sum() - scores[y == 1].sum() - (links * pairs_seen).sum() + penalty * (w @ w) / 2
        return value, np.append(x.T @ (good - y), (pairs - pairs_seen).ravel()) + penalty * w

    return lowest(loss, np.zeros(x.shape[1] + 4), steps)


def log_odds(x: np.ndarray, size: np.ndarray, at: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Log-odds of each document's average probability of good lines, weighted by their lengths."""
    good, *_ = marginals(x @ w[:-4], at, w[-4:].reshape(2, 2))
    size = np.maximum(1, size)
    share = np.clip(np.add.reduceat(good * size, at[:-1]) / np.add.reduceat(size, at[:-1]), 1e-9, 1 - 1e-9)
    return np.log(share / (1 - share))


def calibrate(odds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Offset and factor that turn such log-odds into those of the document's own label."""
    x = np.column_stack([np.ones(len(odds)), odds])

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        z = x @ w
        return np.logaddexp(0, z).sum() - z[label == 1].sum() + w @ w / 2, x.T @ (1 / (1 + np.exp(-z)) - label) + w

    return lowest(loss, np.array([0.0, 1.0]), 50)


def lowest(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, steps: int, memory: int = 10) -> np.ndarray:
    """Minimise a smooth convex function by limited-memory quasi-Newton steps."""
    value, slope = loss(w)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, parts = -slope, []
        for s, y in reversed(moves):
            parts.append((s @ way) / (s @ y))
            way = way - parts[-1] * y
        if moves:
            s, y = moves[-1]
            way = way * (s @ y) / (y @ y)
        else:
            way = way / max(1.0, np.linalg.norm(slope))
        for (s, y), part in zip(moves, reversed(parts), strict=True):
            way = way + (part - (y @ way) / (s @ y)) * s
        length = 1.0
        while True:
            new_value, new_slope = loss(w + length * way)
            if new_value <= value + 1e-4 * length * (slope @ way) or length < 1e-8:
                break
            length /= 2
        move, turn = length * way, new_slope - slope
        if new_value > value:
            break
        done = value - new_value < 1e-7 * abs(value)
        w, value, slope = w + move, new_value, new_slope
        if move @ turn > 1e-12:
            moves = [*moves[1 - memory :], (move, turn)]
        if done:
            break
    return w


def fit(labelled: DataFrame, group_docs: int = 2_500) -> list[float] | None:
    """Train on `labelled` documents: text and label (1 good, 0 bad), in groups of about `group_docs`.

    Equal texts with equal labels count once. Without both labels there is no model (None).
    """
    once = labelled.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)").select("*", F.xxhash64("text").alias("hash")).dropDuplicates(["hash", "label"])

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                found, size, at = line_signs(batch.column(0))
                found = np.column_stack([found, size])
                own = [found[a:b].astype(np.float32).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(own, pa.binary())], names=["label", "hash", "signs"])

    def learn(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("hash")  # the same sums in every run
        found = [np.frombuffer(s, np.float32).reshape(-1, SIGNS + 1) for s in own.signs]
        every, at = np.concatenate(found).astype(float), np.cumsum([0, *map(len, found)])
        x = around(every[:, :-1], at)
        chains = [(min(CHAIN, len(f) - i), y) for f, y in zip(found, own.label, strict=True) for i in range(0, len(f), CHAIN)]
        sizes, label = np.array(chains).T
        w = train(x, np.append(0, sizes.cumsum()), label)
        last = calibrate(log_odds(x, every[:, -1], at, w), own.label.to_numpy())
        return pd.DataFrame({"weights": [[*last, *w]], "n": [len(own)]})

    rows = once.mapInArrow(signs, "label int, hash long, signs binary").checkpoint()
    kinds = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return None
    groups = -(-sum(kinds.values()) // group_docs)
    # Hashes dealt by label, so that no group lacks one while there are enough.
    dealt = rows.withColumn("part", F.pmod(F.col("hash"), F.lit(groups)))
    models = dealt.groupBy("part").applyInPandas(learn, "weights array<double>, n long").toPandas()
    return np.average(np.stack(models.weights), axis=0, weights=models.n).tolist()


def score(text: Column, model: list[float] | None) -> Column:
    """Quality of every whole text, from 0 to 1. NULL and empty texts score as one empty line; without a model all score 0.5."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        out = []
        for batch in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"]), 0):
            signs, size, at = line_signs(batch.column(0))
            out.append(1 / (1 + np.exp(-weights[0] - weights[1] * log_odds(around(signs, at), size, at, weights[2:]))))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    if model is None:
        return F.lit(0.5)
    weights = np.array(model)
    return quality(text)
