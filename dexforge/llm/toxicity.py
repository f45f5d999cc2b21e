"""Toxicity scores from a weighted lexicon.

The lexicon is learnt from labelled documents: every word and every word beginning gets the
log-odds with which it marks toxic documents, counted over the training documents by Spark. Scoring
folds look-alike letters and digits ("іd10t" reads "idiot"), finds all lexicon entries with one
Aho-Corasick pass per text, ignores hits inside exception phrases, and normalises by length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones.
LOOKALIKES = str.maketrans({
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "ԁ": "d", "ɡ": "g", "һ": "h", "ӏ": "l", "к": "k", "м": "m", "т": "t", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
})
# Digits and signs written for letters; they count as letters only beside one.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
BESIDE_LETTER = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")
# Harmless phrases around words that insult elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "class clown fish", "clown fish", "sore loser rule")


def fold(text: str) -> str:
    """Lower-case, replace look-alike letters, then digits between letters."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    return BESIDE_LETTER.sub(lambda m: "".join(DIGITS[c] for c in m[0]), text)


def terms(text: str | None) -> list[str]:
    """Distinct lexicon candidates of a text: beginnings of 4 to 8 letters, and whole words ending in '$'."""
    found = set()
    for word in set(WORD.findall(fold(text or ""))):
        found.add(word + "$")
        found.update(word[:k] for k in range(4, min(len(word), 9)))
    return list(found)


def count_terms(labelled: DataFrame, wanted=None) -> DataFrame:
    """Documents per (term, part, toxic); `wanted` is a broadcast set of the only terms to count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only, counts = wanted and wanted.value, Counter()

        def rows() -> pa.RecordBatch:
            columns = [[k[i] for k in counts] for i in range(3)] + [list(counts.values())]
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["term", "part", "toxic", "n"])

        for batch in batches:
            for text, part, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = terms(text)
                counts.update((t, part, toxic) for t in (found if only is None else only.intersection(found)))
                if len(counts) > 500_000:
                    yield rows()
                    counts.clear()
        yield rows()

    summed = labelled.select("text", "part", "toxic").mapInArrow(run, "term string, part int, toxic int, n long")
    return summed.groupBy("term", "part", "toxic").agg(F.sum("n").alias("n"))


def weighted(counts: DataFrame, totals: dict[tuple[int, int], int], parts: tuple[int, ...], least: float = 1.5) -> dict[str, float]:
    """Log-odds of the terms that mark toxic texts of some parts, of `least` or more.

    Both counts are first moved a standard deviation towards no effect, so rare terms weigh less.
    Spark weighs the terms; only the lexicon comes back.
    """
    docs = [sum(totals.get((part, toxic), 0) for part in parts) for toxic in (0, 1)]
    if not all(docs):
        return {}
    seen = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("n"))), F.lit(0)).cast("double")
    terms = counts.where(F.col("part").isin(*parts)).groupBy("term").agg(seen(1).alias("bad"), seen(0).alias("good")).where("bad >= 2")
    weight = F.ln((F.col("bad") - F.sqrt("bad")) / docs[1]) - F.ln((F.col("good") + F.sqrt("good") + 1) / docs[0])
    found = terms.select("term", weight.alias("weight")).where(F.col("weight") >= least).toArrow()
    return dict(zip(found["term"].to_pylist(), found["weight"].to_pylist(), strict=True))


class Matcher:
    """Finds lexicon entries in folded texts; entries match at the start of a word."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            word = term.removesuffix("$")
            whole = term.endswith("$")
            start, end = self.automaton.get(word, (0.0, 0.0))[:2] if word in self.automaton else (0.0, 0.0)
            self.automaton.add_word(word, (start, max(end, weight), len(word)) if whole else (max(start, weight), end, len(word)))
        if len(self.automaton):
            self.automaton.make_automaton()
        self.exceptions = re.compile(r"\b(?:" + "|".join(map(re.escape, exceptions)) + r")\b") if exceptions else None

    def weigh(self, text: str | None) -> tuple[float, float, int]:
        """Summed weight, heaviest weight and number of words; a word counts with its heaviest entry."""
        text = fold(text or "")
        words = len(text.split())
        if not len(self.automaton):
            return 0.0, 0.0, words
        best: dict[int, float] = {}
        for last, (start_weight, word_weight, length) in self.automaton.iter(text):
            first = last - length + 1
            if first and text[first - 1].isalpha():
                continue
            ends = last + 1 == len(text) or not text[last + 1].isalpha()
            weight = max(start_weight, word_weight) if ends else start_weight
            if weight > best.get(first, 0.0):
                best[first] = weight
        if best and self.exceptions:
            for m in self.exceptions.finditer(text):
                for first in [k for k in best if m.start() <= k < m.end()]:
                    del best[first]
        return sum(best.values()), max(best.values(), default=0.0), words


@lru_cache(2)
def _matcher(lexicon: tuple, exceptions: tuple[str, ...]) -> Matcher:
    return Matcher(dict(lexicon), exceptions)


def weigh(text: Column, lexicon, exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """Two features per text: log of the summed weight, and that sum against the length in words.

    `lexicon` is a broadcast of sorted (term, weight) pairs.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        matcher = _matcher(lexicon.value, exceptions)
        out = []
        for t in texts:
            total, most, words = matcher.weigh(t)
            out.append([math.log1p(total), most, 10 * total / (words + 10)])
        return pd.Series(out)

    return features(text)


def fit(labelled: DataFrame) -> tuple[dict[str, float], list[float]]:
    """Learn the lexicon and calibrate the score; `labelled` has text, toxic (0 or 1) and part (0 or 1).

    The calibration sees part 1 through a lexicon of part 0 alone, as new texts are seen; the returned
    lexicon is of both parts. Its terms are held by two toxic documents at least, so its size is bounded
    by that of the labelled sample. Equal texts count once. Without both kinds of label the lexicon is
    empty and every text scores low.
    """
    spark = labelled.sparkSession
    once = labelled.select("text", F.col("part").cast("int"), F.col("toxic").cast("int")).dropna().dropDuplicates(["text"]).checkpoint()
    totals = {(r.part, r.toxic): r.n for r in once.groupBy("part", "toxic").agg(F.count("*").alias("n")).collect()}
    common = count_terms(once.where("toxic = 1")).groupBy("term").agg(F.sum("n").alias("n")).where("n >= 2").select("term").toArrow()
    wanted = spark.sparkContext.broadcast(frozenset(common["term"].to_pylist()))
    counts = count_terms(once, wanted).checkpoint()
    wanted.destroy()
    trial = weighted(counts, totals, (0,))
    lexicon = weighted(counts, totals, (0, 1))
    if not trial or not totals.get((1, 0)) or not totals.get((1, 1)):
        return lexicon, [-4.0, 1.0, 1.0, 0.0]
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    shared = spark.sparkContext.broadcast(tuple(sorted(trial.items())))
    rows = once.where("part = 1").select(array_to_vector(weigh(F.col("text"), shared)).alias("features"), F.col("toxic").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows)
    shared.destroy()
    return lexicon, [float(model.intercept), *map(float, model.coefficients)]


def score(docs: DataFrame, lexicon: dict[str, float], weights: list[float], text: str = "text",
          exceptions: tuple[str, ...] = EXCEPTIONS, name: str = "score") -> DataFrame:
    """Add the toxicity score, 0 to 1, of every whole text. All input columns and rows stay.

    NULL and empty texts score as texts without any hit. A column called like `name` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(lexicon.items())))
    x = weigh(F.col(text), shared, exceptions)

    # One UDF call per row: the array is taken apart with a higher-order function.
    first, rest = weights[0], F.array(*[F.lit(w) for w in weights[1:]])
    total = F.aggregate(F.zip_with(x, rest, lambda a, b: a * b), F.lit(float(first)), lambda a, b: a + b)
    return docs.withColumn(name, 1 / (1 + F.exp(-total)))
