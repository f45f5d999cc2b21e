"""Benchmark decontamination by winnowing, as DataFrame operations only.

A text's fingerprints are the smallest hash of K consecutive words in every window of words. Two
texts that share LENGTH words in a row share a fingerprint, wherever the words stand. Fingerprints are
joined between documents and benchmark; around each hit the whole word windows are then compared, so
the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexforge.llm.keys import KEY, keyed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LENGTH = 13


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; none for NULL."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""), F.array().cast("array<string>"))


def _grams(words: str, size: int) -> Column:
    """Hash of every `size` consecutive words of a column, by start."""
    w = F.col(words)
    each = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(F.lit(size), *[F.get(w, i + j) for j in range(size)]))
    return F.when(F.size(w) >= size, each).otherwise(F.array().cast("array<bigint>"))


def _lows(grams: str, width: int) -> Column:
    """Smallest of every `width` consecutive hashes of a column, by start."""
    g = F.col(grams)
    low = lambda i: F.least(*[F.get(g, i + j) for j in range(width)]) if width > 1 else F.get(g, i)
    return F.when(F.size(g) >= width, F.transform(F.sequence(F.lit(0), F.size(g) - width), low)).otherwise(F.array().cast("array<bigint>"))


def with_fingerprints(df: DataFrame, spans: list[int]) -> DataFrame:
    """Add for each span length s the column _f<s>: the fingerprint of every s consecutive words of _words, by start."""
    size = {s: -(-s // 3) for s in spans}
    df = df.withColumns({f"_g{s}": _grams("_words", size[s]) for s in spans})
    return df.withColumns({f"_f{s}": _lows(f"_g{s}", s - size[s] + 1) for s in spans}).drop(*[f"_g{s}" for s in spans])


def _joined(length: int, start: Column) -> Column:
    return F.concat_ws(" ", *[F.get("_words", start + j) for j in range(length)])


def _windows(length: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size("_words") - length), lambda i: _joined(length, i))


def spans_for(lengths: list[int]) -> dict[int, int]:
    """The fingerprint span for each window length: one span serves lengths of up to twice its own."""
    spans, out = [], {}
    for n in sorted(lengths):
        if n == LENGTH or not spans or n >= 2 * spans[-1]:
            spans.append(n)
        out[n] = spans[-1]
    return out


def overlaps(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str) -> DataFrame:
    """How far each document repeats the benchmark: key, n_words, n_hit, items.

    A window is LENGTH consecutive words of one item, or the whole of a shorter item with words. n_hit
    counts the document's words inside any occurrence of any window; items holds the distinct ids of
    the items with occurring windows, sorted as text. NULL texts have no words. Items with a NULL id
    count for n_hit but are not listed. Every row has its result; equal rows have equal ones.
    """
    items = benchmark.select(F.col(item).cast("string").alias("_item"), words(F.col(item_text)).alias("_words")).where(F.size("_words") > 0)
    items = items.withColumn("_n", F.least(F.size("_words"), F.lit(LENGTH)))
    lengths = [r[0] for r in items.select("_n").distinct().collect()]  # at most LENGTH numbers
    span_of = spans_for(lengths or [LENGTH])
    spans = sorted(set(span_of.values()))

    marked = with_fingerprints(items, spans)
    own = F.coalesce(*[F.when(F.col("_n") == n, F.col(f"_f{s}")) for n, s in span_of.items()])
    prints = marked.select(F.explode(own).alias("_print")).distinct()
    whole = F.coalesce(*[F.when(F.col("_n") == n, _windows(n)) for n in span_of])
    windows = marked.select("_item", F.explode(F.array_distinct(whole)).alias("_window")).groupBy("_window").agg(F.collect_set("_item").alias("_items"))

    source = keyed(docs, key, text)
    split = source.withColumn("_words", words(F.col("_text"))).drop("_text")
    every = F.array_distinct(F.concat(*[F.col(f"_f{s}") for s in spans]))
    hits = (with_fingerprints(split, spans).select(*KEY, F.explode(every).alias("_print"))
            .join(prints, "_print").groupBy(*KEY).agg(F.collect_set("_print").alias("_prints")))
    near = source.join(hits, KEY).select(*KEY, "_prints", words(F.col("_text")).alias("_words"))

    def candidates(n: int) -> Column:
        f = F.col(f"_f{span_of[n]}")
        starts = F.filter(F.sequence(F.lit(0), F.size("_words") - n), lambda i: F.array_contains("_prints", F.get(f, i)))
        made = F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(n).alias("n"), _joined(n, i).alias("window")))
        return F.when(F.size("_words") >= n, made).otherwise(F.array().cast("array<struct<at:int,n:int,window:string>>"))

    tried = with_fingerprints(near, spans).select(*KEY, F.explode(F.concat(*[candidates(n) for n in span_of])).alias("_c"))
    found = (tried.select(*KEY, "_c.at", "_c.n", F.col("_c.window").alias("_window")).join(windows, "_window")
             .groupBy(*KEY).agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("_at"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items")))
    covered = F.aggregate("_at", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, x: F.struct(
        F.greatest(a["end"], x["at"] + x["n"]).alias("end"), (a["n"] + F.greatest(F.lit(0), x["at"] + x["n"] - F.greatest(a["end"], x["at"]))).alias("n")))
    found = found.select(*KEY, covered["n"].cast("long").alias("n_hit"), "items")
    counted = split.select("_key", *KEY, F.size("_words").cast("long").alias("n_words"))
    return counted.join(found, KEY, "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
