"""Queries over a folder of tables, one function (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dexforge.llm import (byte_repeats, decontaminate, html_text, line_quality, neighbours, packing, ranking, secret_scan, similar_sets, toxicity,
                          url_rules, whitening, word_repeats)
from dexforge.session import ship_code


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_code(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read(spark, folder, "pages")
    return url_rules.judge(pages, url_rules.rule_table(spark, SITE_RULES), "page_id").drop("url")


def fold(key: Column, folds: int = 3) -> Column:
    """Remainder of the CRC-32 of a key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


TOXIC_SCORE = 0.7


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None, sample: int = 20_000) -> tuple[dict[str, float], list[float]]:
    """Learn from the labels whose fold is not 1; fold 2 calibrates.

    At most `sample` labelled documents train the model: those whose ids have the smallest hashes.
    """
    labels = read(spark, folder, "labels").select("doc_id", "toxic").dropna().withColumn("part", (fold(F.col("doc_id")) / 2).cast("int"))
    chosen = labels.where(fold(F.col("doc_id")) != 1).orderBy(F.xxhash64("doc_id")).limit(sample)
    docs = read(spark, folder, "documents") if docs is None else docs
    return toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, *toxicity_model(spark, folder))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, and all spans."""
    found = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text"))
    tell = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(tell(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"), tell(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = read(spark, folder, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read(spark, folder, "documents"), "doc_id"), ["doc_id", "piece"])


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding")


def contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words repeat the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they contaminate."""
    found = decontaminate.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"), "doc_id", "text", "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur twice."""
    left = byte_repeats.remove_repeated_bytes(read(spark, folder, "documents"), "doc_id")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur twice."""
    left = word_repeats.remove_repeated_words(read(spark, folder, "documents"), "doc_id")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_sets.similar_groups(read(spark, folder, "documents"), "doc_id").withColumnRenamed("component", "component_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first 16 principal components, each with variance 1."""
    return whitening.whiten(read(spark, folder, "embeddings"), "vec_id", "embedding")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank(read(spark, folder, "documents"), read(spark, folder, "benchmark"), "doc_id", "text", "item_id", "text")


GOOD_SCORE = 0.3


def quality_scores(spark: SparkSession, folder: str, sample: int = 20_000) -> DataFrame:
    """Quality of every document, learnt from the labels whose fold of five is not 0.

    At most `sample` labelled documents train the model: those whose ids have the smallest hashes.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).dropna()
    chosen = labels.where(fold(F.col("doc_id"), 5) != 0).orderBy(F.xxhash64("doc_id")).limit(sample)
    model = line_quality.fit(docs.join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), line_quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
