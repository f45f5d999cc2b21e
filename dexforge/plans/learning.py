"""Models over base stats, trained with Spark ML on the executors.

``legendary_classifier`` learns to tell legendary species from the base
stats and capture rate of their default form; ``stat_profile_clusters``
groups forms into stat archetypes with k-means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.plans.analytics import default_forms
from dexforge.plans.overview import STAT_NAMES

STATS = list(STAT_NAMES.values())


def legendary_examples(species: DataFrame, forms: DataFrame, ov: DataFrame) -> DataFrame:
    """Species whose default form has all six stats, with features and label."""
    stats = ov.select(F.col("id").alias("form_id"), *STATS, "base_stat_total") \
              .filter(" AND ".join(f"{s} IS NOT NULL" for s in STATS))
    ex = default_forms(forms).join(stats, "form_id") \
        .join(species.select(F.col("id").alias("species_id"), "capture_rate", "is_legendary"),
              "species_id")
    return ex.select("species_id", *[F.col(s).cast("double") for s in STATS],
                     F.col("base_stat_total").cast("double"),
                     F.col("capture_rate").cast("double"),
                     F.col("is_legendary").cast("double").alias("label"))


def legendary_classifier(species: DataFrame, forms: DataFrame, ov: DataFrame,
                         holdout_modulus: int = 5) -> DataFrame:
    """Score every example species in [0, 1]; species whose id is a multiple of
    ``holdout_modulus`` are held out of training.

    Logistic regression on standardised features; a missing capture rate is
    imputed with the training median.
    """
    # Fitting runs several passes; the examples are materialised once so the
    # passes do not re-run the loads behind them.
    ex = legendary_examples(species, forms, ov) \
        .withColumn("held_out", (F.col("species_id") % holdout_modulus) == 0).checkpoint()
    imputer = Imputer(inputCols=["capture_rate"], outputCols=["capture_rate_f"],
                      strategy="median")
    assembler = VectorAssembler(inputCols=STATS + ["base_stat_total", "capture_rate_f"],
                                outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.01)
    train = ex.filter(~F.col("held_out") & F.col("label").isNotNull())
    model = Pipeline(stages=[imputer, assembler, scaler, lr]).fit(train)
    scored = model.transform(ex.drop("label").withColumn("label", F.lit(0.0)))
    return scored.select("species_id",
                         vector_to_array("probability")[1].cast("double").alias("score"),
                         "held_out")


def stat_profile_clusters(ov: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster forms with all six stats into ``k`` stat archetypes.

    Returns (id, cluster, distance), distance being to the cluster centre in
    standardised stat space.
    """
    rows = ov.filter(" AND ".join(f"{s} IS NOT NULL" for s in STATS)) \
             .select("id", *[F.col(s).cast("double") for s in STATS]).checkpoint()
    assembler = VectorAssembler(inputCols=STATS, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(rows)
    out = model.transform(rows)
    centres = model.stages[-1].clusterCenters()
    spark = rows.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster int, centre array<double>")
    out = out.withColumn("__f", vector_to_array("features")) \
             .join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("__f", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("id", F.col("cluster").cast("int"), dist.alias("distance"))
