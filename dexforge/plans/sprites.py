"""Queries over fetched sprite files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.functions.columns import from_base64, to_base64_line
from dexforge.plans.loads import SPRITE_ROOT, latest_files


def sprite_base64(files: DataFrame) -> DataFrame:
    """PNG files as one-line standard base64 and decoded back to bytes."""
    png = files.filter(F.col("path").endswith(".png"))
    enc = png.select("path", "modification_time", to_base64_line("content").alias("encoded"))
    return enc.withColumn("decoded", from_base64("encoded"))


def sprite_kind(path, root: str = SPRITE_ROOT):
    """'front', 'shiny', 'back' or 'other' for a path under ``root``."""
    r = root.replace(".", r"\.")
    return (F.when(path.rlike("^" + r + r"[0-9]+\.png$"), F.lit("front"))
             .when(path.rlike("^" + r + r"shiny/[0-9]+\.png$"), F.lit("shiny"))
             .when(path.rlike("^" + r + r"back/[0-9]+\.png$"), F.lit("back"))
             .otherwise(F.lit("other")))


def sprite_size_summary(files: DataFrame, root: str = SPRITE_ROOT) -> DataFrame:
    """Per kind, over the latest file of each path under ``root``: files, empty
    files, total and largest size in bytes."""
    under = files.filter(F.col("path").startswith(root)).select("path", "modification_time",
                                                                "length")
    latest = latest_files(under)
    return latest.withColumn("kind", sprite_kind(F.col("path"), root)).groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("length") == 0).cast("bigint").alias("empty"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.max("length").cast("bigint").alias("max_bytes"))
