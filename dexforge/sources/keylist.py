"""Id lists as plain text: one id per line, no header (S8).

The sorted list of form ids is the work list of the image fetch. Writing it
from a range-partitioned sort keeps the ids ascending across the part files
without gathering them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexforge.operators.relational import with_row_numbers


def export_keys(df: DataFrame, key: str, path: str) -> int:
    """Write the distinct values of ``key`` in ascending order as text lines
    under ``path`` and return how many were written."""
    ids = df.select(F.col(key).cast("bigint").alias("__k")).filter(F.col("__k").isNotNull()) \
            .distinct().orderBy("__k").checkpoint()
    ids.select(F.col("__k").cast("string").alias("value")).write.mode("errorifexists").text(path)
    return ids.count()


def read_keys(spark: SparkSession, path: str, name: str = "id") -> DataFrame:
    """Read an id list back: surrounding white space and blank lines are ignored.

    Returns (line, name) with line the 1-based position in ascending id order.
    """
    raw = spark.read.text(path)
    ids = raw.select(F.trim(F.col("value")).alias("__v")).filter(F.col("__v") != "") \
             .select(F.col("__v").cast("bigint").alias(name))
    return with_row_numbers(ids, [F.col(name)], "line").select("line", name)
