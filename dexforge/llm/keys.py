"""Join keys for documents whose ids may be NULL or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Together these name a document: its id, with 0 for NULL, and a hash of id and text.
KEY = ["_id", "_hash"]


def free_name(df: DataFrame, name: str) -> str:
    """This name, with underscores before it until no column of the table is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns _key (the id as it is), _id, _hash and _text. Equal rows have equal keys."""
    kind = docs.schema[key].dataType
    picked: list[Column] = [F.col(key).alias("_key"), F.coalesce(F.col(key), F.lit(0).cast(kind)).alias("_id"), F.xxhash64(key, text).alias("_hash"), F.col(text).alias("_text")]
    return docs.select(*picked)


def numbered(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str, bool]:
    """Add a column with one number for each distinct pair of id and text; also tell its name and if all ids were unique.

    The number is the id. A NULL id, and all but one text of a repeated id, get a number from 2^62 on,
    made of a hash; real ids must be smaller.
    """
    own, row = F.col(key).cast("long"), free_name(docs, "row")
    if docs.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("n")).where("k is null or n > 1").isEmpty():
        return docs.withColumn(row, own), row, True
    hashed = docs.withColumn(row, F.xxhash64(key, text))
    first = hashed.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(F.min(row).alias("__first"))
    made = F.shiftrightunsigned(row, 2) + F.lit(2**62)
    joined = hashed.join(first, F.col(key) == F.col("__key"), "left")
    return joined.withColumn(row, F.when(F.col(row) == F.col("__first"), own).otherwise(made)).drop("__key", "__first"), row, False
