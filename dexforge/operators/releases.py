"""Replacing a published release by a newer one, with a log of what changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexforge.operators.constraints import union_rejects
from dexforge.operators.writes import TableStore

KINDS = ("added", "removed", "changed")


def changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """(key, kind) of every row that only one release holds or whose other columns differ.

    ``key`` is the key's columns as JSON. NULL equals NULL. Rows of both releases meet in one grouping
    by key; bytes are compared by their SHA-256, so that images stay where they are.
    """
    kinds = dict(new.dtypes)
    values = [F.sha2(c, 256).alias(c) if kinds[c] == "binary" else F.col(c) for c in new.columns if c not in key]
    row = F.struct(F.lit(1).alias("_"), *values)
    sides = old.select(*key, row.alias("before")).unionByName(new.select(*key, row.alias("after")),
                                                              allowMissingColumns=True)
    met = sides.groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed") \
            .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    return met.select(F.to_json(F.struct(*key)).alias("key"), kind.alias("kind")).filter("kind IS NOT NULL")


def publish_release(store: TableStore, tables: Mapping[str, DataFrame],
                    keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace the published tables and return (table, added, removed, changed, unchanged).

    The new tables and the log of their changes are written first and become visible together, so the
    old release is readable until then. Against a table that was never published, all rows are added.
    """
    spark, version, paths = store.spark, store.new_version(), {}
    before, logs, sizes = store.published(), [], []
    for name, df in tables.items():
        paths[name] = store.write(df, version, name)
        new = spark.read.schema(df.schema).parquet(paths[name])
        old = store.read(name) if name in before else new.limit(0)
        logs.append(changed_rows(old, new, keys[name]).select(F.lit(name).alias("table"), "key", "kind"))
        sizes.append((name, new.count()))
    log = store.write(union_rejects(logs), version, "_changes", ["table"])
    changes = spark.read.schema("key string, kind string, table string").parquet(log)
    store.publish(paths, {"version": version, "changes": log})
    counts = changes.groupBy(F.col("table").alias("t")).agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
    rows = spark.createDataFrame(sizes, "table string, rows bigint").join(counts, F.col("table") == F.col("t"), "left")
    found = {k: F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in KINDS}
    unchanged = F.col("rows") - F.coalesce(F.col("added") + F.col("changed"), F.lit(0))
    return rows.select("table", *found.values(), unchanged.cast("bigint").alias("unchanged"))
