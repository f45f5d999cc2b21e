"""Table writes: first-wins inserts, backfills, versioned publishing and views.

Parquet folders cannot be updated in place, and overwriting a folder that
the same plan reads destroys it. Every write therefore goes to a new version
folder; a table becomes visible only when a small manifest naming that
version is created, which is a single atomic file creation. Readers resolve
the newest manifest, so they see the previous version until the new one is
complete, and a failed write leaves nothing visible.

Layout of a published table or catalogue under ``root``::

    root/_versions/<version>/<table>/part-*.parquet
    root/_manifests/<sequence>.json     {"version": ..., "tables": {...}}
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dexforge.operators.constraints import LoadError


# --- first-wins insert and backfill (W1-W3) ----------------------------------

def insert_select(df: DataFrame, schema: Sequence[tuple[str, str]],
                  columns: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Conform a query result to a target schema ``[(name, type), ...]``.

    ``columns`` maps target names to expressions; omitted target columns take
    NULL, their declared default being NULL.
    """
    columns = columns or {}
    out = []
    for name, dtype in schema:
        expr = columns.get(name, name if name in df.columns else None)
        if expr is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            c = F.col(expr) if isinstance(expr, str) else expr
            out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def insert_ignore(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
                  order_by: Sequence) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``.

    Existing target rows always win; within the batch the first row under
    ``order_by`` wins. Re-applying the same batch changes nothing.
    Result: the target rows plus the new keys' winning batch rows.
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    winners = batch.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    if target is None:
        return winners
    new = winners.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_from(target: DataFrame, source: DataFrame, on: str, source_key: str,
                assign: Mapping[str, str], order_by: Sequence | None = None) -> DataFrame:
    """Backfill columns of ``target`` from ``source``; unmatched rows keep theirs.

    ``assign`` maps target columns to source columns. One source row per key
    is used (the first under ``order_by``, else any). A matched NULL is
    written, unlike ``coalesce``; filter the source first to skip NULLs.
    """
    src_cols = list(dict.fromkeys(assign.values()))
    src = source.select(F.col(source_key).alias("__sk"), *[F.col(c).alias(f"__s_{c}")
                                                            for c in src_cols],
                        *(order_by or []))
    if order_by:
        w = Window.partitionBy("__sk").orderBy(*order_by)
        src = src.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    else:
        src = src.dropDuplicates(["__sk"])
    src = src.select("__sk", *[f"__s_{c}" for c in src_cols]).withColumn("__hit", F.lit(True))
    joined = target.join(src, F.col(on) == F.col("__sk"), "left")
    assigned = {t: F.when(F.col("__hit"), F.col(f"__s_{s}")).otherwise(F.col(t))
                for t, s in assign.items()}
    out = joined.withColumns(assigned)
    return out.select(*target.columns)


# --- filesystem helpers -------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a hidden temporary, then rename."""
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise LoadError(f"could not publish {path}: it already exists")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


# --- versioned publishing (W4) -----------------------------------------------

class TableStore:
    """Versioned Parquet tables under one root, published by manifest.

    ``write`` puts a table into a version folder that readers do not see;
    ``publish`` makes a set of written tables visible together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # version folders
    def new_version(self) -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/_versions/{version}/{table}"

    def write(self, df: DataFrame, version: str, table: str,
              partition_by: Sequence[str] = ()) -> str:
        path = self.table_path(version, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def is_complete(self, path: str) -> bool:
        """A Spark write is complete when its success marker exists, in its
        folder or, for one partition of it, in the one above; a folder of
        partitions is complete when every partition is."""
        above, _, name = path.rpartition("/")
        if path_exists(self.spark, f"{path}/_SUCCESS") or \
                "=" in name and path_exists(self.spark, f"{above}/_SUCCESS"):
            return True
        parts = [n for n in list_names(self.spark, path) if "=" in n]
        return bool(parts) and all(path_exists(self.spark, f"{path}/{n}/_SUCCESS")
                                   for n in parts)

    # manifests
    def manifests(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.root}/_manifests")
                if n.endswith(".json")]

    def current(self) -> dict | None:
        names = self.manifests()
        if not names:
            return None
        return json.loads(read_text_file(self.spark, f"{self.root}/_manifests/{names[-1]}"))

    def publish(self, tables: Mapping[str, str], meta: Mapping | None = None) -> dict:
        """Make ``{table: path}`` visible at once, on top of the current manifest.

        Tables not named keep their currently published version.
        """
        for name, path in tables.items():
            if not self.is_complete(path):
                raise LoadError(f"table {name} at {path} is not completely written")
        cur = self.current() or {"tables": {}}
        merged = {**cur.get("tables", {}), **tables}
        seq = len(self.manifests()) + 1
        manifest = {"sequence": seq, "tables": merged, **(meta or {})}
        write_text_file(self.spark, f"{self.root}/_manifests/{seq:012d}.json",
                        json.dumps(manifest, sort_keys=True))
        return manifest

    def read(self, table: str) -> DataFrame:
        cur = self.current()
        if not cur or table not in cur["tables"]:
            raise KeyError(f"table {table} is not published under {self.root}")
        df = self.spark.read.parquet(cur["tables"][table])
        # Names with an underscore are notes of the load that wrote the files.
        return df.drop(*[c for c in df.columns if c.startswith("_")])

    def published(self) -> dict[str, str]:
        cur = self.current()
        return dict(cur["tables"]) if cur else {}


def publish_batch(store: TableStore, tables: Mapping[str, DataFrame],
                  partition_by: Mapping[str, Sequence[str]] | None = None) -> dict:
    """Write every table of a batch into one new version, then publish them
    together. Any failure before the manifest leaves the old version current."""
    version = store.new_version()
    paths = {}
    for name, df in tables.items():
        paths[name] = store.write(df, version, name, (partition_by or {}).get(name, ()))
    return store.publish(paths, {"version": version})


# --- views (W5) ---------------------------------------------------------------

def register_view(name: str, df: DataFrame) -> DataFrame:
    """Name a derived table for SQL; it is evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df
