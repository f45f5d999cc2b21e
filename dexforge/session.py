"""Spark session settings and shared working folders.

The library never picks a machine-local folder on its own: every folder it
writes to lies under the checkpoint directory that the cluster names in
``spark.checkpoint.dir`` (or one the caller passes explicitly).
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins from runtime sizes (a side is
# broadcast only when its measured size is under the threshold), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

# Settings fixed when a session starts: no web UI and no console progress bars.
SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session (runtime SQL confs only)
    and make the package importable by the Python workers."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    ship_code(spark)
    return spark


def _package_zip() -> tuple[bytes, str]:
    """The package's Python files as zip bytes, and a digest naming them."""
    import dexforge
    root = os.path.dirname(os.path.abspath(dexforge.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:16]


def ship_code(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext.

    UDFs and ``mapInPandas`` functions are pickled by reference, so workers
    must import ``dexforge``. The package is zipped into the shared
    checkpoint folder and added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_dexforge_code", None):
        return
    data, digest = _package_zip()
    path = f"{checkpoint_root(spark)}/dexforge-code/dexforge-{digest}.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    sc._dexforge_code = path


def build_session(app_name: str = "dexforge", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The Spark UI stays off: batch jobs do not need a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the directory already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because a
    fallback to a local folder would break on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/dexforge-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand Python workers so many rows at a time while tables are written in the block.

    Rows that hold whole texts or sets are large, and a worker and its executor each keep a batch in memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
