"""Session settings and shared output locations."""

from __future__ import annotations

import gc
import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()

# Settings every job relies on: UTC rendering of times and adaptive execution,
# which coalesces small shuffles and splits skewed join partitions at run time.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication state (one entry per file or path) grows with the data;
    # RocksDB keeps it on local disk instead of the executor heap.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "filefeed", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and truncate times in UTC, as every file-name time is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, as keyed map state needs it,
    whatever store the session uses."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs: ``spark.checkpoint.dir``, or the session's
    warehouse directory (``spark.sql.warehouse.dir``, shared storage on a cluster) when no
    checkpoint folder is configured.

    Jobs that must write (bundles, delivered files, receipts) default to a fresh folder
    below it, so every executor sees the same tree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = f"{warehouse.rstrip('/')}/_filefeed_work" if warehouse else None
    if not root:
        raise ValueError("set spark.checkpoint.dir (or pass out_dir) so jobs have a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, run-unique folder for ``job`` under the shared root."""
    return f"{shared_root(spark)}/filefeed/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per context).

    Equivalent to ``--py-files``: the package is zipped in memory on the driver, saved
    under the shared ``spark.checkpoint.dir`` (a local temporary file only when that is
    unset, as on a single machine) and added with ``addPyFile``. Skipped when the
    package is installed, since every node then imports it from its own environment.
    """
    try:
        sc = spark.sparkContext
        key = sc.applicationId
    except Exception:
        return  # no SparkContext here (Spark Connect): the package must be installed on the cluster
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
            _SHIPPED.add(key)
            return
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in sorted(files):
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        try:
            target = f"{fresh_dir(spark, 'pyfiles')}/filefeed.zip"
        except ValueError:
            target = os.path.join(tempfile.mkdtemp(prefix="filefeed-"), "filefeed.zip")
        from filefeed.sinks.files import filesystem, write_atomic
        fs, path = filesystem(target)
        write_atomic(fs, path, buf.getvalue())
        sc.addPyFile(target)
        _SHIPPED.add(key)


def release(spark: SparkSession) -> None:
    """Let go of what finished work has left: the driver's memory, broadcasts and shuffle files.

    Spark removes broadcasts and shuffle files once the driver's JVM has collected the frames
    they belong to. With memory to spare it rarely does so, and its heap grows instead.
    """
    try:
        jvm = spark.sparkContext._jvm
    except Exception:
        return  # no SparkContext here (Spark Connect): the server looks after its own memory
    gc.collect()  # frames held in Python keep theirs in the JVM alive
    jvm.System.gc()


def materialize(df):
    """Save ``df`` as a Parquet table in a fresh folder under ``spark.checkpoint.dir`` and
    return a frame reading it, cutting its lineage.

    Unlike ``Dataset.checkpoint()``, which computes its input once for the count and
    again to write the checkpoint, this computes it once. A lost executor then re-reads
    the saved rows instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)
