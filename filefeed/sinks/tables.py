"""Plain Parquet tables with append and keyed upsert.

An upserted table is a set of buckets, each a folder of Parquet files, and a manifest per version that names the
folder of each bucket. An upsert writes new folders for the buckets that its keys fall in, then the next
manifest; all other files stay as they are. Readers take the newest manifest, so a failed or
retried job leaves no half-written table, and old versions can still be read.
"""

from __future__ import annotations

import json
import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filefeed.sinks.files import filesystem, folder_exists, write_atomic

_MANIFEST = re.compile(r"^(\d{6})\.json$")
BUCKETS = 8


def versions(table_dir: str) -> list[int]:
    """The versions of an upserted table, in order."""
    if not folder_exists(f"{table_dir.rstrip('/')}/manifests"):
        return []
    fs, base = filesystem(f"{table_dir.rstrip('/')}/manifests")
    return sorted(int(m.group(1)) for e in fs.get_file_info(pafs.FileSelector(base)) if (m := _MANIFEST.match(e.base_name)))


def read_manifest(table_dir: str, version: int | None = None) -> dict | None:
    """``schema`` and ``buckets`` (the folder of each, below the table) of a version, by default the newest."""
    have = versions(table_dir)
    if not have:
        return None
    fs, base = filesystem(table_dir)
    with fs.open_input_stream(f"{base.rstrip('/')}/manifests/{version or have[-1]:06d}.json") as file:
        return json.loads(file.read())


def _read_buckets(spark: SparkSession, table_dir: str, schema: StructType, places: list[str]) -> DataFrame:
    paths = [f"{table_dir.rstrip('/')}/{place}" for place in places]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """The newest version of an upserted table, or an earlier one; None if it has none."""
    manifest = read_manifest(table_dir, version)
    if manifest is None:
        return None
    return _read_buckets(spark, table_dir, StructType.fromJson(manifest["schema"]), list(manifest["buckets"].values()))


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str], bucket: Column | None = None) -> DataFrame:
    """Merge ``updates`` into the table by ``keys`` and return the new current version.

    ``bucket`` must follow from the keys. By default it is one of ``BUCKETS`` hash values; a date
    in the key, say, rewrites only the days that updates belong to. ``updates`` is computed once.
    """
    root = table_dir.rstrip("/")
    manifest = read_manifest(root) or {"schema": updates.schema.jsonValue(), "buckets": {}}
    schema = StructType.fromJson(manifest["schema"])
    number = max(versions(root), default=0) + 1
    folder = f"data/{number:06d}-{uuid.uuid4().hex[:8]}"
    place = (F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)) if bucket is None else bucket).cast("string")

    def write(rows: DataFrame, part: str) -> dict[str, str]:
        """Write ``rows`` by bucket and return the folder of each; large buckets get several files."""
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(f"{root}/{folder}/{part}")
        fs, base = filesystem(f"{root}/{folder}/{part}")
        names = [e.base_name for e in fs.get_file_info(pafs.FileSelector(base)) if e.type == pafs.FileType.Directory]
        return {name.removeprefix("_bucket="): f"{folder}/{part}/{name}" for name in names}

    written = write(updates.select(*schema.names).withColumn("_bucket", place), "updates")
    touched = [name for name in written if name in manifest["buckets"]]
    if touched:
        changes = _read_buckets(spark, root, schema, [written[name] for name in touched])
        before = _read_buckets(spark, root, schema, [manifest["buckets"][name] for name in touched])
        written |= write(before.join(changes.select(*keys), keys, "left_anti").unionByName(changes).withColumn("_bucket", place), "merged")
    manifest["buckets"] |= written
    fs, base = filesystem(f"{root}/manifests")
    write_atomic(fs, f"{base}/{number:06d}.json", json.dumps(manifest).encode())
    return read_current(spark, root)


def append(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table folder."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_dir)


def read_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Read an appended table, or an empty frame with ``schema`` if it does not exist yet."""
    fs, base = filesystem(table_dir)
    if fs.get_file_info(base).type == pafs.FileType.Directory:
        return spark.read.schema(schema).parquet(table_dir)
    return spark.createDataFrame([], schema)


def write_routes(result: DataFrame, out_dir: str, route_col: str = "route") -> dict[str, DataFrame]:
    """Split a routed result into one output per route (``out_dir/route=<r>``) in a single
    write, so every input row lands in exactly one output; returns a frame per route."""
    result.write.mode("errorifexists").partitionBy(route_col).parquet(out_dir)
    spark = result.sparkSession
    written = spark.read.parquet(out_dir)
    routes = [r[0] for r in written.select(route_col).distinct().limit(10_001).collect()]
    if len(routes) > 10_000:
        raise ValueError("more than 10000 distinct routes; read the partitioned output directly")
    return {r: written.where(written[route_col] == r) for r in routes}


def partition_values(table_dir: str, column: str) -> list[int]:
    """The values of a whole-number column that a table's folders are named by, in order."""
    fs, base = filesystem(table_dir)
    prefix = f"{column}="
    return sorted(int(e.base_name.removeprefix(prefix)) for e in fs.get_file_info(pafs.FileSelector(base)) if e.base_name.startswith(prefix))


def batch_ids(table_dir: str) -> list[int]:
    """The micro-batches that a per-batch table holds, in order."""
    return partition_values(table_dir, "batch") if folder_exists(table_dir) else []


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """All rows of a per-batch table, or those of batches below ``before``; None if there are none."""
    chosen = [n for n in batch_ids(table_dir) if before is None or n < before]
    root = table_dir.rstrip("/")
    return spark.read.option("basePath", root).parquet(*[f"{root}/batch={n:08d}" for n in chosen]) if chosen else None


def batch_committed(table_dir: str, batch_id: int) -> bool:
    """True when micro-batch ``batch_id`` of a per-batch table has been written completely."""
    fs, base = filesystem(table_dir)
    marker = f"{base.rstrip('/')}/batch={batch_id:08d}/_SUCCESS"
    return fs.get_file_info(marker).type == pafs.FileType.File


def write_batch(df: DataFrame, table_dir: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to ``table_dir/batch=N`` exactly once, in folders by ``partition_by``.

    A batch replayed after a restart finds its committed folder and writes nothing,
    so nothing is ever overwritten or removed.
    """
    if not batch_committed(table_dir, batch_id):
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{table_dir.rstrip('/')}/batch={batch_id:08d}")
