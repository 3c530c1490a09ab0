"""Streaming reads of the feed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filefeed.sources.tables import SCHEMAS


# One batch takes the whole backlog, up to this many files: each batch has a fixed cost, for its state and its
# writes, and files that overlap in time must not fall behind the clock of an earlier batch.
BACKLOG_FILES = 10_000


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` under ``tables_dir``.

    New files of the table are picked up as they appear, at most ``max_files_per_trigger``
    (default: ``BACKLOG_FILES``) per micro-batch; the checkpoint records which were read.
    """
    root = tables_dir.rstrip("/")
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger or BACKLOG_FILES)
            .option("basePath", root)
            .parquet(f"{root}/{name}.parque[t]"))


def folder_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 10,
                  path_glob: str | None = None, clean_source: str = "off",
                  archive_dir: str | None = None) -> DataFrame:
    """Arriving files under ``root`` as a stream of rows (bytes, name, directories, size,
    modify time), each file once per checkpoint, at most ``max_files_per_trigger`` per
    batch. ``clean_source='archive'`` (with ``archive_dir``) moves sources away once their
    batch is committed; the default keeps them. Sources are never deleted.

    Like the batch ``binaryFile`` scan it skips names starting with ``.`` or ``_``.
    """
    from pyspark.sql import functions as F
    if clean_source not in ("off", "archive"):
        raise ValueError("clean_source must be 'off' or 'archive'")
    base = root.rstrip("/")
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger).option("cleanSource", clean_source))
    if archive_dir:
        reader = reader.option("sourceArchiveDir", archive_dir)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.load(base)
    local = F.regexp_replace("path", "^file:", "")
    rel = F.substring(local, len(base.removeprefix("file:")) + 2, 1 << 30)
    rel_dir = F.when(F.instr(rel, "/") > 0, F.regexp_replace(rel, "[^/]*$", "")).otherwise(F.lit("/"))
    return df.select(F.substring_index(rel, "/", -1).alias("filename"), rel_dir.alias("path"),
                     F.regexp_replace(local, "[^/]*$", "").alias("absolute_path"),
                     F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"), "content")
