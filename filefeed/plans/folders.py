"""Folder jobs: write each landing path's current version into a tree, read it back,
list it level by level, load files by manifest and stat them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.operators.dedupe import current_per_path
from filefeed.session import fresh_dir, use_utc
from filefeed.sources.folders import fetch_files, list_tree, stat_files, write_tree
from filefeed.sources.tables import Tables


def rel_path(path: str = "path", filename: str = "filename"):
    """Where a landed file sits below the tree root: its relative directory plus name."""
    return F.concat(F.when(F.col(path) == "/", F.lit("")).otherwise(F.col(path)), F.col(filename))


def build_tree(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write every path's current version under ``root``; return the write receipts."""
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files
    current = current_per_path(lf.select("file_id", "absolute_path", "path", "filename", "content",
                                         "modified_at", "landed_at"))
    receipts = write_tree(current.withColumn("rel_path", rel_path()), root)
    receipts.write.mode("errorifexists").parquet(f"{root}.receipts")
    return spark.read.parquet(f"{root}.receipts")


def _tree(spark: SparkSession, tables_dir: str, out_dir: str | None, job: str) -> tuple[str, str]:
    out = out_dir or fresh_dir(spark, job)
    root = f"{out}/tree"
    build_tree(spark, tables_dir, root)
    return out, root


def folder_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current version of every landing path into a fresh tree and read the tree
    back (every entry, hidden and empty ones included): rel_path, size and MD5."""
    out, root = _tree(spark, tables_dir, out_dir, "folder_tree")
    files = list_tree(spark, root, f"{out}/listing").where(~F.col("is_dir") & ~F.col("is_link"))
    got = fetch_files(files, root).where(F.col("route") == "success")
    return got.select("rel_path", F.octet_length("content").cast("long").alias("size"),
                      F.md5("content").alias("md5"))


def list_folder_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     max_depth: int = 100) -> DataFrame:
    """Manifest of the written tree, level by level, without reading content."""
    out, root = _tree(spark, tables_dir, out_dir, "folder_tree")
    listing = list_tree(spark, root, f"{out}/listing", max_depth=max_depth)
    return listing.select("rel_path", "is_dir", "depth", F.when(~F.col("is_dir"), F.col("size")).alias("size"))


def fetch_local_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the bytes named by each (file_id, full path) manifest row from the tree."""
    out, root = _tree(spark, tables_dir, out_dir, "folder_tree")
    lf = Tables(spark, tables_dir).landed_files
    manifest = lf.select("file_id", rel_path().alias("rel_path")).distinct()
    got = fetch_files(manifest, root)
    j = manifest.join(got, "rel_path", "left")
    ok = F.col("route") == "success"
    return j.select("file_id", F.coalesce("route", F.lit("not.found")).alias("route"),
                    F.when(ok, F.octet_length("content")).cast("long").alias("size"),
                    F.when(ok, F.md5("content")).alias("md5"))


def stat_written_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modify, create and access time, owner, group and permissions of every written file."""
    out, root = _tree(spark, tables_dir, out_dir, "folder_tree")
    written = spark.read.parquet(f"{root}.receipts").where(F.col("status") == "written")
    return stat_files(written, root)
