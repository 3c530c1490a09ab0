"""Hourly bundle jobs: pick each feed's files for a bundle and pack them into zips.

Selection is native Spark (current version per path, then a cutoff or a slot rule);
packing shuffles only the chosen members, on (feed, bundle), and streams each
bundle into its zip on an executor.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.operators import bundles as B
from filefeed.operators.filters import filter_files
from filefeed.operators.joins import broadcast_if_small
from filefeed.session import fresh_dir, use_utc
from filefeed.sinks.archives import write_zip_bundles
from filefeed.sources.tables import Tables

AS_OF = datetime(2026, 3, 10, 9, 30, tzinfo=timezone.utc)


def filter_landed_files(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                        min_size: int = 1, max_size: int = 100_000,
                        min_age: timedelta = timedelta(0), max_age: timedelta = timedelta(days=3),
                        file_pattern: str = r"[^.].*", path_pattern: str = r"surf(/.*)?") -> DataFrame:
    """Landed files within size and age bounds whose name and directory match the patterns."""
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files.select("file_id", "landed_at", "filename", "path",
                                                      "size", "modified_at")
    kept = filter_files(lf, as_of, min_size, max_size, min_age, max_age, file_pattern, path_pattern)
    return kept.select("file_id", "landed_at").distinct()


def _candidates(t: Tables) -> DataFrame:
    return B.bundle_candidates(t.landed_files.select("file_id", "feed", "filename", "path", "absolute_path",
                                                     "size", "modified_at", "landed_at"))


def select_cutoff_bundles(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Files modified before the current hour, assigned to their feed's previous-hour bundle."""
    use_utc(spark)
    sel = B.select_cutoff(_candidates(Tables(spark, tables_dir)), as_of)
    return sel.select("file_id", "feed", "full_path", "bundle")


def select_slot_bundles(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Files whose name stamp equals the previous hour's slot, assigned to that slot's bundle."""
    use_utc(spark)
    sel = B.select_slot(_candidates(Tables(spark, tables_dir)), as_of)
    return sel.select("file_id", "feed", "full_path", "bundle")


def bundle_hourly_zips(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                       out_dir: str | None = None, keep_dirs: bool = False) -> DataFrame:
    """The hourly job: each feed's previous-hour bundle by its configured mode, packed into a zip."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cand = _candidates(t)
    modes = broadcast_if_small(t.feed_config.select("feed", "bundle_mode"))
    cand = cand.join(modes, "feed", "left")
    cutoff = B.select_cutoff(cand.where(F.col("bundle_mode") == "times"), as_of)
    slot = B.select_slot(cand.where(~F.coalesce(F.col("bundle_mode") == "times", F.lit(False))), as_of)
    chosen = cutoff.unionByName(slot).drop("bundle_mode")
    out = out_dir or fresh_dir(spark, "bundles")
    return _write_and_summarise(t, chosen, out, keep_dirs).select("feed", "bundle", "members", "bytes", "entries")


def backfill_hourly_zips(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         keep_dirs: bool = False) -> DataFrame:
    """Backfill: every file into its feed's zip for the hour of its modify time.
    ``keep_dirs`` stores every entry under its relative directory."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    chosen = B.hourly_backfill(_candidates(t))
    out = out_dir or fresh_dir(spark, "backfill")
    return _write_and_summarise(t, chosen, out, keep_dirs)


def _write_and_summarise(t: Tables, chosen: DataFrame, out: str, keep_dirs: bool = False) -> DataFrame:
    """Write the zips of ``chosen`` members under ``out``; return the bundle summary
    read back from a saved manifest, so the result reflects what was written."""
    spark = chosen.sparkSession
    members = B.with_entry_names(chosen, keep_dirs=keep_dirs)
    members.select("file_id", "feed", "bundle", "entry", "path", "filename", "size") \
        .write.mode("errorifexists").parquet(f"{out}/_manifest")
    manifest = spark.read.parquet(f"{out}/_manifest")
    # Only the members' bytes are shuffled, not those of everything landed so far.
    content = (t.landed_files.select("file_id", "content").join(manifest.select("file_id"), "file_id", "left_semi")
               .dropDuplicates(["file_id"]))
    write_zip_bundles(manifest.join(content, "file_id"), f"{out}/zips")
    return B.bundle_summary(manifest)


MANIFEST = "feed string, bundle string, entry string, size long, compressed_size long, crc32 string"


def _read_manifests(batches):
    import zipfile

    import pandas as pd

    from filefeed.sinks.files import filesystem
    for pdf in batches:
        rows = []
        for feed, bundle, path in zip(pdf["feed"], pdf["bundle"], pdf["zip_path"]):
            fs, p = filesystem(path)
            with fs.open_input_file(p) as f, zipfile.ZipFile(f) as zf:
                for info in zf.infolist():
                    rows.append((feed, bundle, info.filename, info.file_size, info.compress_size,
                                 f"{info.CRC:08x}"))
        yield pd.DataFrame(rows, columns=["feed", "bundle", "entry", "size", "compressed_size", "crc32"])


def zip_bundle_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the hourly zips, then read each written archive's central directory back:
    one row per entry with its size, compressed size and CRC-32 — a check of the bundles
    that does not unpack them. Each archive is read by one task, directory only."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "zip_manifest")
    backfill_hourly_zips(spark, tables_dir, out)  # writes the zips eagerly
    archives = spark.read.parquet(f"{out}/zips/_archives-*")
    return archives.select("feed", "bundle", "zip_path").repartition("zip_path").mapInPandas(_read_manifests, MANIFEST)
