"""Content jobs: codecs, tar expansion and the unpack stage of delivery.

Files are de-duplicated by ``file_id`` (one shuffle carrying bytes), then each
Python stage works on Arrow batches; MD5 and sizes are computed by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.operators import content as C
from filefeed.operators.dedupe import one_per_file
from filefeed.operators.joins import broadcast_if_small
from filefeed.session import fresh_dir, use_utc
from filefeed.sources.tables import Tables


def _files(spark: SparkSession, tables_dir: str, keep: Column | None = None) -> DataFrame:
    """One row per file with its bytes; ``keep`` filters before the bytes are shuffled, so it
    must give the same answer for all rows of a file."""
    use_utc(spark)
    C.limit_arrow_batches(spark)
    lf = Tables(spark, tables_dir).landed_files
    lf = lf if keep is None else lf.where(keep)
    return one_per_file(lf.select("file_id", "feed", "filename", "path", "mime_type", "size", "content",
                                  "landed_at"))


def compress_files(spark: SparkSession, tables_dir: str, codec: str = "gzip", rename: bool = True) -> DataFrame:
    """Compress every file with one codec, renaming and relabelling it."""
    out = C.compress_files(_files(spark, tables_dir), F.lit(codec), rename=rename)
    return out.select("file_id", "route", "new_filename", "new_mime_type", "restored_md5")


def archive_compress_by_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compress each file with its feed's archive codec and write the compressed files."""
    t = Tables(spark, tables_dir)
    files = _files(spark, tables_dir)
    cfg = broadcast_if_small(t.feed_config.select("feed", F.col("codec").alias("_feed_codec")))
    out = C.compress_files(files.join(cfg, "feed", "left"), F.col("_feed_codec"))
    target = out_dir or fresh_dir(spark, "archive_compress")
    out.select("file_id", "feed", "route", "new_filename", "new_mime_type", "restored_md5", "content") \
        .write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("file_id", "route", "new_filename", "new_mime_type", "restored_md5")


def decompress_files(spark: SparkSession, tables_dir: str, rename: bool = True,
                     max_output: int | None = None) -> DataFrame:
    """Decompress every file by its MIME type; refuse what cannot be read. ``rename``
    strips the codec's extension; ``max_output`` caps decoded size (larger is a failure)."""
    out = C.decompress_files(_files(spark, tables_dir), rename=rename, max_output=max_output)
    return out.select("file_id", "route", "new_filename", "new_mime_type",
                      F.octet_length("content").cast("long").alias("size"), F.md5("content").alias("md5"))


def split_codec_routes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decompress by MIME type and write each route to its own output; counts per route."""
    out = C.decompress_files(_files(spark, tables_dir))
    target = out_dir or fresh_dir(spark, "codec_routes")
    (out.select("file_id", "route", "new_filename", "new_mime_type", "size", "content", "error")
     .write.mode("errorifexists").partitionBy("route").parquet(target))
    written = spark.read.parquet(target)
    return written.groupBy("route").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def _tars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files(spark, tables_dir, F.lower("filename").endswith(".tar"))


TAR_COLUMNS = ["file_id", "entry_index", "route", "entry_name", "is_dir", "size", "md5", "untar_dir_name"]


def explode_tars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand each tar archive into one row per member; unsafe or corrupt archives fail."""
    return C.explode_tars(_tars(spark, tables_dir)).select(*TAR_COLUMNS)


def explode_tars_drop_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``explode_tars``, dropping top-level ``._`` sidecar entries."""
    return C.explode_tars(_tars(spark, tables_dir), drop_sidecars=True).select(*TAR_COLUMNS)


def unpack(files: DataFrame) -> DataFrame:
    """Decompress by MIME type, expand resulting tars, and tag each result with its name time.

    Output: ``file_id, feed, path, entry_index, route, name, content, md5, time``;
    failures keep one row per file. Decoding and expansion run in one pass per batch.
    """
    both = C.unpack_decoded(C.decompress_files(files))
    base = F.substring_index(F.col("name"), "/", -1)
    return both.withColumn("md5", F.md5("content")).withColumn("time", N.name_time_text(base))


def unpack_landed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unpack stage of delivery for every landed file."""
    out = unpack(_files(spark, tables_dir))
    return out.select("file_id", "entry_index", "route", "name", "md5", "time")
