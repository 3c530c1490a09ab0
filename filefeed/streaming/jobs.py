"""Structured Streaming jobs over the landing feed.

Each job reads the table as a file stream, keeps its progress in a checkpoint,
writes its sink exactly once per micro-batch, and can be stopped and restarted
without emitting anything twice. ``run`` drives a query with ``availableNow`` (all
data present, then stop); pass ``trigger`` for a long-running service.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from filefeed.functions import names as N
from filefeed.operators import bundles as B
from filefeed.session import fresh_dir, state_on_disk, use_utc
from filefeed.sinks.archives import write_zip_bundles
from filefeed.sinks.files import folder_exists
from filefeed.sinks.tables import batch_committed, read_batches, read_current, read_or_empty, upsert, write_batch
from filefeed.sources.tables import Tables
from filefeed.streaming.sources import BACKLOG_FILES, table_stream

VISIBLE = r"\A(?:[^.].*)\z"


def run(writer, checkpoint: str, trigger: dict | None = None):
    """Start ``writer`` (a DataStreamWriter) with a checkpoint and wait for it."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- first row per key
#
# "First row per key" runs as a native streaming aggregation: the state holds, per
# key, the smallest (landed_at, ...) struct seen so far, and update mode emits a key
# only when that minimum changes. The ingested files are a keyed table: an emitted row replaces
# that of its key, so the table holds each key once, and an earlier row that arrives late
# takes its place. Alerts are sent once: each micro-batch's rows are written to their own
# folder (``batch=N``; a replayed batch finds it committed and writes nothing), without keys
# that an earlier batch has written.

INGESTED = StructType([
    StructField("file_id", LongType()), StructField("feed", StringType()),
    StructField("full_path", StringType()), StructField("size", LongType()),
    StructField("modified_at", TimestampType()), StructField("landed_at", TimestampType()),
])


def _not_yet_written(batch: DataFrame, folder: str, key: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose key no earlier batch has written to ``folder``."""
    earlier = read_batches(batch.sparkSession, folder, before=batch_id)
    return batch if earlier is None else batch.join(earlier.select(key), key, "left_anti")


def ingest_stream(stream: DataFrame) -> DataFrame:
    """Per visible full path, the earliest row so far (ties: smaller file_id), in update mode."""
    rows = stream.where(F.col("filename").rlike(VISIBLE)).withColumn("full_path", N.full_path())
    first = F.min(F.struct("landed_at", "file_id", "feed", "size", "modified_at"))
    return rows.groupBy("full_path").agg(first.alias("r")).select("full_path", "r.*")


def stream_ingest_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Streaming ingest: the ingested files table holds each visible path once, with its earliest row.

    Paths are kept by the day in their directory, so a batch rewrites the days it brings files for.
    """
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "stream_ingest")
    stream = table_stream(spark, tables_dir, "landed_files", max_files_per_trigger)
    day = F.concat(F.lit("day"), F.regexp_extract("full_path", r"/(\d{8})/", 1))

    def keep(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, f"{out}/ingested", batch.select(*INGESTED.names), ["full_path"], day)

    run(ingest_stream(stream).writeStream.outputMode("update").foreachBatch(keep), f"{out}/checkpoint", trigger)
    found = read_current(spark, f"{out}/ingested")
    return spark.createDataFrame([], INGESTED) if found is None else found


ALERT = StructType([
    StructField("file_id", LongType()), StructField("feed", StringType()),
    StructField("filename", StringType()), StructField("landed_at", TimestampType()),
    StructField("lag_hours", LongType()),
])


def stream_late_file_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            late_after_hours: int = 6, trigger: dict | None = None) -> DataFrame:
    """Streaming alert: each file whose first row lands more than ``late_after_hours`` whole
    hours after its name time (seven or more by default)."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "stream_alerts")
    stream = table_stream(spark, tables_dir, "landed_files")
    first = (stream.groupBy("file_id")
             .agg(F.min(F.struct("landed_at", "feed", "filename")).alias("r"))
             .select("file_id", "r.*"))
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros(N.name_ts("filename"))) / F.lit(3_600_000_000))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(_not_yet_written(batch, f"{out}/first_rows", "file_id", batch_id), f"{out}/first_rows", batch_id)
        saved = batch.sparkSession.read.parquet(f"{out}/first_rows/batch={batch_id:08d}")
        write_batch(saved.withColumn("lag_hours", lag.cast("long")).where(F.col("lag_hours") > late_after_hours),
                    f"{out}/monitoring", batch_id)

    run(first.writeStream.outputMode("update").foreachBatch(emit), f"{out}/checkpoint", trigger)
    return read_or_empty(spark, f"{out}/monitoring", ALERT).select(*ALERT.names)


# ---------------------------------------------------------------- dashboard upserts

def stream_feed_hour_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """Streaming dashboard: files and bytes per feed and observation hour, upserted into a
    serving table as files land. No watermark: late files still update their hour."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "stream_counts")
    serving = f"{out}/serving"
    stream = table_stream(spark, tables_dir, "landed_files")
    files = (stream.select("file_id", "feed", "size", F.date_trunc("hour", N.name_ts("filename")).alias("obs_hour"))
             .where(F.col("obs_hour").isNotNull())
             .dropDuplicates(["file_id"]))
    counts = files.groupBy("feed", "obs_hour").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, serving, batch, ["feed", "obs_hour"])

    run(counts.writeStream.outputMode("update").foreachBatch(merge), f"{out}/checkpoint", trigger)
    current = read_current(spark, serving)
    if current is None:
        return spark.createDataFrame([], "feed string, obs_hour timestamp, files long, bytes long")
    return current.select("feed", "obs_hour", "files", "bytes")


# ---------------------------------------------------------------- hourly bundles

BUNDLE_MEMBER = "struct<file_id:bigint,size:bigint,full_path:string,path:string,filename:string>"


def stream_hourly_bundles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          watermark: timedelta = timedelta(minutes=10), trigger: dict | None = None) -> DataFrame:
    """Close one bundle per feed and arrival hour once the watermark passes the hour,
    list its files, and zip it as it closes (bytes joined back from the landing table).

    The window state keeps only member metadata, never bytes. A batch takes the whole backlog, up to
    ``BACKLOG_FILES`` files of the table: between batches the watermark moves on, and rows of a
    file that overlaps earlier ones in time would come too late.
    """
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "stream_bundles")
    delay = f"{int(watermark.total_seconds())} seconds"
    stream = (table_stream(spark, tables_dir, "landed_files", BACKLOG_FILES).where(~F.col("filename").startswith("."))
              .withColumn("source", F.col("_metadata.file_path")))
    member = F.struct(F.col("file_id"), F.col("size"), N.full_path().alias("full_path"), "path", "filename")
    closed = (stream.withWatermark("landed_at", delay)
              .groupBy("feed", F.window("landed_at", "1 hour"))
              .agg(F.collect_set(member).alias("members"), F.collect_set("source").alias("sources")))
    landed = Tables(spark, tables_dir).landed_files

    def close(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("feed", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "members", "sources")
        if batch_committed(f"{out}/zip_receipts", batch_id):
            return
        write_batch(b, f"{out}/bundles", batch_id)
        saved = batch.sparkSession.read.parquet(f"{out}/bundles/batch={batch_id:08d}")
        exploded = saved.select("feed", F.date_format("window_start", B.BUNDLE_STAMP).alias("_stamp"),
                                F.explode("members").alias("m"))
        rows = exploded.select("feed", F.concat("_stamp", F.lit(".zip")).alias("bundle"), "m.*")
        one = rows.dropDuplicates(["feed", "bundle", "file_id"])
        named = B.with_entry_names(one)
        # Only the files that members lie in are read, and only the members' bytes are shuffled.
        sources = [r[0] for r in saved.select(F.explode("sources")).distinct().collect()]
        held = landed.where(F.col("_metadata.file_path").isin(sources)).select("file_id", "content")
        content = held.join(one.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id"])
        write_batch(write_zip_bundles(named.join(content, "file_id"), f"{out}/zips"), f"{out}/zip_receipts", batch_id)

    with state_on_disk(spark):
        run(closed.writeStream.outputMode("append").foreachBatch(close), f"{out}/checkpoint", trigger)
    schema = (f"feed string, window_start timestamp, window_end timestamp, members array<{BUNDLE_MEMBER}>, "
              "batch int")
    if folder_exists(f"{out}/bundles"):
        saved = spark.read.schema(schema).parquet(f"{out}/bundles")
    else:
        return spark.createDataFrame([], "feed string, window_start timestamp, window_end timestamp, "
                                         "files long, bytes long, paths array<string>")
    files = F.array_distinct(F.transform("members", lambda m: F.struct(m["file_id"], m["size"])))
    return saved.select(
        "feed", "window_start", "window_end",
        F.size(F.array_distinct(F.transform("members", lambda m: m["file_id"]))).cast("long").alias("files"),
        F.aggregate(files, F.lit(0).cast("long"), lambda acc, x: acc + x["size"]).alias("bytes"),
        F.array_sort(F.array_distinct(F.transform("members", lambda m: m["full_path"]))).alias("paths"))



