"""Polling a landing folder as a stream of arrivals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filefeed.functions.names import full_path
from filefeed.operators.dedupe import first_per_key
from filefeed.session import fresh_dir, use_utc
from filefeed.sinks.tables import batch_ids, read_batches, write_batch
from filefeed.streaming.jobs import run
from filefeed.streaming.sources import BACKLOG_FILES, table_stream

MINUTE_US = 60_000_000
TAKEN = "file_id long, full_path string, polled_at timestamp, size long, md5 string"


def first_poll(landed_at: str, modified_at: str, min_age: timedelta) -> Column:
    """The first full minute at which a file has landed and is ``min_age`` old."""
    ready = F.greatest(F.unix_micros(landed_at), F.unix_micros(modified_at) + int(min_age.total_seconds() * 1e6))
    return F.timestamp_micros((F.ceil(ready / MINUTE_US) * MINUTE_US).cast("long"))


def settle(waiting: DataFrame, min_age: timedelta, clock_us: int | None = None) -> DataFrame:
    """Decide what the polls up to ``clock_us`` (None: all polls) do with waiting files.

    Adds ``polled_at`` (null: never taken) and ``settled``: whether the file was taken, or
    replaced by a later file of its path, by then.
    """
    by_path = Window.partitionBy("full_path").orderBy("landed_at", "file_id")
    timed = waiting.withColumns({"_poll": first_poll("landed_at", "modified_at", min_age),
                                 "_replaced": F.lead("landed_at").over(by_path)})
    taken = F.col("_replaced").isNull() | (F.col("_replaced") > F.col("_poll"))
    settled = F.lit(True) if clock_us is None else F.least("_poll", "_replaced") <= F.timestamp_micros(F.lit(clock_us))
    return timed.select(*waiting.columns, F.when(taken, F.col("_poll")).alias("polled_at"), settled.alias("settled"))


def poll_landing_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        min_age: timedelta = timedelta(minutes=5), lateness: timedelta = timedelta(days=1),
                        trigger: dict | None = None) -> DataFrame:
    """Take each landed file once, at the first full minute at which it is ``min_age`` old;
    empty files and names starting with ``_`` included, names starting with ``.`` not.

    A file that another one replaces before it is old enough is never taken. Arrivals may
    come up to ``lateness`` out of order, so polls are settled that much later. Without a
    ``trigger`` the job reads what is there and then settles all remaining polls. The taken
    files are saved with their bytes in ``out_dir/taken``, each once, also after a restart.
    """
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "landing_poll")
    arrivals, waiting, settled, taken = (f"{out}/{name}" for name in ("arrivals", "waiting", "settled", "taken"))
    stream = table_stream(spark, tables_dir, "landed_files", BACKLOG_FILES).where(~F.col("filename").startswith("."))

    def take(s: SparkSession, rows: DataFrame, part: str, batch_id: int) -> None:
        """Record settled files, then save those taken with their bytes."""
        write_batch(rows.where("settled").drop("settled"), f"{settled}/part={part}", batch_id)
        done = s.read.parquet(f"{settled}/part={part}/batch={batch_id:08d}").where("polled_at IS NOT NULL")
        # Only the batches that these files arrived in are read for their bytes.
        arrived_in = [r[0] for r in done.select("arrived_in").distinct().collect()]
        content = read_batches(s, arrivals).where(F.col("batch").isin(arrived_in)).select("file_id", F.col("batch").alias("arrived_in"), "content")
        write_batch(done.join(content, ["arrived_in", "file_id"]).withColumn("md5", F.md5("content")),
                    f"{taken}/part={part}", batch_id)

    def open_files(s: SparkSession, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of files that were not settled before this batch."""
        for part in ("stream", "end"):
            done = read_batches(s, f"{settled}/part={part}", before=batch_id)
            rows = rows if done is None else rows.join(done.select("file_id"), "file_id", "left_anti")
        return rows

    def poll(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(first_per_key(batch, ["file_id"], [F.col("landed_at")]), arrivals, batch_id)
        rows = s.read.parquet(f"{arrivals}/batch={batch_id:08d}").select(
            "file_id", full_path().alias("full_path"), "landed_at", "modified_at", "size", F.lit(batch_id).alias("arrived_in"))
        if batch_id > 0:
            rows = rows.unionByName(s.read.parquet(f"{waiting}/batch={batch_id - 1:08d}"))
        rows = first_per_key(open_files(s, rows, batch_id), ["file_id"], [F.col("landed_at"), F.col("arrived_in")])
        newest = read_batches(s, arrivals, before=batch_id + 1).agg(F.max(F.unix_micros("landed_at"))).first()[0]
        decided = settle(rows, min_age, (newest or 0) - int(lateness.total_seconds() * 1e6))
        take(s, decided, "stream", batch_id)
        write_batch(decided.where("NOT settled").drop("settled", "polled_at"), waiting, batch_id)

    run(stream.writeStream.foreachBatch(poll), f"{out}/checkpoint", trigger)
    ids = batch_ids(waiting)
    if not ids:
        return spark.createDataFrame([], TAKEN)
    if trigger is None:
        left = open_files(spark, spark.read.parquet(f"{waiting}/batch={ids[-1]:08d}"), ids[-1])
        take(spark, settle(left, min_age), "end", ids[-1])
    return spark.read.parquet(taken).select("file_id", "full_path", "polled_at", "size", "md5")
