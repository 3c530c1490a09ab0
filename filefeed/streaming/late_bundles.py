"""Hourly bundles as a stream in which late files join the next bundle.

A file waits in its feed from its arrival to the first full hour by which it has landed and its modify
time has passed. The stream keeps the first row of each file as aggregation state; the waiting files
themselves are a table per batch, written by one job over all of them. The clock follows the arrival
times and is kept beside that table, not as a watermark, so a row behind it is not lost: it waits for the next hour.

Rows of a second source, the clock ticks, move the clock on when nothing arrives.
"""

from __future__ import annotations

import hashlib
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filefeed.functions.names import full_path
from filefeed.operators import bundles as B
from filefeed.operators.dedupe import first_per_key
from filefeed.session import fresh_dir, ship_package, state_on_disk, use_utc
from filefeed.sinks.archives import write_zip_bundles
from filefeed.sinks.files import filesystem
from filefeed.sinks.tables import append, batch_committed, batch_ids, read_batches, read_or_empty, write_batch
from filefeed.sources.tables import Tables
from filefeed.streaming.jobs import run
from filefeed.streaming.sources import BACKLOG_FILES, table_stream

HOUR_US = 3_600_000_000
PACKED = {"file_id": "long", "feed": "string", "full_path": "string", "bundle": "string", "size": "long", "md5": "string"}


def waiting_files() -> str:
    """The columns of waiting files: arrival, the hour a file is due, where its row lies, and whether
    that hour is over."""
    return "feed string, full_path string, file_id long, landed long, due long, source string, done boolean"


def first_rows(arrivals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per file, its earliest row so far, the latest arrival, and the first and last batch it came in
    (by their times), in update mode. Ticks have no file."""
    rows = arrivals.unionByName(ticks, allowMissingColumns=True).withColumn("came", F.current_timestamp())
    return rows.groupBy("file_id").agg(
        F.min(F.struct("landed", "feed", "full_path", "modified", "source")).alias("r"), F.max("landed").alias("latest"),
        F.min("came").alias("first_came"), F.max("came").alias("last_came")).select("file_id", "r.*", "latest", "first_came", "last_came")


def settle(files: DataFrame, clock: int) -> DataFrame:
    """Decide about the files that are due by ``clock``.

    Adds ``packs`` (to be packed now) and ``kept``: whether a file of the path still waits, as later
    arrivals replace it even if they were packed before it is due.
    """
    path = Window.partitionBy("feed", "full_path")
    later = F.lead("landed").over(path.orderBy("landed", "file_id"))
    over = F.col("due") <= clock
    return files.select(
        *[c for c in files.columns if c != "done"], over.alias("done"),
        (over & ~F.col("done") & F.coalesce(later > F.col("due"), F.lit(True))).alias("packs"),
        F.max(~over).over(path).alias("kept"))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for feed, bundle, path in zip(pdf["feed"], pdf["bundle"], pdf["zip_path"], strict=True):
            fs, p = filesystem(path)
            with fs.open_input_file(p) as f, zipfile.ZipFile(f) as archive:
                rows = []
                for info in archive.infolist():
                    digest = hashlib.md5()
                    with archive.open(info) as body:
                        while chunk := body.read(1 << 20):
                            digest.update(chunk)
                    rows.append((feed, bundle, info.filename, info.file_size, digest.hexdigest()))
                yield pd.DataFrame(rows, columns=["feed", "bundle", "entry", "size", "md5"])


def tick(spark: SparkSession, out_dir: str, at: datetime | None = None) -> None:
    """Tell the stream below ``out_dir`` that all arrivals up to ``at`` (default: now) are in."""
    append(spark.range(0, 1, 1, 1).select(F.lit(at or datetime.now(timezone.utc)).alias("landed_at")), f"{out_dir}/clock")


def stream_bundles_with_late_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   lateness: timedelta = timedelta(hours=24), max_files_per_trigger: int = BACKLOG_FILES,
                                   trigger: dict | None = None) -> DataFrame:
    """Pack the waiting files of each feed at every full hour, and return what was packed.

    A file that replaces a waiting one of its path takes its place; a path sent again after it was packed
    is packed again. Arrivals may come ``lateness`` out of order and still join the bundle
    of their hour; later ones join the next. Without a ``trigger`` the job reads what is there
    and then lets the clock run until no file waits. Zips are written to ``out_dir/zips``,
    one per feed and hour; their bytes come from the source files that the packed rows lie in.
    """
    use_utc(spark)
    ship_package(spark)
    out = out_dir or fresh_dir(spark, "late_bundles")
    late = int(lateness.total_seconds() * 1e6)
    if not batch_committed(f"{out}/start", 0):
        # A first tick long ago, so that the clock can be read as a stream.
        write_batch(spark.createDataFrame([], "landed_at timestamp"), f"{out}/start", 0)
        tick(spark, out, datetime(1970, 1, 2, tzinfo=timezone.utc))
    arrivals = table_stream(spark, tables_dir, "landed_files", max_files_per_trigger).where(
        ~F.col("filename").startswith(".") & F.col("file_id").isNotNull()).select(
        "feed", full_path().alias("full_path"), "file_id", F.unix_micros("landed_at").alias("landed"),
        F.unix_micros("modified_at").alias("modified"), F.col("_metadata.file_path").alias("source"))
    ticks = spark.readStream.schema("landed_at timestamp").parquet(f"{out}/clock").select(F.unix_micros("landed_at").alias("landed"))
    table = Tables(spark, tables_dir).landed_files
    columns = [c.split()[0] for c in waiting_files().split(", ")]

    def wait(session: SparkSession, batch_id: int) -> None:
        """Write the table of waiting files after a batch, and the clock."""
        came = session.read.parquet(f"{out}/came/batch={batch_id:08d}")
        before = session.read.parquet(f"{out}/clocks/batch={batch_id - 1:08d}").first()[0] if batch_id else 0
        clock = max(before, (came.agg(F.max("latest")).first()[0] or 0) - late)
        hour = F.expr(f"greatest(landed + pmod(-landed, {HOUR_US}), modified - pmod(modified, {HOUR_US}) + {HOUR_US})")
        # If that hour is packed already, the file waits for the next.
        due = F.when(hour > before, hour).otherwise((before // HOUR_US + 1) * HOUR_US)
        rows = came.where("file_id IS NOT NULL").withColumns({"due": due, "done": F.lit(False)})
        files = rows.where("first_came = last_came").select(*columns)
        if batch_id:
            waiting = session.read.parquet(f"{out}/waiting/batch={batch_id - 1:08d}").where("kept").select(*columns)
            again = rows.where("first_came < last_came").join(waiting.where("NOT done").select("file_id"), "file_id", "left_semi")
            files = files.unionByName(waiting).unionByName(again.select(*columns))
            behind = rows.where(F.col("landed") <= before).select("feed", "full_path").distinct()
            if not behind.isEmpty():
                # Packed files of their paths may have replaced them.
                past = read_batches(session, f"{out}/waiting", before=batch_id).where("done").select(*columns)
                files = files.unionByName(past.join(behind, ["feed", "full_path"], "left_semi").select(*columns))
            files = first_per_key(files, ["file_id"], [F.col("done").desc(), F.col("landed")])
        write_batch(settle(files, clock), f"{out}/waiting", batch_id)
        write_batch(session.range(0, 1, 1, 1).select(F.lit(clock).cast("long").alias("clock")), f"{out}/clocks", batch_id)

    def pack(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, f"{out}/came", batch_id)
        if not batch_committed(f"{out}/clocks", batch_id):
            wait(session, batch_id)
        if batch_committed(f"{out}/packed", batch_id):
            return
        members = session.read.parquet(f"{out}/waiting/batch={batch_id:08d}").where("packs").select("feed", "full_path", "file_id", "due", "source")
        sources = [r[0] for r in members.select("source").distinct().collect()]
        if not sources:
            return
        stamp = F.date_format(F.timestamp_micros(F.col("due") - HOUR_US), B.BUNDLE_STAMP)
        # Only the files that members lie in are read.
        held = first_per_key(table.where(F.col("_metadata.file_path").isin(sources)).join(members.select("file_id"), "file_id", "left_semi"),
                             ["file_id"], [F.col("landed_at")]).select("file_id", "path", "filename", "content")
        named = B.with_entry_names(members.withColumn("bundle", F.concat(stamp, F.lit(".zip"))).join(held, "file_id"))
        # Two files of one path can only meet in a bundle if one came late; its number sets it apart.
        again = F.count("*").over(Window.partitionBy("feed", "bundle", "entry")) > 1
        named = named.withColumn("entry", F.when(again, F.concat("entry", F.lit("."), "file_id")).otherwise(F.col("entry")))
        archives = write_zip_bundles(named, f"{out}/zips")
        entries = archives.select("feed", "bundle", "zip_path").repartition("zip_path").mapInPandas(
            _read_back, "feed string, bundle string, entry string, size long, md5 string")
        write_batch(named.drop("content").join(entries, ["feed", "bundle", "entry"]).select(*PACKED), f"{out}/packed", batch_id)

    stream = first_rows(arrivals, ticks).writeStream.outputMode("update").foreachBatch(pack)
    with state_on_disk(spark):
        run(stream, f"{out}/checkpoint", trigger)
        if trigger is None:
            last = spark.read.parquet(f"{out}/waiting/batch={batch_ids(f'{out}/waiting')[-1]:08d}").where("NOT done").agg(F.max("due")).first()[0]
            if last is not None:
                tick(spark, out, datetime.fromtimestamp(last / 1e6, timezone.utc) + lateness)
                run(stream, f"{out}/checkpoint")
    return read_or_empty(spark, f"{out}/packed", ", ".join(f"{name} {kind}" for name, kind in PACKED.items())).select(*PACKED)
