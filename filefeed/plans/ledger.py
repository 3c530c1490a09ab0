"""Jobs over the append-only transfer event log.

The log is at-least-once: exact repeated rows occur and event names vary in case,
so every job compares events case-blind and counts distinct ``event_id``. State
per file or path is one aggregate keyed by ``file_id`` or ``full_path``; the join
back to the landing table reuses that hash partitioning.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from filefeed.functions import names as N
from filefeed.operators.dedupe import current_per_path
from filefeed.session import fresh_dir, use_utc
from filefeed.sinks.tables import append, read_or_empty, upsert
from filefeed.sources.tables import Tables

AS_OF = datetime(2026, 3, 10, 9, 30, tzinfo=timezone.utc)


def _is(event: str, outcome: str | None = None) -> Column:
    cond = F.lower(F.col("event")) == event
    if outcome is not None:
        cond = cond & (F.lower(F.col("outcome")) == outcome)
    return cond


def _any(cond: Column) -> Column:
    return F.coalesce(F.max(cond.cast("int")), F.lit(0)) == 1


def delivery_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day of first receipt: files received and how many were sent successfully."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    ev = t.transfer_events.where(F.col("file_id").isNotNull())
    per_file = (ev.groupBy("file_id")
                .agg(F.min(F.when(_is("receive"), F.col("event_at"))).alias("received_at"),
                     _any(_is("send", "success")).alias("sent"))
                .where(F.col("received_at").isNotNull()))
    feeds = t.landed_files.select("file_id", "feed").distinct()
    return (per_file.join(feeds, "file_id", "left")
            .groupBy("feed", F.to_date("received_at").alias("day"))
            .agg(F.count("*").alias("received"), F.count(F.when(F.col("sent"), 1)).alias("sent"))
            .withColumn("rate", F.col("sent") / F.col("received")))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose first send failed: attempts, whether a later send succeeded, first and last send."""
    ev = Tables(spark, tables_dir).transfer_events.where(F.col("file_id").isNotNull() & _is("send"))
    first = F.min(F.struct("event_at", "event_id", F.lower("outcome").alias("outcome")))
    return (ev.groupBy("file_id")
            .agg(first.alias("_first"), F.countDistinct("event_id").alias("attempts"),
                 _any(F.lower(F.col("outcome")) == "success").alias("recovered"),
                 F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at"))
            .where(F.col("_first.outcome") == "failure")
            .select("file_id", "attempts", "recovered", "first_at", "last_at"))


def backlog_per_feed(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per feed: landed files not yet sent successfully by ``as_of``, and the oldest of them."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    cut = F.lit(as_of).cast("timestamp")
    files = (t.landed_files.groupBy("file_id", "feed").agg(F.min("landed_at").alias("landed_at"))
             .where(F.col("landed_at") <= cut))
    sent = (t.transfer_events.where(_is("send", "success") & (F.col("event_at") <= cut)
                                    & F.col("file_id").isNotNull())
            .select("file_id").distinct())
    pending = files.join(sent, "file_id", "left_anti")
    return (pending.groupBy("feed")
            .agg(F.count("*").alias("pending"), F.min("landed_at").alias("oldest"))
            .withColumn("age_s", F.floor((F.unix_micros(cut) - F.unix_micros("oldest")) / F.lit(1_000_000))
                        .cast("long")))


def sent_files(events: DataFrame) -> DataFrame:
    """The ``file_id`` of each file with a successful send."""
    return events.where(_is("send", "success") & F.col("file_id").isNotNull()).select("file_id").distinct()


def ledger_states(events: DataFrame) -> DataFrame:
    """One current state per source path from the event log.

    ``done`` once any send succeeded; else ``in_flight`` once queued; else ``failed``
    after a failed send; else ``received``.
    """
    g = events.groupBy("full_path").agg(
        _any(_is("send", "success")).alias("_done"), _any(_is("queue")).alias("_queued"),
        _any(_is("send", "failure")).alias("_failed"),
        F.max("event_at").alias("last_at"), F.countDistinct("event_id").alias("events"))
    state = (F.when(F.col("_done"), "done").when(F.col("_queued"), "in_flight")
             .when(F.col("_failed"), "failed").otherwise("received"))
    return g.select("full_path", state.alias("state"), "last_at", "events")


def update_ledger_state(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merge the event log into the ledger table (one row per ``full_path``) and return it.

    Only paths present in the log are rewritten; re-running with the same log writes
    an identical version.
    """
    use_utc(spark)
    ledger = ledger_dir or fresh_dir(spark, "ledger")
    return upsert(spark, ledger, ledger_states(Tables(spark, tables_dir).transfer_events), ["full_path"])


def blocked_paths(events: DataFrame, keep_source: bool = True) -> DataFrame:
    """Paths the landing scan must skip: queued ones, and with ``keep_source`` also those
    already sent successfully (their sources stay in place)."""
    cond = _is("queue")
    if keep_source:
        cond = cond | _is("send", "success")
    return events.where(cond).select("full_path").distinct()


def pending_paths(t: Tables, keep_source: bool = True) -> DataFrame:
    lf = t.landed_files.select(N.full_path().alias("full_path"), "file_id")
    return lf.join(blocked_paths(t.transfer_events, keep_source), "full_path", "left_anti")


def new_files_vs_ledger(spark: SparkSession, tables_dir: str, keep_source: bool = True) -> DataFrame:
    """Landing paths neither in flight nor (with sources kept) already processed."""
    p = pending_paths(Tables(spark, tables_dir), keep_source)
    return p.groupBy("full_path").agg(F.countDistinct("file_id").alias("files"))


def next_fetch_batch(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The next ``n`` pending paths in binary path order, with each path's current file id."""
    t = Tables(spark, tables_dir)
    current = current_per_path(t.landed_files.select("file_id", "absolute_path", "filename", "landed_at"))
    pending = current.join(blocked_paths(t.transfer_events), "full_path", "left_anti")
    top = pending.orderBy("full_path").limit(n).select("full_path", "file_id")
    return top.select(F.row_number().over(Window.orderBy("full_path")).alias("rank"), "full_path", "file_id")


VISIBLE = r"\A(?:[^.].*)\z"

_INGESTED = StructType([StructField("full_path", StringType()), StructField("file_id", LongType())])


def receive_events(files: DataFrame, run: str) -> DataFrame:
    """One ``receive`` event per ingested file, with a stable id per run and path."""
    return files.select(
        F.xxhash64(F.lit(run), "full_path", "file_id").alias("event_id"), "file_id", "full_path",
        F.lit("receive").alias("event"), F.lit("success").alias("outcome"),
        F.current_timestamp().alias("event_at"), F.concat(F.lit("file://"), "full_path").alias("uri"))


def ingest_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   file_pattern: str = VISIBLE) -> DataFrame:
    """Batch ingest of the landing table.

    Takes each path whose name fully matches ``file_pattern`` (default: not starting
    with a dot) and that is neither done nor in flight in the event log, at its
    current version; appends those files (bytes included) to ``out_dir/files`` and
    one ``receive`` event each to ``out_dir/events``. Versions already in the files
    table are skipped, so a rerun against the updated tables ingests nothing.
    """
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "ingest")
    run = uuid.uuid4().hex
    t = Tables(spark, tables_dir)
    current = current_per_path(t.landed_files.where(F.col("filename").rlike(file_pattern)))
    seen = read_or_empty(spark, f"{out}/files", _INGESTED).select("full_path", "file_id")
    batch = (current.join(blocked_paths(t.transfer_events), "full_path", "left_anti")
             .join(seen, ["full_path", "file_id"], "left_anti")
             .withColumn("ingest_run", F.lit(run)))
    append(batch, f"{out}/files")
    stored = spark.read.parquet(f"{out}/files").where(F.col("ingest_run") == run)
    append(receive_events(stored, run), f"{out}/events")
    return stored.select("file_id", "feed", "full_path", "size", "modified_at", "landed_at")


def transfer_log_lines(landed: DataFrame) -> DataFrame:
    """One arrival line per (file_id, landed_at): ``full_path,epochMillis``."""
    rows = landed.select("file_id", "landed_at", N.full_path().alias("full_path")).distinct()
    return rows.withColumn("line", F.concat_ws(",", "full_path", F.unix_millis("landed_at").cast("string")))


def write_transfer_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one arrival line per landed file to a CR LF text log, and the same
    arrivals as ``receive`` events to the event log table."""
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "transfer_log")
    lines = transfer_log_lines(Tables(spark, tables_dir).landed_files)
    lines.select("line").write.mode("append").option("lineSep", "\r\n").text(f"{out}/log")
    events = lines.select(
        F.xxhash64("file_id", "landed_at").alias("event_id"), "file_id", "full_path",
        F.lit("receive").alias("event"), F.lit("success").alias("outcome"),
        F.col("landed_at").alias("event_at"), F.concat(F.lit("file://"), "full_path").alias("uri"))
    append(events, f"{out}/events")
    return lines.select("file_id", "landed_at", "line")


def _strip_slash(c: Column) -> Column:
    return F.regexp_replace(c, "/+$", "")


def fetch_uri(host: str = "host", dir_col: str = "dir", name: str = "name") -> Column:
    """``ftp://host/dir/name`` with the directory's trailing ``/`` removed."""
    return F.concat(F.lit("ftp://"), F.col(host), _strip_slash(F.col(dir_col)), F.lit("/"), F.col(name))


def complete_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch order: keep, move or delete the remote source, only once its fetch is committed.

    The plan is pure; ``filefeed.sources.remote.apply_completions`` carries it out
    against the FTP hosts, treating an already missing source as done and a failed
    move or delete as a warning that leaves the delivery in place.
    """
    t = Tables(spark, tables_dir)
    orders = t.fetch_orders.withColumn("uri", fetch_uri())
    committed = (t.transfer_events.where(_is("fetch", "success")).select("uri").distinct()
                 .withColumn("_committed", F.lit(True)))
    j = orders.join(committed, "uri", "left")
    moving = (F.col("completion") == "Move File") & F.col("move_to").isNotNull()
    action = (F.when(F.col("_committed").isNull(), "keep")
              .when(moving, "move")
              .when(F.col("completion") == "Delete File", "delete")
              .otherwise("keep"))
    target = F.when(action == "move", F.concat(_strip_slash(F.col("move_to")), F.lit("/"), F.col("name")))
    return j.select("order_id", "uri", action.alias("action"), target.alias("target"))
