"""Notices, audit records and HTTP requests built per file.

Keys are JSON built natively; values are the file bytes passed through. Only the
12-row feed configuration is joined, by checked broadcast, so nothing shuffles
except the per-file de-duplication.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.functions.http import request_columns
from filefeed.functions.messages import (CORRECTIONS_TOPIC, MAIN_CLUSTER, MONITORING_TOPIC, monitoring_value,
                                         pointer_key, route_columns, structured_key)
from filefeed.functions.names import full_path, is_correction
from filefeed.operators.dedupe import first_per_key, one_per_file
from filefeed.operators.joins import broadcast_if_small
from filefeed.plans.ledger import sent_files
from filefeed.session import fresh_dir, materialize, use_utc
from filefeed.sinks.messages import publish
from filefeed.sinks.tables import append, read_or_empty
from filefeed.sources.tables import SCHEMAS, Tables

AS_OF = datetime(2026, 3, 10, 9, 30, tzinfo=timezone.utc)


def _meta(t: Tables) -> DataFrame:
    return t.landed_files.select("file_id", "feed", "filename", "absolute_path", "size").distinct()


def structured_envelopes(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The structured notice key of each file, with its bytes as value."""
    use_utc(spark)
    f = one_per_file(Tables(spark, tables_dir).landed_files)
    return f.select("file_id", structured_key(as_of).alias("key"), F.col("content").alias("value"))


def pointer_envelopes(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The unstructured (pointer) notice of each file."""
    use_utc(spark)
    return _meta(Tables(spark, tables_dir)).select("file_id", pointer_key(as_of).alias("key"))


def monitoring_frame(landed: DataFrame, as_of: datetime, system: str) -> DataFrame:
    f = landed.select("file_id", "feed", "filename", "size").distinct()
    return f.select("file_id", F.lit(MONITORING_TOPIC).alias("topic"), F.col("feed").alias("key"),
                    monitoring_value(as_of, system).alias("value"))


def monitoring_records(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                       system: str = "OBS.SITE") -> DataFrame:
    """One audit record per processed file for the monitoring topic."""
    use_utc(spark)
    return monitoring_frame(Tables(spark, tables_dir).landed_files, as_of, system)


def routed_messages(files: DataFrame, config: DataFrame, as_of: datetime) -> DataFrame:
    """Attach each file's notice: cluster, topic, key and value."""
    cfg = broadcast_if_small(config.select("feed", F.col("topic").alias("_topic"),
                                           (F.col("structured") == "1").alias("_structured")))
    j = files.join(cfg, "feed", "left")
    cols = route_columns(as_of, F.col("_structured"), F.coalesce(F.col("_topic"), F.col("feed")))
    return j.select("*", *[c.alias(k) for k, c in cols.items()]).drop("_topic", "_structured")


def route_messages(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Envelope, cluster, topic and value of each file's notice."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    files = one_per_file(t.landed_files)
    return routed_messages(files, t.feed_config, as_of).select("file_id", "cluster", "topic", "key", "value")


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages, null values and value bytes per cluster and topic."""
    return (messages.groupBy("cluster", "topic")
            .agg(F.count("*").alias("messages"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_bytes")))


def publish_file_notices(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                         sink_format: str = "parquet", out_dir: str | None = None,
                         options: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Publish one notice per file to its cluster and topic; counts per destination.

    With ``sink_format='kafka'`` each cluster's options name its brokers; the default
    writes each cluster to its own Parquet folder under ``out_dir``.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    msgs = routed_messages(one_per_file(t.landed_files), t.feed_config, as_of)
    out = out_dir or fresh_dir(spark, "notices")
    written = publish(msgs.select("cluster", "topic", "key", "value"), out, sink_format, options)
    return message_counts(written)


def publish_monitoring_records(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                               system: str = "OBS.SITE", sink_format: str = "parquet",
                               out_dir: str | None = None,
                               options: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Publish one monitoring record per file and report messages and distinct keys."""
    use_utc(spark)
    recs = monitoring_frame(Tables(spark, tables_dir).landed_files, as_of, system)
    out = out_dir or fresh_dir(spark, "monitoring")
    written = publish(recs.select(F.lit("main").alias("cluster"), "topic", "key", "value"),
                      out, sink_format, options)
    return (written.groupBy("topic")
            .agg(F.count("*").alias("messages"), F.countDistinct("key").alias("keys")))


def send_structured_backlog(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                            out_dir: str | None = None, sink_format: str = "parquet",
                            options: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Publish every structured file that was never sent, with notices without size fields,
    and log a successful send for each.

    Sends are logged in ``out_dir/events``, which counts as part of the event log: a rerun
    with the same ``out_dir`` publishes nothing again.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out, run = out_dir or fresh_dir(spark, "backlog"), uuid.uuid4().hex
    log = t.transfer_events.unionByName(read_or_empty(spark, f"{out}/events", SCHEMAS["transfer_events"]))
    structured = broadcast_if_small(t.feed_config.where("structured = '1'").select("feed", F.col("topic").alias("_topic")))
    waiting = t.landed_files.join(structured, "feed").join(sent_files(log), "file_id", "left_anti")
    latest = first_per_key(waiting, ["file_id"], [F.col("landed_at").desc()])
    messages = latest.select(
        F.lit(MAIN_CLUSTER).alias("cluster"), F.when(is_correction("filename"), CORRECTIONS_TOPIC).otherwise(F.col("_topic")).alias("topic"),
        structured_key(as_of, size=None).alias("key"), F.col("content").alias("value"), "file_id", full_path().alias("full_path"))
    sent = materialize(publish(messages, f"{out}/messages/{run}", sink_format, options)
                       .select("file_id", "full_path", "topic", "key", F.md5("value").alias("md5")))
    append(sent.select(F.xxhash64(F.lit(run), "file_id").alias("event_id"), "file_id", "full_path", F.lit("send").alias("event"),
                       F.lit("success").alias("outcome"), F.current_timestamp().alias("event_at"),
                       F.concat(F.lit("topic://"), "topic").alias("uri")), f"{out}/events")
    return sent.select("file_id", "topic", "key", "md5")


def build_http_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outgoing HTTP request of each notification: method, URL, content type and body."""
    r = Tables(spark, tables_dir).outbound_requests
    cols = request_columns()
    return r.select("request_id", *[cols[k].alias(k) for k in
                                    ("route", "method", "full_url", "content_type", "body")])
