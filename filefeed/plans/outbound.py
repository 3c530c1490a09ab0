"""Jobs that talk to remote systems: FTP fetches, HTTP notifications, remote polling,
and the whole unpack-deliver-announce job."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filefeed.functions.http import request_columns
from filefeed.operators import listing as L
from filefeed.operators.dedupe import current_remote, first_per_key
from filefeed.plans.content import _files, unpack
from filefeed.plans.delivery import existing_entries, quota_levels, write_planned_files
from filefeed.operators.planning import plan_deliveries
from filefeed.functions.destinations import target_dir
from filefeed.operators.joins import broadcast_if_small
from filefeed.plans.notices import routed_messages
from filefeed.session import fresh_dir, materialize, use_utc
from filefeed.sinks.files import folder_exists
from filefeed.sinks.http import send_requests, upload_files
from filefeed.sinks.messages import publish
from filefeed.sinks.tables import append, partition_values, read_batches, write_batch
from filefeed.sources.folders import fetch_files, write_tree
from filefeed.sources.remote import apply_completions, fetch_remote
from filefeed.sources.tables import Tables
from filefeed.streaming.jobs import run
from filefeed.streaming.sources import BACKLOG_FILES, table_stream

AS_OF = datetime(2026, 3, 10, 9, 30, tzinfo=timezone.utc)


def fetch_remote_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       opener=None) -> DataFrame:
    """Fetch each order's file over FTP (the listing's case-blind match, else the requested
    name) and route it to success, not.found, permission.denied or comms.failure."""
    t = Tables(spark, tables_dir)
    cur = L.files_only(current_remote(t.remote_listing))
    orders = t.fetch_orders.select("order_id", "host", "port", "dir", "name")
    req_dir = F.regexp_replace(F.col("dir"), "/+$", "")
    looked = L.lookup_case_blind(orders, cur, req_dir)
    reqs = looked.select("order_id", "host", "port",
                         F.concat(req_dir, F.lit("/"), F.coalesce("matched_name", "name")).alias("remote_path"))
    out = out_dir or fresh_dir(spark, "fetch")
    fetch_remote(reqs, opener).write.mode("errorifexists").parquet(out)
    got = spark.read.parquet(out)
    return got.select("order_id", "host", "port", "remote_path", "route", "size", "md5", "error")


def notify_http(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                make_transport=None) -> DataFrame:
    """Send each outbound request and return status and body; non-2xx replies route to failure."""
    r = Tables(spark, tables_dir).outbound_requests
    cols = request_columns()
    built = r.select("request_id", *[cols[k].alias(k) for k in
                                     ("route", "method", "full_url", "content_type", "body")])
    out = out_dir or fresh_dir(spark, "notify")
    send_requests(built, make_transport).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("request_id", "route", "status", "body")


def upload_files_over_http(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           make_transport=None) -> DataFrame:
    """Upload the file behind each POST notification (its latest landed version) to the
    notification's URL as a multipart form; requests without a file route to ``not.found``."""
    t = Tables(spark, tables_dir)
    posts = t.outbound_requests.where(F.upper("method") == "POST").select("request_id", "file_id", "url")
    wanted = posts.select("file_id").distinct()
    versions = t.landed_files.select("file_id", "landed_at", "filename", "content").join(wanted, "file_id", "left_semi")
    files = first_per_key(versions, ["file_id"], [F.col("landed_at").desc()])
    out = out_dir or fresh_dir(spark, "uploads")
    upload_files(posts.join(files, "file_id"), make_transport).write.mode("errorifexists").parquet(out)
    sent = spark.read.parquet(out)
    return posts.join(sent, "request_id", "left").select(
        "request_id", F.coalesce("route", F.lit("not.found")).alias("route"), "url", "field", "filename", "size", "md5")


def carry_out_orders(orders: DataFrame, out_dir: str, opener=None) -> DataFrame:
    """Fetch each ordered file, save all bytes, then complete the sources of fetched files.

    ``source`` is ``kept``, ``moved``, ``gone`` (an earlier order moved or deletes it),
    ``warning`` (the move failed; the fetch stands) or ``delete``: sources are never removed
    here, so these are left to the owner of the remote tree. Writes ``fetched`` (with the
    bytes) and one ``fetch`` event per order to ``events`` below ``out_dir``.
    """
    spark = orders.sparkSession
    folder = F.regexp_replace("dir", "/+$", "")
    asked = orders.withColumn("remote_path", F.concat(folder, F.lit("/"), "name"))
    fetch_remote(asked, opener).write.mode("errorifexists").parquet(f"{out_dir}/fetched")
    fetched = spark.read.parquet(f"{out_dir}/fetched").select("order_id", "route", "size", "md5")

    completion = F.lower("completion")
    action = (F.when((completion == "move file") & F.col("move_to").isNotNull(), "move")
              .when(completion == "delete file", "delete").otherwise("keep"))
    done = asked.withColumn("action", action).join(fetched, "order_id")
    changing = (F.col("route") == "success") & (F.col("action") != "keep")
    first = first_per_key(done.where(changing), ["host", "remote_path"], [F.col("requested_at"), F.col("order_id")])
    target = F.concat(F.regexp_replace("move_to", "/+$", ""), F.lit("/"), "name")
    plan = first.select("order_id", "host", "port", "requested_at", F.col("remote_path").alias("source"), "action", target.alias("target"))
    apply_completions(plan, opener).write.mode("errorifexists").parquet(f"{out_dir}/completions")
    status = spark.read.parquet(f"{out_dir}/completions")
    source = (F.when(F.col("route") != "success", None).when(F.col("action") == "keep", "kept")
              .when(F.col("status").isNull(), "gone").when(F.col("action") == "delete", "delete")
              .when(F.col("status") == "done", "moved").otherwise("warning"))
    result = done.join(status, "order_id", "left").withColumn("source", source)
    append(result.select(F.xxhash64(F.lit(out_dir), "order_id").alias("event_id"), F.lit(None).cast("long").alias("file_id"),
                         F.col("remote_path").alias("full_path"), F.lit("fetch").alias("event"), F.col("route").alias("outcome"),
                         F.current_timestamp().alias("event_at"), F.concat(F.lit("ftp://"), "host", "remote_path").alias("uri")),
           f"{out_dir}/events")
    return result.select("order_id", "route", "size", "md5", "source")


def mirror_files(files: DataFrame, root: str) -> DataFrame:
    """Bring a folder tree up to date with ``files(dir, name, content)``, writing only what is
    new or changed; other files of the tree stay.

    ``action`` is ``create``, ``update``, ``same`` or ``failure`` (unreadable source, or not
    written); size and md5 are read back from the tree. The actions are saved before
    anything is written, so a repeated task does not change them.
    """
    folder = F.regexp_replace("dir", "/+$", "")
    named = files.select(folder.alias("dir"), "name", "content",
                         F.ltrim(F.concat(folder, F.lit("/"), "name"), F.lit("/")).alias("rel_path"))
    there = fetch_files(named.where("content IS NOT NULL"), root).select("rel_path", F.col("route").alias("found"), F.sha2("content", 256).alias("old"))
    action = (F.when(F.col("new").isNull(), "failure").when(F.col("found") == "not.found", "create")
              .when(F.col("old") == F.col("new"), "same").otherwise("update"))
    plan = materialize(named.select("dir", "name", "rel_path", F.sha2("content", 256).alias("new"))
                       .join(there, "rel_path", "left").select("dir", "name", "rel_path", action.alias("action")))
    changed = named.join(plan.where(F.col("action").isin("create", "update")).select("rel_path"), "rel_path", "left_semi")
    receipts = materialize(write_tree(changed.withColumn("modified_at", F.lit(None).cast("timestamp")), root))
    failed = receipts.where("status <> 'written'").select("rel_path", "status")
    final = plan.join(failed, "rel_path", "left").withColumn("action", F.when(F.col("status").isNull(), F.col("action")).otherwise("failure"))
    after = fetch_files(final.where("action <> 'failure'"), root).select(
        "rel_path", F.octet_length("content").cast("long").alias("size"), F.md5("content").alias("md5"))
    return final.join(after, "rel_path", "left").select("dir", "name", "action", "size", "md5")


def stream_remote_polling(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          min_age: timedelta = timedelta(minutes=1), per_directory: int = 5000,
                          opener=None, trigger: dict | None = None) -> DataFrame:
    """Poll remote listings as a stream; each micro-batch fetches files that are visible,
    at least ``min_age`` old at poll time, and not fetched successfully before.

    Every file that was ready is kept in a pending table. Each micro-batch plans all of it that
    is not fetched yet and tries each of these files once, in passes of ``per_directory`` files;
    so failed fetches are retried with the next batch and none is forgotten. As every batch retries them,
    one batch takes all listings that have arrived, up to ``BACKLOG_FILES`` files. The bytes
    are saved in the same write as the receipt (``receipts``, column ``content``).
    """
    use_utc(spark)
    out = out_dir or fresh_dir(spark, "remote_polling")
    receipts = f"{out}/receipts"
    t = Tables(spark, tables_dir)
    done_log = (t.transfer_events.where((F.lower("event") == "fetch") & (F.lower("outcome") == "success"))
                .select("uri"))
    stream = table_stream(spark, tables_dir, "remote_listing", BACKLOG_FILES)

    def poll(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        ready = (current_remote(batch)
                 .where(~F.col("is_dir") & ~F.col("is_link") & ~L.hidden_entry()
                        & (F.col("modified_at") <= F.col("listed_at") - F.expr(
                            f"interval {int(min_age.total_seconds())} seconds")))
                 .withColumn("uri", F.concat(F.lit("ftp://"), "host", "dir", F.lit("/"), "name")))
        write_batch(ready, f"{out}/pending", batch_id)
        pending = current_remote(read_batches(s, f"{out}/pending", before=batch_id + 1).drop("batch"))
        fetched = done_log
        if folder_exists(receipts):
            fetched = fetched.unionByName(s.read.parquet(receipts).where((F.col("route") == "success") & (F.col("batch") < batch_id)).select("uri"))
        place = F.row_number().over(Window.partitionBy("host", "dir").orderBy("name"))
        plan = pending.join(fetched.distinct(), "uri", "left_anti").withColumn("turn", F.floor((place - 1) / per_directory).cast("int"))
        write_batch(plan, f"{out}/plan", batch_id, "turn")
        for turn in partition_values(f"{out}/plan/batch={batch_id:08d}", "turn"):
            todo = s.read.schema(plan.drop("turn").schema).parquet(f"{out}/plan/batch={batch_id:08d}/turn={turn}")
            got = fetch_remote(todo.select(F.col("entry_id").alias("order_id"), "host", F.lit(None).cast("int").alias("port"),
                                           F.concat("dir", F.lit("/"), "name").alias("remote_path")), opener)
            write_batch(got.withColumn("uri", F.concat(F.lit("ftp://"), "host", "remote_path")), f"{receipts}/turn={turn}", batch_id)

    run(stream.writeStream.foreachBatch(poll), f"{out}/checkpoint", trigger)
    if folder_exists(receipts):
        return spark.read.parquet(receipts).select("order_id", "host", "remote_path", "route", "size", "md5",
                                                   "uri", "batch")
    else:
        return spark.createDataFrame([], "order_id long, host string, remote_path string, route string, "
                                         "size long, md5 string, uri string, batch int")


def unpack_deliver_announce(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """The whole delivery job: decompress, unpack tars, tag name times, deliver every
    resulting file under its feed's conflict and quota rules, then announce each
    delivered file on its topic. Returns one receipt per item: each decoded file or
    archive member (directories aside), and one failure receipt per file that could
    not be decoded or unpacked."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "unpack_deliver")
    unpacked = unpack(_files(spark, tables_dir))
    # Directory entries of archives carry no bytes and are not delivered.
    items = unpacked.where((F.col("route") == "failure") | F.col("content").isNotNull())
    # Delivery order is (file_id, entry_index); a global sort followed by
    # monotonically_increasing_id gives an order-preserving numeric position.
    items = (items.orderBy("file_id", "entry_index")
             .withColumn("item_id", F.monotonically_increasing_id())
             .withColumn("filename", F.substring_index("name", "/", -1)))
    items.write.mode("errorifexists").parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    cfg = broadcast_if_small(t.feed_config.select(
        "feed", "target_dir", "conflict", F.col("max_files").alias("quota"), "create_dirs",
        F.lit(True).alias("_configured")))
    rows = (items.where(F.col("route") == "success").join(cfg, "feed", "left")
            .select(F.col("item_id").alias("file_id"), "feed", "filename", "path", "quota", "create_dirs",
                    "conflict", "_configured", F.when(F.col("_configured"), target_dir()).alias("dir"))
            .withColumn("target_path", F.concat("dir", "filename")))
    planned = plan_deliveries(rows.where(F.col("_configured").isNotNull()), existing_entries(t.target_listing),
                              quota_levels(t.feed_config))
    unconfigured = rows.where(F.col("_configured").isNull()).withColumn("action", F.lit("failure"))
    not_unpacked = (items.where(F.col("route") == "failure")
                    .select(F.col("item_id").alias("file_id"), "feed", "filename",
                            F.lit(None).cast("string").alias("target_path"), F.lit("failure").alias("action")))
    plan = (planned.unionByName(unconfigured, allowMissingColumns=True)
            .unionByName(not_unpacked, allowMissingColumns=True).drop("_configured"))
    plan = plan.withColumn("route", F.when(F.col("action").isin("write", "replace", "ignore"), "success")
                           .otherwise("failure"))
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    content = items.select(F.col("item_id").alias("file_id"), "content")
    write_planned_files(plan.withColumn("modified_at", F.lit(None).cast("timestamp")), content,
                        f"{out}/tree").write.mode("errorifexists").parquet(f"{out}/_written")
    errors = spark.read.parquet(f"{out}/_written").where("status <> 'written'").select("target_path", "status")
    plan = (plan.join(errors, "target_path", "left")
            .withColumn("route", F.when(F.col("status").isNotNull(), "failure").otherwise(F.col("route"))).drop("status"))
    delivered = (plan.where((F.col("route") == "success") & F.col("action").isin("write", "replace"))
                 .select("file_id", F.col("dir").alias("absolute_path"))
                 .join(items.select(F.col("item_id").alias("file_id"), "feed", "filename", "content",
                                    F.octet_length("content").cast("long").alias("size")), "file_id"))
    msgs = routed_messages(delivered, t.feed_config, as_of)
    publish(msgs.select("cluster", "topic", "key", "value"), f"{out}/messages")
    append(plan.select("file_id", "target_path", "action", "route"), f"{out}/receipts")
    receipts = spark.read.parquet(f"{out}/receipts")
    return receipts.join(items.select(F.col("item_id").alias("file_id"), F.col("file_id").alias("source_id"),
                                      "entry_index"), "file_id").select(
        F.col("source_id").alias("file_id"), "entry_index", "target_path", "action", "route")

