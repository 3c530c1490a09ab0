"""Jobs over remote (FTP) listings and fetch orders.

A listing is polled repeatedly, so most jobs first take the current state: per
(host, dir, name) the newest poll row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filefeed.operators import listing as L
from filefeed.operators.dedupe import current_remote
from filefeed.sources.tables import Tables


def filter_remote_listing(spark: SparkSession, tables_dir: str, file_pattern: str = r"[^.].*",
                          path_pattern: str = r"/pub/obs/surf(/.*)?") -> DataFrame:
    """Entries a remote scan takes: plain files, not hidden by a dotted name or directory,
    whose name and directory fully match the patterns."""
    rl = Tables(spark, tables_dir).remote_listing
    return L.filter_listing(rl, file_pattern, path_pattern).select("entry_id", "host", "dir", "name")


def remote_size_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive polls of one remote file whose sizes differ: it was still being written."""
    rl = L.files_only(Tables(spark, tables_dir).remote_listing)
    pairs = L.consecutive_pairs(rl, ["host", "dir", "name"], ["listed_at", "entry_id"], ["size"])
    return (pairs.where(F.col("prev_size") != F.col("size"))
            .select("host", "dir", "name", "listed_at", "prev_listed_at", "prev_size", "size"))


def remote_tree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, its current tree: files, bytes, directories, links, hidden entries, depth."""
    cur = current_remote(Tables(spark, tables_dir).remote_listing)
    is_file = ~F.col("is_dir") & ~F.col("is_link")
    return cur.groupBy("host").agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(F.col("is_dir") & ~F.col("is_link"), 1)).alias("dirs"),
        F.count(F.when(F.col("is_link"), 1)).alias("links"),
        F.coalesce(F.sum(F.when(is_file, F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(L.hidden_entry(), 1)).alias("hidden"),
        F.max("depth").alias("max_depth"))


def case_conflicts_in_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories holding names that differ only in case, where a case-blind lookup is ambiguous."""
    cur = L.files_only(current_remote(Tables(spark, tables_dir).remote_listing))
    g = (cur.groupBy("host", "dir", F.lower("name").alias("lower_name"))
         .agg(F.array_sort(F.collect_set("name")).alias("names")))
    return (g.where(F.size("names") >= 2)
            .select("host", "dir", "lower_name", "names", F.col("names")[0].alias("winner")))


def cap_per_directory(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """At most ``n`` files per remote directory, the first by name; every directory gets the full cap."""
    cur = L.files_only(current_remote(Tables(spark, tables_dir).remote_listing))
    return L.cap_per_directory(cur.select("host", "dir", "name"), n).select("host", "dir", "name", "rank")


def lookup_remote_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch order's file found in its directory ignoring case (smallest name wins)."""
    t = Tables(spark, tables_dir)
    cur = L.files_only(current_remote(t.remote_listing))
    orders = t.fetch_orders.select("order_id", "host", "dir", "name")
    req_dir = F.regexp_replace(F.col("dir"), "/$", "")
    out = L.lookup_case_blind(orders, cur, req_dir)
    return out.select("order_id", "matched_name", F.col("matched_size").alias("size"),
                      F.col("matched_modified_at").alias("modified_at"))


def plan_remote_fetch(spark: SparkSession, tables_dir: str, per_directory: int = 5000) -> DataFrame:
    """The next remote fetch: current visible files, minus those already fetched,
    at most ``per_directory`` per directory in name order."""
    t = Tables(spark, tables_dir)
    cur = current_remote(t.remote_listing)
    visible = cur.where(~F.col("is_dir") & ~F.col("is_link") & ~L.hidden_entry())
    fetched = (t.transfer_events.where((F.lower("event") == "fetch") & (F.lower("outcome") == "success"))
               .select("uri").distinct())
    fresh = visible.withColumn("uri", F.concat(F.lit("ftp://"), "host", "dir", F.lit("/"), "name")) \
        .join(fetched, "uri", "left_anti")
    capped = L.cap_per_directory(fresh, per_directory)
    return capped.select("host", "dir", "name", "size", "modified_at", "listed_at")



def remote_fetch_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: remote files fetched successfully, and the mean and largest delay (seconds)
    from a file's first listing to its first successful fetch."""
    t = Tables(spark, tables_dir)
    files = L.files_only(t.remote_listing)
    first_seen = (files.groupBy("host", "dir", "name").agg(F.min("listed_at").alias("first_listed"))
                  .withColumn("uri", F.concat(F.lit("ftp://"), "host", "dir", F.lit("/"), "name")))
    fetched = (t.transfer_events.where((F.lower("event") == "fetch") & (F.lower("outcome") == "success"))
               .groupBy("uri").agg(F.min("event_at").alias("fetched_at")))
    lag = (F.unix_micros("fetched_at") - F.unix_micros("first_listed")) / F.lit(1_000_000)
    return (first_seen.join(fetched, "uri").withColumn("lag_s", lag)
            .groupBy("host").agg(F.count("*").alias("fetched"), F.avg("lag_s").alias("mean_lag_s"),
                                 F.floor(F.max("lag_s")).cast("long").alias("max_lag_s")))
