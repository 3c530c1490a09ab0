"""Reports over the landing table: volumes, latencies, stations and defects.

Each job reads ``landed_files`` (and, where named, ``feed_config``) from a tables
folder and returns one aggregate DataFrame. A file seen by several polls shares
one ``file_id``; every report counts it once, at its earliest ``landed_at``.
Aggregations combine map-side first, so a station or feed holding a large share
of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.functions.permissions import permission_mode
from filefeed.operators.joins import broadcast_if_small
from filefeed.session import use_utc
from filefeed.sources.tables import Tables


def file_meta(landed: DataFrame, *cols: str) -> DataFrame:
    """One row per file_id with the given attribute columns and its earliest ``landed_at``.

    Copies of a file agree on its attributes, so grouping on them is exact and runs
    as a hash aggregate with map-side combine; ``content`` never enters the shuffle.
    """
    return landed.groupBy("file_id", *cols).agg(F.min("landed_at").alias("landed_at"))


def topic_of(filename: str = "filename", topic: str = "topic", feed: str = "feed"):
    """Corrections go to ``corrections``; other files to the feed's topic, else the feed code."""
    return (F.when(N.is_correction(filename), F.lit("corrections"))
            .otherwise(F.coalesce(F.col(topic), F.col(feed))))


def files_per_topic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, distinct stations and bytes each topic receives per observation hour."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    files = file_meta(t.landed_files, "feed", "filename", "size")
    cfg = broadcast_if_small(t.feed_config.select("feed", "topic"))
    st = N.station("filename")
    return (files.join(cfg, "feed", "left")
            .select(topic_of().alias("topic"),
                    F.date_trunc("hour", N.name_ts("filename")).alias("obs_hour"),
                    F.when(st != "", st).alias("station"), "size", "file_id")
            .groupBy("topic", "obs_hour")
            .agg(F.count("file_id").alias("files"),
                 F.countDistinct("station").alias("stations"),
                 F.sum("size").alias("bytes")))


def feed_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per feed and arrival hour, with per-feed and overall subtotals."""
    use_utc(spark)
    files = file_meta(Tables(spark, tables_dir).landed_files, "feed", "size")
    g = (files.withColumn("hour", F.date_trunc("hour", "landed_at"))
         .rollup("feed", "hour")
         .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"),
              F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "hour").when(F.col("_g") == 1, "feed").otherwise("all"))
    return g.select(level.alias("level"), "feed", "hour", "files", "bytes")


def _timed_files(t: Tables) -> DataFrame:
    """Distinct files with a strict name time and their earliest arrival."""
    files = file_meta(t.landed_files, "feed", "filename")
    return (files.withColumn("name_ts", N.name_ts("filename"))
            .where(F.col("name_ts").isNotNull())
            .withColumn("delay_us", F.unix_micros("landed_at") - F.unix_micros("name_ts")))


def arrival_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay (seconds) per feed.

    ``percentile_approx`` keeps a bounded sketch per feed and merges sketches, so a
    feed holding most files costs no more memory than any other.
    """
    use_utc(spark)
    d = _timed_files(Tables(spark, tables_dir)).withColumn("delay_s", F.col("delay_us") / 1e6)
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("feed").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("feed", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def late_files_report(spark: SparkSession, tables_dir: str, late_after_hours: int = 2) -> DataFrame:
    """Per feed and observation day: files, files late by ``late_after_hours`` or more,
    and the largest delay in whole seconds (rounded down)."""
    use_utc(spark)
    d = _timed_files(Tables(spark, tables_dir))
    late_us = late_after_hours * 3600 * 1_000_000
    return (d.groupBy("feed", F.to_date("name_ts").alias("obs_day"))
            .agg(F.count("*").alias("files"),
                 F.count(F.when(F.col("delay_us") >= late_us, 1)).alias("late"),
                 F.max("delay_us").alias("_max"))
            .select("feed", "obs_day", "files", "late",
                    F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_s")))


def _station_files(t: Tables) -> DataFrame:
    files = file_meta(t.landed_files, "feed", "filename")
    return files.withColumn("station", N.station("filename"))


def missing_hourly_reports(spark: SparkSession, tables_dir: str, feed: str = "SURF.HOURLY") -> DataFrame:
    """Hours between a station's first and last report in which it sent nothing.

    Hours are de-duplicated per station before the shuffle, and each station's range
    is generated from its own first and last hour, so the work is bounded by the
    number of station-hours, not by how many files a busy station sends.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    reported = (t.landed_files.where(F.col("feed") == feed).select("filename")
                .select(N.station("filename").alias("station"),
                        F.date_trunc("hour", N.name_ts("filename")).alias("hour"))
                .where((F.col("station") != "") & F.col("hour").isNotNull())
                .distinct())
    spans = reported.groupBy("station").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    every = spans.select("station", F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour"))
    return every.join(reported, ["station", "hour"], "left_anti")


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths landed under more than one file id, with how many distinct contents they carried.

    Contents are compared by SHA-256 computed before the shuffle, so bytes never move.
    """
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files
    rows = lf.select(N.full_path().alias("full_path"), "file_id", "landed_at",
                     F.sha2("content", 256).alias("digest"))
    return (rows.groupBy("full_path")
            .agg(F.countDistinct("file_id").alias("versions"),
                 F.countDistinct("digest").alias("contents"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .where("versions >= 2"))


def corrections_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and corrections per feed and station, with the distinct correction codes."""
    use_utc(spark)
    f = _station_files(Tables(spark, tables_dir))
    code = F.when(N.is_correction("filename"), N.correction_code("filename"))
    return (f.groupBy("feed", "station")
            .agg(F.count("*").alias("files"),
                 F.count(code).alias("corrections"),
                 F.array_sort(F.collect_set(code)).alias("codes")))


def top_stations_per_feed(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with most files in each feed (ties: station ascending)."""
    use_utc(spark)
    f = _station_files(Tables(spark, tables_dir)).where(F.col("station") != "")
    counts = f.groupBy("feed", "station").agg(F.count("*").alias("files"))
    w = Window.partitionBy("feed").orderBy(F.col("files").desc(), F.col("station").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("feed", "rank", "station", "files"))


def distinct_stations_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per feed and observation day (HyperLogLog++)."""
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files
    f = (lf.select("feed", N.station("filename").alias("station"),
                   F.to_date(N.name_ts("filename")).alias("obs_day"))
         .where((F.col("station") != "") & F.col("obs_day").isNotNull()))
    return (f.groupBy("feed", "obs_day")
            .agg(F.approx_count_distinct("station", rsd).cast("double").alias("stations_est")))


def identical_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty contents carried by two or more file ids, with the paths that carried them.

    Groups on MD5 plus SHA-256 and size computed map-side; bytes never shuffle.
    """
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files.where(F.col("size") > 0)
    rows = lf.select("file_id", N.full_path().alias("full_path"), "size",
                     F.md5("content").alias("md5"), F.sha2("content", 256).alias("sha"))
    return (rows.groupBy("md5", "sha", "size")
            .agg(F.countDistinct("file_id").alias("files"),
                 F.array_sort(F.collect_set("full_path")).alias("paths"))
            .where("files >= 2")
            .select("md5", "size", "files", "paths"))


def first_report_per_station_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, station and observation hour: the first report to arrive and how many followed."""
    use_utc(spark)
    f = (_station_files(Tables(spark, tables_dir))
         .withColumn("obs_hour", F.date_trunc("hour", N.name_ts("filename")))
         .where((F.col("station") != "") & F.col("obs_hour").isNotNull()))
    first = F.min(F.struct("landed_at", "file_id"))
    return (f.groupBy("feed", "station", "obs_hour")
            .agg(first.alias("_first"), F.count("*").alias("_n"),
                 F.count(F.when(N.is_correction("filename"), 1)).alias("corrections"))
            .select("feed", "station", "obs_hour", F.col("_first.file_id").alias("first_id"),
                    F.col("_first.landed_at").alias("first_landed"),
                    (F.col("_n") - 1).alias("later"), "corrections"))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how many landed rows carry each kind of defect the file jobs tolerate."""
    use_utc(spark)
    lf = Tables(spark, tables_dir).landed_files
    # Whole-row identity without moving bytes: content by digest, attributes as sorted entries.
    ident = [c for c in lf.columns if c not in ("content", "attributes")]
    rows = lf.select(*ident, F.sha2("content", 256).alias("_digest"),
                     F.array_sort(F.map_entries("attributes")).alias("_attrs"),
                     F.col("attributes").isNull().alias("_attrs_null"))
    repeats = (rows.groupBy(*rows.columns).count()
               .groupBy("feed").agg(F.sum("count").alias("rows"),
                                    F.sum(F.col("count") - 1).alias("repeats")))
    files = lf.select("file_id", "feed", "filename", "size", "mime_type", "permissions").distinct()
    per_feed = files.groupBy("feed").agg(
        F.countDistinct("file_id").alias("files"),
        F.countDistinct(F.when(F.col("mime_type").isNull(), F.col("file_id"))).alias("no_mime"),
        F.countDistinct(F.when(permission_mode("permissions").isNull(), F.col("file_id"))).alias("bad_permissions"),
        F.countDistinct(F.when(N.name_ts("filename").isNull(), F.col("file_id"))).alias("no_time"),
        F.countDistinct(F.when(F.col("filename").startswith("."), F.col("file_id"))).alias("hidden"),
        F.countDistinct(F.when(F.col("size") == 0, F.col("file_id"))).alias("empty"))
    return (repeats.join(per_feed, "feed")
            .select("feed", F.col("rows").cast("long"), F.col("repeats").cast("long"), "files",
                    "no_mime", "bad_permissions", "no_time", "hidden", "empty"))
