"""Streaming jobs: the final result equals the batch rule, and a restart adds nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.streaming.jobs import (stream_feed_hour_counts, stream_hourly_bundles, stream_ingest_files,
                                     stream_late_file_alerts)
from filefeed.sinks.tables import batch_ids, read_current, read_manifest, upsert, versions
from filefeed.sources.tables import Tables
from filefeed.streaming.sources import table_stream


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_equals_batch_and_restart_adds_nothing(spark, sf001, scratch):
    got = stream_ingest_files(spark, sf001, scratch)
    lf = Tables(spark, sf001).landed_files.where(~F.col("filename").startswith("."))
    w = Window.partitionBy("full_path").orderBy("landed_at", "file_id")
    expect = (lf.withColumn("full_path", N.full_path()).withColumn("rn", F.row_number().over(w)).where("rn = 1"))
    cols = ["file_id", "feed", "full_path", "size", "modified_at", "landed_at"]
    first = rows(got, cols)
    assert first == rows(expect, cols)
    again = stream_ingest_files(spark, sf001, scratch)
    assert rows(again, cols) == first


def test_alerts_equal_batch(spark, sf001, scratch):
    got = stream_late_file_alerts(spark, sf001, scratch)
    lf = Tables(spark, sf001).landed_files
    first = lf.groupBy("file_id").agg(F.min(F.struct("landed_at", "feed", "filename")).alias("r")).select("file_id", "r.*")
    lag = F.floor((F.unix_micros("landed_at") - F.unix_micros(N.name_ts("filename"))) / F.lit(3_600_000_000))
    expect = first.withColumn("lag_hours", lag).where("lag_hours > 6")
    assert rows(got, ["file_id", "lag_hours"]) == rows(expect, ["file_id", "lag_hours"])


def test_hour_counts_equal_batch(spark, sf001, scratch):
    got = stream_feed_hour_counts(spark, sf001, scratch)
    lf = Tables(spark, sf001).landed_files
    files = lf.select("file_id", "feed", "size", F.date_trunc("hour", N.name_ts("filename")).alias("obs_hour")).distinct()
    expect = (files.where(F.col("obs_hour").isNotNull()).groupBy("feed", "obs_hour")
              .agg(F.count("*").alias("files"), F.sum("size").alias("bytes")))
    cols = ["feed", "obs_hour", "files", "bytes"]
    assert rows(got, cols) == rows(expect, cols)


def test_hourly_bundles_close_behind_watermark(spark, sf001, scratch):
    got = stream_hourly_bundles(spark, sf001, scratch)
    lf = Tables(spark, sf001).landed_files.where(~F.col("filename").startswith("."))
    limit = lf.agg(F.max("landed_at")).collect()[0][0]
    files = lf.select("feed", "file_id", "size", N.full_path().alias("p"),
                      F.window("landed_at", "1 hour").alias("w")).distinct()
    per = (files.groupBy("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
           .agg(F.countDistinct("file_id").alias("files"), F.array_sort(F.collect_set("p")).alias("paths")))
    import datetime as dt
    expect = per.where(F.col("window_end") <= F.lit(limit - dt.timedelta(minutes=10)))
    cols = ["feed", "window_start", "files", "paths"]
    assert rows(got, cols) == rows(expect, cols)


def test_sinks_hold_each_key_once_when_files_repeat_them(spark, sf001, scratch):
    """The same rows land again in a second file, and again after a restart."""
    tables = f"{scratch}/tables"
    some = spark.read.parquet(f"{sf001}/landed_files.parquet").limit(300).coalesce(1)
    some.write.parquet(f"{tables}/landed_files.parquet")
    some.write.mode("append").parquet(f"{tables}/landed_files.parquet")
    for turn in range(2):
        stream_ingest_files(spark, tables, f"{scratch}/in")
        stream_late_file_alerts(spark, tables, f"{scratch}/late", late_after_hours=0)
        paths = read_current(spark, f"{scratch}/in/ingested")
        assert 0 < paths.count() == paths.select("full_path").distinct().count()
        alerts = spark.read.parquet(f"{scratch}/late/monitoring")
        assert 0 < alerts.count() == alerts.select("file_id").distinct().count()
        some.write.mode("append").parquet(f"{tables}/landed_files.parquet")


def test_an_earlier_row_in_a_later_batch_takes_its_place(spark, scratch):
    """Made-up arrivals of one path on the 3rd, the earlier one second, and of a path of the 4th."""
    schema = "file_id long, feed string, filename string, path string, absolute_path string, size long, landed_at timestamp"

    def arrive(file_id, day, clock):
        row = (file_id, "F", "a.txt", f"{day}/", f"/in/{day}/", file_id, None)
        rows = spark.createDataFrame([row], schema).withColumn("landed_at", F.to_timestamp(F.lit(f"2026-03-05 {clock}")))
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landed_files.parquet")

    out = f"{scratch}/out"
    arrive(2, "20260303", "08:00:00")
    arrive(4, "20260304", "08:00:00")
    assert rows(stream_ingest_files(spark, scratch, out), ["file_id"]) == [(2,), (4,)]
    before = read_manifest(f"{out}/ingested")["buckets"]
    arrive(1, "20260303", "07:00:00")
    arrive(3, "20260303", "09:00:00")
    assert rows(stream_ingest_files(spark, scratch, out), ["file_id"]) == [(1,), (4,)]
    after = read_manifest(f"{out}/ingested")["buckets"]
    assert {b for b in after if before.get(b) != after[b]} == {"day20260303"}


def test_upserts_rewrite_only_the_buckets_of_their_keys(spark, scratch):
    table = f"{scratch}/table"
    first = spark.range(1000).select("id", F.lit("old").alias("value"))
    assert upsert(spark, table, first.limit(0), ["id"]).count() == 0
    upsert(spark, table, first, ["id"])
    before = read_manifest(table)["buckets"]
    found = upsert(spark, table, spark.createDataFrame([(7, "new")], "id long, value string"), ["id"])
    assert found.count() == 1000 and [r.id for r in found.where("value = 'new'").collect()] == [7]
    changed = {b for b, place in read_manifest(table)["buckets"].items() if before[b] != place}
    assert len(changed) == 1 < len(before)
    assert read_current(spark, table, version=2).where("value = 'new'").count() == 0


def test_a_batch_takes_several_files_of_a_table(spark, scratch):
    some = spark.range(6).select(F.col("id").alias("file_id"), F.lit("F").alias("feed"))
    some.repartition(6, "file_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/landed_files.parquet")

    def sizes(limit):
        found = []
        stream = table_stream(spark, scratch, "landed_files", limit).writeStream.foreachBatch(lambda b, i: found.append(b.count()))
        stream.option("checkpointLocation", f"{scratch}/checkpoint-{limit}").trigger(availableNow=True).start().awaitTermination()
        return found

    assert sizes(None) == [6]
    assert sizes(4) == [4, 2]


def test_bundles_hold_the_files_of_tables_that_overlap_in_time(spark, scratch):
    """Made-up arrivals: each file of the table covers the same hours."""
    for part in range(3):
        rows = [(10 * part + hour, "F", f"{part}-{hour}.txt", "d/", "/in/d/", 1, f"2026-03-05 0{hour}:30:00", b"x") for hour in range(4)]
        spark.createDataFrame(rows, "file_id long, feed string, filename string, path string, absolute_path string, size long, landed_at string, content binary"
                              ).withColumn("landed_at", F.to_timestamp("landed_at")).coalesce(1).write.mode("append").parquet(f"{scratch}/landed_files.parquet")
    got = stream_hourly_bundles(spark, scratch, f"{scratch}/out")
    assert [r.files for r in got.orderBy("window_start").collect()] == [3, 3, 3]


def several_files(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/landed_files.parquet").limit(300).repartition(4).write.parquet(f"{scratch}/landed_files.parquet")


def test_alerts_of_several_files_are_sent_in_one_batch(spark, sf001, scratch):
    several_files(spark, sf001, scratch)
    stream_late_file_alerts(spark, scratch, f"{scratch}/out")
    assert batch_ids(f"{scratch}/out/monitoring") == [0]


def test_several_files_are_merged_into_the_ingested_files_at_once(spark, sf001, scratch):
    several_files(spark, sf001, scratch)
    stream_ingest_files(spark, scratch, f"{scratch}/out")
    assert versions(f"{scratch}/out/ingested") == [1]
    stream_ingest_files(spark, scratch, f"{scratch}/one", max_files_per_trigger=1)
    assert versions(f"{scratch}/one/ingested") == [1, 2, 3, 4]


def many_files(spark, scratch):
    """Made-up arrivals in 20 files of the table, more than one batch per core would take."""
    rows = [(i, "F", f"Z_A_I_58476_20260301000000_O_{i}.BIN", "d/", "/in/20260301/", i) for i in range(20)]
    table = spark.createDataFrame(rows, "file_id long, feed string, filename string, path string, absolute_path string, size long")
    (table.withColumn("landed_at", F.lit("2026-03-02").cast("timestamp")).repartitionByRange(20, "file_id")
     .write.parquet(f"{scratch}/landed_files.parquet"))


def test_a_backlog_of_many_files_is_ingested_at_once(spark, scratch):
    many_files(spark, scratch)
    assert stream_ingest_files(spark, scratch, f"{scratch}/out").count() == 20
    assert versions(f"{scratch}/out/ingested") == [1]


def test_alerts_of_a_backlog_of_many_files_are_sent_at_once(spark, scratch):
    many_files(spark, scratch)
    assert {r.lag_hours for r in stream_late_file_alerts(spark, scratch, f"{scratch}/out").collect()} == {24}
    assert batch_ids(f"{scratch}/out/monitoring") == [0]
