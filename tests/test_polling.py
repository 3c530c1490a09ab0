"""Remote polling as a stream: each file is fetched once, across restarts."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from filefeed.plans.outbound import stream_remote_polling
from filefeed.sources.tables import SCHEMAS
from filefeed.streaming.landing_poll import poll_landing_folder


def test_each_file_fetched_once_across_restarts(spark, scratch):
    def opener(host, port):
        class Session:
            def retrbinary(self, cmd, callback):
                callback(b"data for " + cmd[5:].encode())

            def quit(self):
                pass
        return Session()

    tables = f"{scratch}/tables"
    t0 = "2026-03-10 00:00:00"
    # Made-up remote listing: two polls of one tree, the second adding a file.
    rows = [(1, "h.invalid", "/pub", "a.txt", False, False, 10, t0, "rw-r--r--", None, None, 2, "2026-03-10 00:05:00"),
            (2, "h.invalid", "/pub", ".hidden", False, False, 10, t0, "rw-r--r--", None, None, 2, "2026-03-10 00:05:00"),
            (3, "h.invalid", "/pub", "young.txt", False, False, 10, "2026-03-10 00:04:50", "rw-r--r--", None, None, 2,
             "2026-03-10 00:05:00")]

    ddl = ", ".join(f"{f.name} {'string' if f.dataType.simpleString() == 'timestamp' else f.dataType.simpleString()}"
                    for f in SCHEMAS["remote_listing"].fields)

    def frame(rs):
        df = spark.createDataFrame(rs, ddl)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["remote_listing"].fields])

    frame(rows).write.parquet(f"{tables}/remote_listing.parquet/poll=1")
    empty_events = spark.createDataFrame([], SCHEMAS["transfer_events"])
    empty_events.write.parquet(f"{tables}/transfer_events.parquet")
    out = f"{scratch}/out"
    first = stream_remote_polling(spark, tables, out, min_age=timedelta(minutes=1), opener=opener).collect()
    assert sorted((r.remote_path, r.route) for r in first) == [("/pub/a.txt", "success")]
    later = [(4, "h.invalid", "/pub", "a.txt", False, False, 10, t0, "rw-r--r--", None, None, 2, "2026-03-10 00:10:00"),
             (5, "h.invalid", "/pub", "young.txt", False, False, 10, "2026-03-10 00:04:50", "rw-r--r--", None, None,
              2, "2026-03-10 00:10:00")]
    frame(later).write.parquet(f"{tables}/remote_listing.parquet/poll=2")
    both = stream_remote_polling(spark, tables, out, min_age=timedelta(minutes=1), opener=opener).collect()
    assert sorted(r.remote_path for r in both) == ["/pub/a.txt", "/pub/young.txt"]
    batch = {r.remote_path: r.batch for r in both}
    assert batch["/pub/a.txt"] == first[0].batch < batch["/pub/young.txt"]
    assert all(r.route == "success" for r in both)


def test_no_file_is_lost_to_the_cap_or_a_failed_fetch(spark, scratch):
    def opener(host, port):
        class Session:
            def retrbinary(self, cmd, callback):
                # The second poll finds the flag file, from which on b.txt can be read.
                if cmd.endswith("b.txt") and not os.path.exists(f"{scratch}/repaired"):
                    raise OSError("broken connection")
                callback(b"data for " + cmd[5:].encode())

            def quit(self):
                pass
        return Session()

    tables, at = f"{scratch}/tables", "2026-03-10 00:00:00"
    ddl = ", ".join(f"{f.name} {'string' if f.dataType.simpleString() == 'timestamp' else f.dataType.simpleString()}"
                    for f in SCHEMAS["remote_listing"].fields)

    def land(poll, names):
        rows = [(100 * poll + i, "h.invalid", "/pub", n, False, False, 10, at, "rw-r--r--", None, None, 2, f"2026-03-10 0{poll}:05:00")
                for i, n in enumerate(names)]
        df = spark.createDataFrame(rows, ddl)
        df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["remote_listing"].fields]).write.parquet(
            f"{tables}/remote_listing.parquet/poll={poll}")

    land(1, ["a.txt", "b.txt", "c.txt", "d.txt", "e.txt"])
    spark.createDataFrame([], SCHEMAS["transfer_events"]).write.parquet(f"{tables}/transfer_events.parquet")
    stream_remote_polling(spark, tables, f"{scratch}/out", per_directory=2, opener=opener)
    open(f"{scratch}/repaired", "w").close()
    land(2, ["f.txt"])
    stream_remote_polling(spark, tables, f"{scratch}/out", per_directory=2, opener=opener)
    saved = spark.read.parquet(f"{scratch}/out/receipts").where("route = 'success'").collect()
    assert sorted(bytes(r.content) for r in saved) == [f"data for /pub/{n}.txt".encode() for n in "abcdef"]


def test_one_poll_takes_all_listings_and_tries_each_file_once(spark, scratch):
    def opener(host, port):
        raise OSError("no route")

    at, kinds = F.to_timestamp(F.lit("2026-03-10 00:00:00")), {f.name: f.dataType for f in SCHEMAS["remote_listing"].fields}
    made_up = {"entry_id": F.col("id"), "host": F.lit("h.invalid"), "dir": F.lit("/pub"), "name": F.concat(F.col("id"), F.lit(".txt")),
               "is_dir": F.lit(False), "is_link": F.lit(False), "modified_at": at, "listed_at": at + F.expr("interval 1 hour")}
    for part in range(3):
        spark.range(part * 3, part * 3 + 3, numPartitions=1).select(
            *[made_up.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]).write.mode("append").parquet(
            f"{scratch}/tables/remote_listing.parquet")
    spark.createDataFrame([], SCHEMAS["transfer_events"]).write.parquet(f"{scratch}/tables/transfer_events.parquet")
    tried = stream_remote_polling(spark, f"{scratch}/tables", f"{scratch}/out", per_directory=4, opener=opener)
    assert sorted(r.order_id for r in tried.where("route = 'comms.failure'").collect()) == list(range(9))


def test_landing_polls_see_files_of_the_table_that_overlap_in_time(spark, scratch):
    """Made-up arrivals: file 2 replaces file 1 before any poll, but comes in a later file of the table."""
    for rows in ([(1, "a", "2026-03-01 08:00:10"), (3, "b", "2026-03-05 08:00:00")], [(2, "a", "2026-03-01 08:01:00")]):
        landed = F.to_timestamp("landed_at")
        spark.createDataFrame(rows, "file_id long, filename string, landed_at string").select(
            "file_id", "filename", F.lit("/in/").alias("absolute_path"), landed.alias("landed_at"), landed.alias("modified_at"),
            F.lit(1).cast("long").alias("size"), F.lit(b"x").alias("content")).coalesce(1).write.mode("append").parquet(f"{scratch}/landed_files.parquet")
    assert sorted(r.file_id for r in poll_landing_folder(spark, scratch, f"{scratch}/out").collect()) == [2, 3]
