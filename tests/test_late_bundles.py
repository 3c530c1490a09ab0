"""Hourly bundles of a stream of made-up arrivals, some of them late."""

import hashlib
import subprocess
import sys
from datetime import datetime, timedelta, timezone

from pyspark import cloudpickle
from pyspark.sql import GroupedData

from filefeed.session import STATE_STORE
from filefeed.streaming.late_bundles import stream_bundles_with_late_files, waiting_files

SCHEMA = ("file_id long, feed string, filename string, path string, absolute_path string, modified_at timestamp, "
          "landed_at timestamp, content binary")


def at(clock):
    hours, minutes = clock.split(":")
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(hours=int(hours), minutes=int(minutes))


def arrive(spark, folder, *files):
    """One more file of the landing table: number, name, modify time, arrival."""
    rows = [(i, "F", name, "d/", "/in/d/", at(modified), at(landed), b"%d" % i) for i, name, modified, landed in files]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landed_files.parquet")


def packed(found):
    rows = found.collect()
    assert all(r.md5 == hashlib.md5(b"%d" % r.file_id).hexdigest() for r in rows)
    assert len({r.file_id for r in rows}) == len(rows)
    return {r.file_id: int(r.bundle[8:10]) for r in rows}


def test_waiting_files_are_packed_once_and_replaced(spark, scratch):
    arrive(spark, scratch, (1, "a", "0:50", "1:10"), (2, "a", "0:55", "1:20"), (3, "b", "1:00", "2:00"), (4, "c", "3:30", "1:30"), (5, ".x", "1:00", "1:00"))
    arrive(spark, scratch, (6, "b", "1:00", "2:01"), (1, "a", "0:50", "4:00"), (7, "d", "0:10", "1:05"))
    found = stream_bundles_with_late_files(spark, scratch, f"{scratch}/out")
    # File 2 replaced 1 before its hour; 4 waits until its modify time has passed.
    want = {2: 1, 3: 1, 4: 3, 6: 2, 7: 1}
    assert packed(found) == want
    arrive(spark, scratch, (8, "e", "5:00", "5:10"))
    assert packed(stream_bundles_with_late_files(spark, scratch, f"{scratch}/out")).keys() == {*want, 8}


def test_a_file_behind_the_clock_joins_the_next_bundle(spark, scratch):
    out, now = f"{scratch}/out", {"availableNow": True}
    arrive(spark, scratch, (1, "a", "0:50", "1:10"), (2, "b", "4:00", "5:30"))
    first = stream_bundles_with_late_files(spark, scratch, out, lateness=timedelta(0), trigger=now)
    assert packed(first) == {1: 1}
    arrive(spark, scratch, (3, "late", "0:50", "1:20"), (4, "c", "6:00", "7:15"))
    assert packed(stream_bundles_with_late_files(spark, scratch, out, lateness=timedelta(0), trigger=now)) == {1: 1, 2: 5, 3: 5}


def test_the_state_is_sent_with_its_code():
    """A Python process that cannot import this package can start it."""
    load = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-I", "-c", load], input=cloudpickle.dumps(waiting_files()), cwd="/", check=True)


def test_runs_whatever_state_store_the_session_uses(spark, scratch):
    before = spark.conf.get(STATE_STORE)
    other = before.replace("RocksDBStateStoreProvider", "HDFSBackedStateStoreProvider")
    spark.conf.set(STATE_STORE, other)
    try:
        arrive(spark, scratch, (1, "a", "0:50", "1:10"))
        assert packed(stream_bundles_with_late_files(spark, scratch, f"{scratch}/out")) == {1: 1}
        assert spark.conf.get(STATE_STORE) == other
    finally:
        spark.conf.set(STATE_STORE, before)


def test_later_batches_replace_files_that_wait_or_were_packed(spark, scratch):
    """Arrivals of one path in three batches: file 3 replaces 2 while it waits, 4 lands late, before 3 was packed."""
    out, now = f"{scratch}/out", {"availableNow": True}
    arrive(spark, scratch, (1, "a", "0:50", "1:10"), (2, "a", "0:50", "3:10"), (9, "z", "0:50", "3:20"))
    assert packed(stream_bundles_with_late_files(spark, scratch, out, lateness=timedelta(0), trigger=now)) == {1: 1}
    arrive(spark, scratch, (3, "a", "0:50", "3:40"), (2, "a", "0:50", "3:50"), (1, "a", "0:50", "1:05"), (10, "z", "0:50", "4:30"))
    assert packed(stream_bundles_with_late_files(spark, scratch, out, lateness=timedelta(0), trigger=now)) == {1: 1, 3: 3, 9: 3}
    arrive(spark, scratch, (4, "a", "0:50", "3:30"), (11, "y", "0:50", "6:30"))
    assert packed(stream_bundles_with_late_files(spark, scratch, out, lateness=timedelta(0), trigger=now)) == {1: 1, 3: 3, 9: 3, 10: 4}


def test_the_state_needs_no_python_process_beside_the_session(spark, scratch, monkeypatch):
    """Spark starts one for ``transformWithState``, which cannot run everywhere."""
    monkeypatch.setattr(GroupedData, "transformWithState", None)
    arrive(spark, scratch, (1, "a", "0:50", "1:10"))
    assert packed(stream_bundles_with_late_files(spark, scratch, f"{scratch}/out")) == {1: 1}
