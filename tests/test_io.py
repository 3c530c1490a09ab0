"""Folder streams, complete scans, route outputs, write metadata and delivery reruns."""

import glob
import os
import stat

from filefeed.operators import enrich
from filefeed.sinks.files import filesystem, write_atomic
from filefeed.sinks.tables import write_routes
from filefeed.streaming.jobs import run
from filefeed.streaming.sources import folder_stream


def make_tree(root):
    files = {"a.txt": b"alpha", "sub/b.txt": b"beta", "sub/.hidden": b"h", "_x.txt": b"u", "empty.txt": b"",
             "sub/deeper/b c%.txt": b"space"}
    fs, base = filesystem(root)
    for rel, data in files.items():
        write_atomic(fs, f"{base}/{rel}", data)
    return files


def test_folder_stream_emits_each_file_once(spark, scratch):
    make_tree(f"{scratch}/tree")
    stream = folder_stream(spark, f"{scratch}/tree", max_files_per_trigger=1)
    for _ in range(2):
        run(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out").select("path", "filename").collect()
    assert sorted((r.path, r.filename) for r in got) == [("/", "a.txt"), ("sub/", "b.txt"),
                                                          ("sub/deeper/", "b c%.txt")]


def test_write_routes_splits_once(spark, scratch):
    df = spark.createDataFrame([(1, "success"), (2, "failure"), (3, "success")], "id long, route string")
    parts = write_routes(df, f"{scratch}/routes")
    assert sorted(r.id for r in parts["success"].collect()) == [1, 3]
    assert [r.id for r in parts["failure"].collect()] == [2]


def test_write_metadata_and_no_temporaries(scratch):
    fs, base = filesystem(scratch)
    write_atomic(fs, f"{base}/d/f.bin", b"x", mtime_s=1_700_000_000, mode=0o640, owner="no-such-user")
    st = os.stat(f"{base}/d/f.bin")
    assert stat.S_IMODE(st.st_mode) == 0o640 and int(st.st_mtime) == 1_700_000_000
    assert os.listdir(f"{base}/d") == ["f.bin"]


def test_enrichers_add_columns(spark):
    df = spark.createDataFrame([("Z_SURF_I_54304_20210714220000_O-cca.txt", "750", "application/gzip", "F", "p/")],
                               "filename string, permissions string, mime_type string, feed string, path string")
    out = (df.transform(enrich.with_name_time).transform(enrich.with_name_fields)
           .transform(enrich.with_correction).transform(enrich.with_permissions)
           .transform(lambda d: enrich.with_destination(d, "/arch/${feed}/x")).transform(enrich.resolve_codec))
    r = out.collect()[0]
    assert (r.time, r.station, r.bbb, r.symbolic, r.mode, r.codec) == \
        ("2021-07-14 22:00:00", "54304", "CCA", "rwxr-x---", 488, "gzip")
    assert r.dir == "/arch/F/x/" and r.temp_path == "/arch/F/x/.Z_SURF_I_54304_20210714220000_O-cca.txt"


def test_transfer_log_lines_end_in_crlf(spark, sf0001, scratch):
    from filefeed.plans.ledger import write_transfer_log
    rows = write_transfer_log(spark, sf0001, scratch).collect()
    text = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/log/part-*")))
    lines = text.split(b"\r\n")
    assert lines[-1] == b"" and len(lines) - 1 == len(rows)
    assert sorted(x.decode() for x in lines[:-1]) == sorted(r.line for r in rows)


def test_relative_destination_uses_home(spark):
    df = spark.createDataFrame([("a.txt", "F", "p/")], "filename string, feed string, path string")
    r = enrich.with_destination(df, "in/${feed}", home="/home/u").collect()[0]
    assert r.dir == "/home/u/in/F/"


def test_completion_never_deletes(spark):
    from filefeed.sources.remote import apply_completions
    calls = []

    def opener(host, port):
        class Session:
            def rename(self, a, b):
                calls.append(("rename", a, b))

            def delete(self, a):
                calls.append(("delete", a))

            def quit(self):
                pass
        return Session()

    plan = spark.createDataFrame([(1, "h", 21, "/a", "move", "/b/a"), (2, "h", 21, "/c", "delete", None),
                                  (3, "h", 21, "/d", "keep", None)],
                                 "order_id long, host string, port int, source string, action string, target string")
    got = {r.order_id: r.status for r in apply_completions(plan, opener).collect()}
    assert got == {1: "done", 2: "delete pending", 3: "kept"}


def test_ingest_rerun_ingests_nothing(spark, sf0001, scratch):
    from filefeed.plans.ledger import ingest_landing
    first = ingest_landing(spark, sf0001, scratch).collect()
    assert first and len({r.full_path for r in first}) == len(first)
    events = spark.read.parquet(f"{scratch}/events").collect()
    assert len(events) == len(first) and {e.event for e in events} == {"receive"}
    assert ingest_landing(spark, sf0001, scratch).count() == 0
    stored = spark.read.parquet(f"{scratch}/files")
    assert stored.count() == len(first) and "content" in stored.columns


def test_full_delivery_has_one_receipt_per_item(spark, sf0001, scratch):
    from filefeed.plans.content import _files, unpack
    from filefeed.plans.outbound import unpack_deliver_announce
    got = unpack_deliver_announce(spark, sf0001, out_dir=scratch).collect()
    items = unpack(_files(spark, sf0001)).where("route = 'failure' OR content IS NOT NULL").collect()
    key = lambda r: (r.file_id, r.entry_index)
    assert sorted(map(key, got), key=repr) == sorted(map(key, items), key=repr)
    assert all((r.route == "success") == (r.action in ("write", "replace", "ignore")) for r in got)
    msgs = spark.read.parquet(f"{scratch}/messages").count()
    assert msgs == sum(r.action in ("write", "replace") for r in got)
