"""Bundle selection rules and the bytes inside written zips."""

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from filefeed.operators import bundles as B
from filefeed.plans.bundles import backfill_hourly_zips, bundle_hourly_zips
from filefeed.sinks.archives import read_zip_entries
from filefeed.sources.tables import Tables

AS_OF = datetime(2026, 3, 10, 12, 30, tzinfo=timezone.utc)


def cands(spark, rows):
    return spark.createDataFrame(rows, "file_id long, feed string, filename string, path string, "
                                       "modified_at timestamp")


def test_cutoff_and_slot_edges(spark):
    assert B.slot_stamp(AS_OF) == "20260310110000"
    rows = [(1, "F", "a_20260310110000_x", "p/", datetime(2026, 3, 10, 11, 59, 59)),
            (2, "F", "a_20260310110500_x", "p/", datetime(2026, 3, 10, 12, 0, 0)),
            (3, "F", "a_2026031011000012_x", "p/", datetime(2026, 3, 3, 1, 0, 0))]
    cut = {r.file_id: r.bundle for r in B.select_cutoff(cands(spark, rows), AS_OF).collect()}
    assert cut == {1: "20260310110000.zip", 3: "20260310110000.zip"}
    slot = {r.file_id for r in B.select_slot(cands(spark, rows), AS_OF).collect()}
    assert slot == {1, 3}


def test_entry_names_keep_path_on_clash(spark):
    rows = [(1, "F", "a", "x/", None), (2, "F", "a", "y/", None), (3, "F", "b", "x/", None)]
    df = B.with_entry_names(cands(spark, rows).withColumn("bundle", F.lit("z.zip")))
    assert sorted(r.entry for r in df.collect()) == ["b", "x/a", "y/a"]


def test_zips_hold_member_bytes_and_rerun_is_identical(spark, sf0001, scratch):
    summary = {(r.feed, r.bundle): r for r in backfill_hourly_zips(spark, sf0001, f"{scratch}/a").collect()}
    backfill_hourly_zips(spark, sf0001, f"{scratch}/b").collect()
    t = Tables(spark, sf0001)
    content = {r.file_id: bytes(r.content) for r in t.landed_files.select("file_id", "content").collect()}
    manifest = spark.read.parquet(f"{scratch}/a/_manifest").collect()
    by_bundle = {}
    for m in manifest:
        by_bundle.setdefault((m.feed, m.bundle), {})[m.entry] = content[m.file_id]
    zips = glob.glob(f"{scratch}/a/zips/[!_]*/*.zip")
    assert len(zips) == len(summary)
    for z in zips:
        feed, bundle = z.split("/")[-2], os.path.basename(z)
        entries = read_zip_entries(z)
        assert [e for e, _ in entries] == sorted(by_bundle[(feed, bundle)])
        assert dict(entries) == by_bundle[(feed, bundle)]
        assert summary[(feed, bundle)].entries == [e for e, _ in entries]
        with open(z, "rb") as a, open(z.replace("/a/", "/b/"), "rb") as b:
            assert a.read() == b.read()
    assert not glob.glob(f"{scratch}/a/zips/[!_]*/.*")
    assert not glob.glob(f"{scratch}/a/zips/_parts*")


def test_hourly_job_modes(spark, sf001, scratch):
    out = {r.feed: r for r in bundle_hourly_zips(spark, sf001, out_dir=scratch).collect()}
    modes = {r.feed: r.bundle_mode for r in Tables(spark, sf001).feed_config.collect()}
    assert out and all(r.bundle == "20260310080000.zip" for r in out.values())
    assert all(f in modes for f in out)


def test_one_bundle_split_over_many_parts(spark, scratch):
    import hashlib
    import struct
    import zipfile

    from filefeed.sinks.archives import _central_records, write_zip_bundles
    rows = [("F", "b.zip", f"e{i:04d}", bytearray(hashlib.sha256(str(i).encode()).digest() * (i % 7)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "feed string, bundle string, entry string, content binary")
    out = write_zip_bundles(df, f"{scratch}/z", partitions=16).collect()
    assert len(out) == 1 and out[0].members == 600
    with zipfile.ZipFile(out[0].zip_path) as zf:
        assert zf.testzip() is None
        assert [(i.filename, zf.read(i)) for i in zf.infolist()] == [(e, bytes(c)) for _, _, e, c in rows]
    # Rebasing past 4 GiB moves the offset into a ZIP64 extra field.
    buf = __import__("io").BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("x", b"abc")
        start = zf.start_dir
    rec = next(_central_records(buf.getvalue()[start:], 1, 5 << 30))
    assert struct.unpack_from("<I", rec, 42)[0] == 0xFFFFFFFF
    n, m = struct.unpack_from("<HH", rec, 28)
    extra = rec[46 + n:46 + n + m]
    assert struct.unpack_from("<HHQ", extra, 0) == (1, 8, 5 << 30)


def test_zip_manifest_matches_member_bytes(spark, sf0001, scratch):
    import zlib

    from filefeed.plans.bundles import zip_bundle_manifest
    got = zip_bundle_manifest(spark, sf0001, scratch).collect()
    manifest = spark.read.parquet(f"{scratch}/_manifest").collect()
    content = {r.file_id: bytes(r.content) for r in
               Tables(spark, sf0001).landed_files.select("file_id", "content").collect()}
    expect = {(m.feed, m.bundle, m.entry): content[m.file_id] for m in manifest}
    assert len(got) == len(expect)
    for r in got:
        data = expect[(r.feed, r.bundle, r.entry)]
        assert r.size == len(data) and r.crc32 == f"{zlib.crc32(data):08x}"


def test_keep_dirs_entries(spark):
    rows = [(1, "F", "a", "x/", None), (2, "F", "b", "/", None)]
    df = B.with_entry_names(cands(spark, rows).withColumn("bundle", F.lit("z.zip")), keep_dirs=True)
    assert sorted(r.entry for r in df.collect()) == ["b", "x/a"]


def test_parts_with_shared_name_prefixes_do_not_collide(spark, scratch):
    import zipfile

    from filefeed.sinks.archives import write_zip_bundles
    # Entry names sharing a long prefix, spread over many range partitions.
    prefix = "Z_SURF_I_50119_20260301000000_O_AWS_" + "X" * 40
    rows = [("F", "b.zip", f"{prefix}{i:05d}", bytearray(str(i).encode())) for i in range(400)]
    df = spark.createDataFrame(rows, "feed string, bundle string, entry string, content binary")
    out = write_zip_bundles(df, f"{scratch}/z", partitions=12).collect()
    with zipfile.ZipFile(out[0].zip_path) as zf:
        assert [(i.filename, zf.read(i)) for i in zf.infolist()] == [(e, bytes(c)) for _, _, e, c in rows]
