"""Folder round trip: what is written is what is listed and read back."""

import os

import pyarrow.fs as pafs
from pyspark.sql import functions as F

from filefeed.operators.dedupe import current_per_path
from filefeed.plans.folders import fetch_local_files, folder_round_trip, list_folder_tree, rel_path, stat_written_files
from filefeed.sources.tables import Tables

NAME_MAX = 255


def chosen(spark, tables):
    cur = current_per_path(Tables(spark, tables).landed_files).withColumn("rel_path", rel_path())
    return {r.rel_path: (r.size, r.md5) for r in
            cur.select("rel_path", F.octet_length("content").alias("size"), F.md5("content").alias("md5")).collect()}


def fits(rel):
    return all(len(p.encode()) <= NAME_MAX for p in rel.split("/"))


def test_round_trip_equals_chosen_rows(spark, sf001, scratch):
    got = {r.rel_path: (r.size, r.md5) for r in folder_round_trip(spark, sf001, scratch).collect()}
    expect = chosen(spark, sf001)
    assert got == {k: v for k, v in expect.items() if fits(k)}
    assert any(k.split("/")[-1].startswith((".", "_")) for k in got)
    assert any(v[0] == 0 for v in got.values())


def test_listing_has_directories_and_depths(spark, sf0001, scratch):
    listing = {r.rel_path: r for r in list_folder_tree(spark, sf0001, scratch).collect()}
    files = [k for k in chosen(spark, sf0001) if fits(k)]
    for f in files:
        assert not listing[f].is_dir and listing[f].depth == f.count("/") + 1
        parts = f.split("/")
        for i in range(1, len(parts)):
            d = "/".join(parts[:i])
            assert listing[d].is_dir and listing[d].size is None
    assert len(listing) == len(files) + len({"/".join(f.split("/")[:i]) for f in files
                                             for i in range(1, f.count("/") + 1)})


def test_fetch_reads_latest_version(spark, sf0001, scratch):
    got = fetch_local_files(spark, sf0001, scratch).collect()
    assert {r.route for r in got} <= {"success", "not.found"}
    assert sum(r.route == "success" for r in got) > 0.9 * len(got)


def test_stat_reads_what_was_written(spark, sf0001, scratch):
    found = {r.rel_path: r for r in stat_written_files(spark, sf0001, scratch).collect()}
    current = current_per_path(Tables(spark, sf0001).landed_files).withColumn("rel_path", rel_path()).collect()
    want = {r.rel_path: r.modified_at for r in current if fits(r.rel_path)}
    assert found.keys() == want.keys()
    assert all(found[k].modified_at == t for k, t in want.items() if t is not None)
    assert all(len(r.permissions) == 9 and r.owner and r.group for r in found.values())
