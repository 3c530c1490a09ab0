"""Delivery and codec jobs against what plain loops find in their tables, files and messages."""

import os
import stat
from collections import Counter

from pyspark.sql import functions as F

from filefeed.functions import codec_bytes as CB
from filefeed.plans.content import archive_compress_by_feed, decompress_files, split_codec_routes
from filefeed.sources.tables import Tables


def delivered(spark, out):
    """Receipts of the files that a run wrote."""
    return [r for r in spark.read.parquet(f"{out}/runs/*/receipts").collect()
            if r.route == "success" and r.action in ("write", "replace")]


def test_archive_codec_of_each_feed(spark, sf0001, scratch):
    found = archive_compress_by_feed(spark, sf0001, f"{scratch}/packed").collect()
    t = Tables(spark, sf0001)
    codecs = {r.feed: r.codec for r in t.feed_config.collect()}
    source = {r.file_id: r for r in t.landed_files.select("file_id", "feed", "filename", "content").collect()}
    packed = {r.file_id: r for r in spark.read.parquet(f"{scratch}/packed").collect()}
    assert len(found) == len(packed) == len(source)
    for file_id, r in packed.items():
        codec = codecs.get(source[file_id].feed)
        assert (r.route == "success") == (codec is None or codec in CB.COMPRESSORS)
        if codec is None:  # nothing to compress with: kept as it is
            assert (r.new_filename, bytes(r.content)) == (source[file_id].filename, bytes(source[file_id].content))
        if codec in CB.DECOMPRESSORS:
            assert CB.decompress(codec, bytes(r.content)) == bytes(source[file_id].content)
            assert r.new_filename.startswith(source[file_id].filename) and r.new_filename != source[file_id].filename


def test_each_file_takes_one_codec_route(spark, sf0001, scratch):
    found = {r.route: r.files for r in split_codec_routes(spark, sf0001, f"{scratch}/routes").collect()}
    assert found == Counter(r.route for r in decompress_files(spark, sf0001).collect())
    written = spark.read.parquet(f"{scratch}/routes")
    assert written.count() == written.select("file_id").distinct().count() == Tables(spark, sf0001).landed_files.agg(
        F.countDistinct("file_id")).first()[0]
