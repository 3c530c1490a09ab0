"""Codec round trips, strict decoding, and tar expansion on hand-made archives."""

import bz2
import gzip
import hashlib
import io
import lzma
import tarfile
import zlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filefeed.functions import codec_bytes as CB
from filefeed.operators import content as C

READABLE = sorted(CB.DECOMPRESSORS)


@settings(max_examples=40, deadline=None)
@given(data=st.binary(max_size=3000), codec=st.sampled_from(READABLE))
def test_round_trip_every_codec(data, codec):
    assert CB.decompress(codec, CB.compress(codec, data)) == data if data else True


def test_independent_readers():
    data = b"station 54304 " * 400
    assert gzip.GzipFile(fileobj=io.BytesIO(CB.compress("gzip", data))).read() == data
    assert zlib.decompress(CB.compress("deflate", data)) == data
    assert bz2.BZ2Decompressor().decompress(CB.compress("bzip2", data)) == data
    assert lzma.LZMADecompressor(format=lzma.FORMAT_XZ).decompress(CB.compress("xz-lzma2", data)) == data
    framed = CB.compress("snappy framed", data)
    assert framed.startswith(b"\xff\x06\x00\x00sNaPpY") and CB.decompress("snappy framed", framed) == data
    assert CB.crc32c(b"123456789") == 0xE3069283


@pytest.mark.parametrize("codec", READABLE)
def test_output_limit(codec):
    data = b"0123456789" * 20_000
    packed = CB.compress(codec, data)
    assert CB.decompress(codec, packed, len(data)) == data
    with pytest.raises(ValueError):
        CB.decompress(codec, packed, len(data) - 1)


@settings(max_examples=60, deadline=None)
@given(data=st.binary(max_size=1200))
def test_checksum_equals_bit_by_bit(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (CB.CASTAGNOLI if register & 1 else 0)
    assert CB.crc32c(data) == register ^ 0xFFFFFFFF


def rows(spark, items):
    return spark.createDataFrame(items, "file_id long, filename string, mime_type string, content binary")


def test_decompress_routes(spark):
    body = b"obs record\n" * 50
    two = gzip.compress(b"first ") + gzip.compress(b"second")
    items = [
        (1, "A.GZ", "application/gzip", bytearray(gzip.compress(body))),
        (2, "b.gz", "application/x-gzip", bytearray(two)),
        (3, "c.gz", "application/gzip", bytearray(gzip.compress(body)[:-9])),
        (4, "d.bin", None, bytearray(b"x")),
        (5, "e.txt", "text/plain", bytearray(b"plain")),
        (6, "f.snappy", "application/x-snappy-hadoop", bytearray(b"zz")),
        (7, "g.bz2", "application/x-bzip2", bytearray(bz2.compress(b"a") + bz2.compress(b"b"))),
        (8, "h.gz", "application/gzip", bytearray(b"")),
    ]
    out = {r.file_id: r for r in C.decompress_files(rows(spark, items)).collect()}
    assert (out[1].route, out[1].new_filename, out[1].new_mime_type, bytes(out[1].content)) == \
        ("success", "A", None, body)
    assert bytes(out[2].content) == b"first second"
    assert out[3].route == "failure" and out[3].new_filename == "c.gz" and out[3].new_mime_type == "application/gzip"
    assert out[4].route == "failure" and out[4].codec is None
    assert (out[5].route, out[5].new_filename, bytes(out[5].content)) == ("success", "e.txt", b"plain")
    assert out[6].route == "failure" and out[6].codec == "snappy-hadoop"
    assert bytes(out[7].content) == b"ab"
    assert out[8].route == "failure"


def test_compress_renames_and_restores(spark):
    items = [(1, "a.txt", "text/plain", bytearray(b"hello" * 30)), (2, "e", None, bytearray(b""))]
    for codec in ["gzip", "bzip2", "xz-lzma2", "lzma", "deflate", "lz4-framed", "snappy", "snappy framed"]:
        out = C.compress_files(rows(spark, items), F.lit(codec)).collect()
        for r, (_, name, _, data) in zip(sorted(out, key=lambda r: r.file_id), items):
            assert r.route == "success"
            assert r.restored_md5 == hashlib.md5(bytes(data)).hexdigest()
            assert r.new_filename.startswith(name) and r.new_filename != name


def make_tar(entries):
    """Build a tar from (name, kind, data) with kind 'f', 'd' or 'l' (made up for the test)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w", format=tarfile.USTAR_FORMAT) as tf:
        for name, kind, data in entries:
            info = tarfile.TarInfo(name)
            if kind == "d":
                info.type = tarfile.DIRTYPE
                tf.addfile(info)
            elif kind == "l":
                info.type = tarfile.SYMTYPE
                info.linkname = "target"
                tf.addfile(info)
            else:
                info.size = len(data)
                tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_explode_tars(spark):
    ok = make_tar([("d/", "d", b""), ("d/x.txt", "f", b"xx"), ("._meta", "f", b"m"), ("d/x.txt", "f", b"yy")])
    flat = make_tar([("x.txt", "f", b"1")])
    bad = [make_tar([("../x", "f", b"1")]), make_tar([("/abs", "f", b"1")]), make_tar([("lnk", "l", b"")]),
           ok[:700], b"not a tar at all" * 40]
    df = spark.createDataFrame([(1, bytearray(ok)), (2, bytearray(flat))] +
                               [(10 + i, bytearray(b)) for i, b in enumerate(bad)], "file_id long, content binary")
    got = sorted(C.explode_tars(df).collect(), key=lambda r: (r.file_id, r.entry_index if r.entry_index is not None else -1))
    first = [r for r in got if r.file_id == 1]
    assert [(r.entry_index, r.entry_name, r.is_dir, r.untar_dir_name) for r in first] == [
        (0, "d/", True, "d/"), (1, "d/x.txt", False, "d/"), (2, "._meta", False, "d/"), (3, "d/x.txt", False, "d/")]
    assert first[1].md5 == hashlib.md5(b"xx").hexdigest() and first[0].md5 is None
    assert [(r.entry_name, r.untar_dir_name) for r in got if r.file_id == 2] == [("x.txt", "")]
    failures = [r for r in got if r.file_id >= 10]
    assert len(failures) == len(bad) and all(r.route == "failure" and r.entry_index is None for r in failures)
    dropped = [r for r in C.explode_tars(df, drop_sidecars=True).collect() if r.file_id == 1]
    assert sorted((r.entry_index, r.entry_name) for r in dropped) == [(0, "d/"), (1, "d/x.txt"), (2, "d/x.txt")]


def test_unpack_stage(spark):
    from filefeed.plans.content import unpack
    tar = make_tar([("d/", "d", b""), ("d/Z_SURF_I_1_2026030912_O.txt", "f", b"obs")])
    items = [(1, "F", "p/", "a.tar.gz", "application/gzip", bytearray(gzip.compress(tar))),
             (2, "F", "p/", "Z_SURF_I_1_2026030913_O.gz", "application/gzip", bytearray(b"broken")),
             (3, "F", "p/", "Z_SURF_I_1_2026030914_O.txt", "text/plain", bytearray(b"plain"))]
    df = spark.createDataFrame(items, "file_id long, feed string, path string, filename string, "
                                      "mime_type string, content binary")
    got = sorted(((r.file_id, r.entry_index if r.entry_index is not None else -1, r.route, r.name, r.md5, r.time)
                  for r in unpack(df).collect()))
    assert got == [
        (1, 0, "success", "d/", None, None),
        (1, 1, "success", "d/Z_SURF_I_1_2026030912_O.txt", hashlib.md5(b"obs").hexdigest(), "2026-03-09 12"),
        (2, -1, "failure", "Z_SURF_I_1_2026030913_O.gz", None, "2026-03-09 13"),
        (3, -1, "success", "Z_SURF_I_1_2026030914_O.txt", hashlib.md5(b"plain").hexdigest(), "2026-03-09 14"),
    ]


def test_damaged_tars_fail():
    # Made-up archive of three members, then damaged on purpose.
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name in ("a", "b", "c"):
            info = tarfile.TarInfo(name)
            info.size = 600
            tf.addfile(info, io.BytesIO(name.encode() * 600))
    data = buf.getvalue()
    member = 512 + 1024
    assert [m[0] for m in C.read_tar(data)] == ["a", "b", "c"]
    for bad in (data[:member], data[:member] + b"\xff" * 512 + data[member + 512:]):
        with pytest.raises(Exception):
            C.read_tar(bad)


def test_garbage_after_a_stream_fails_and_streams_may_follow():
    for codec in ("bzip2", "xz-lzma2", "lzma"):
        one = CB.compress(codec, b"abc")
        assert CB.decompress(codec, one) == b"abc"
        with pytest.raises(Exception):
            CB.decompress(codec, one + b"garbage!")
        if codec != "lzma":
            assert CB.decompress(codec, one + one) == b"abcabc"


def test_unpacked_files_leave_in_pieces():
    body = b"x" * (3 << 20)
    rows = [(i, "F", "d/", "success", f"{i}.txt", f"{i}.txt", body) for i in range(6)]
    batch = pd.DataFrame(rows, columns=["file_id", "feed", "path", "route", "filename", "new_filename", "content"])
    pieces = list(C._unpack_rows(iter([batch])))
    assert [len(p) for p in pieces] == [2, 2, 2]
    assert [i for p in pieces for i in p["file_id"]] == list(range(6))
