"""Cutting files into pieces and rebuilding them, against brute-force expectations."""

import hashlib
import random

from pyspark.sql import functions as F

from filefeed.operators.chunks import integrity, reassemble, split_chunks


def test_piece_counts(spark):
    sizes = [0, 9, 10, 19, 25, 100, 105]
    df = spark.createDataFrame([(i, bytearray(bytes(range(256)) * 1)[:0] + bytearray(b"x" * n))
                                for i, n in enumerate(sizes)], "file_id long, content binary")
    counts = {r.file_id: r.n for r in split_chunks(df).groupBy("file_id").agg(F.count("*").alias("n")).collect()}
    assert [counts[i] for i in range(len(sizes))] == [1, 9, 10, 19, 13, 10, 11]


def pieces_of(tid, data):
    c = max(1, len(data) // 10)
    offs = [0] if not data else list(range(0, len(data), c))
    return [(tid, f"f{tid}", o, min(c, len(data) - o), len(data), bytearray(data[o:o + c])) for o in offs]


SCHEMA = "transfer_id long, filename string, offset long, length long, total_size long, bytes binary"


def test_reassemble_and_integrity(spark):
    rnd = random.Random(3)
    files = {t: bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 300))) for t in range(1, 9)}
    rows = []
    for t, data in files.items():
        p = pieces_of(t, data)
        if t == 2:
            p.append(p[0])                         # exact repeat: still fine
        if t == 3 and len(p) > 1:
            p.pop(1)                               # lost piece
        if t == 4:
            p.append(p[0][:5] + (bytearray(b"\x00" * p[0][3]) if p[0][3] else bytearray(b"z"),))  # conflict
        rows += p
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.transfer_id: r for r in reassemble(df).collect()}
    for t, data in files.items():
        if t in (3, 4):
            assert got[t].route == "failure" and got[t].content is None
        else:
            assert got[t].route == "success" and bytes(got[t].content) == data
    rep = {r.transfer_id: r for r in integrity(df).collect()}
    assert rep[2].repeats == 1 and rep[2].complete
    assert rep[3].missing_bytes == pieces_of(3, files[3])[1][3] and not rep[3].complete
    assert rep[4].conflicts == 1 and not rep[4].complete
    for t in (1, 5, 6, 7, 8):
        assert rep[t].complete and rep[t].missing_bytes == 0 and rep[t].total_size == len(files[t])


def test_empty_file_is_one_empty_piece(spark):
    df = spark.createDataFrame([(1, "e", 0, 0, 0, bytearray(b""))], SCHEMA)
    r = reassemble(df).collect()[0]
    assert r.route == "success" and bytes(r.content) == b""
    assert hashlib.md5(b"").hexdigest() == "d41d8cd98f00b204e9800998ecf8427e"


def test_fixed_chunk_size(spark):
    df = spark.createDataFrame([(1, bytearray(b"abcdefghij"))], "file_id long, content binary")
    got = sorted((r.offset, r.length, bytes(r.bytes)) for r in split_chunks(df, chunk_size=4).collect())
    assert got == [(0, 4, b"abcd"), (4, 4, b"efgh"), (8, 2, b"ij")]
