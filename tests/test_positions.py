"""Pieces of files read, written and copied at their offsets."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from filefeed.sinks import positions


def test_ranges_cover_files_and_only_they_are_read(spark, scratch):
    body = bytes(range(256)) * 5
    with open(f"{scratch}/a", "wb") as f:
        f.write(body)
    files = spark.createDataFrame([("a", len(body)), ("gone", 5), ("empty", 0)], "rel_path string, size long")
    found = positions.read_ranges(positions.plan_ranges(files, 500, start=30), scratch).orderBy("offset").collect()
    assert [(r.rel_path, r.offset, r.length) for r in found] == [("a", 30, 500), ("a", 530, 500), ("a", 1030, 250)]
    assert b"".join(r.content for r in found) == body[30:]
    assert positions.read_ranges(positions.plan_ranges(files.where("rel_path = 'gone'"), 5), scratch).first().content is None


def test_files_are_assembled_from_shuffled_pieces(spark, scratch):
    rng = random.Random(1)
    bodies = {f"d{i % 3}/f{i}": rng.randbytes(rng.randint(1, 3000)) for i in range(12)} | {"x" * 250: b"long name", "empty": b""}
    rows = [(p, at, b[at:at + 100]) for p, b in bodies.items() for at in range(0, max(len(b), 1), 100)]
    rows += rows[:20] + [("holes", 0, b"ab"), ("holes", 5, b"c")]
    rng.shuffle(rows)
    found = positions.assemble_files(spark.createDataFrame(rows, "rel_path string, offset long, content binary").repartition(5), scratch).collect()
    assert {r.rel_path: r.route for r in found} == {**dict.fromkeys(bodies, "success"), "holes": "incomplete"}
    for path, body in bodies.items():
        with open(f"{scratch}/{path}", "rb") as f:
            assert f.read() == body
    assert not os.path.exists(f"{scratch}/holes")


def test_copies_continue_and_a_broken_run_is_mended(spark, scratch):
    source, target, state = (f"{scratch}/{n}" for n in ("source", "target", "state"))
    os.makedirs(source), os.makedirs(target)
    rng = random.Random(2)
    bodies = {"whole": rng.randbytes(1000), "part": rng.randbytes(995), "new": rng.randbytes(7), "empty": b"", "longer": b"abc"}
    held = {"whole": bodies["whole"], "part": bodies["part"][:300], "longer": b"abcd"}
    for folder, files in ((source, bodies), (target, held)):
        for name, body in files.items():
            with open(f"{folder}/{name}", "wb") as f:
                f.write(body)
    names = spark.createDataFrame([(n,) for n in [*bodies, "missing"]], "rel_path string")
    found = {r.rel_path: r for r in positions.resume_copies(names, source, target, state, block=64).collect()}
    assert {n: (r.start, r.pieces, r.route) for n, r in found.items()} == {
        "whole": (1000, 0, "success"), "part": (300, 8, "success"), "new": (0, 7, "success"), "empty": (0, 0, "success"),
        "longer": (4, 0, "failure"), "missing": (0, 0, "not.found")}
    assert all(found[n].md5 == hashlib.md5(b).hexdigest() for n, b in bodies.items() if n != "longer")

    # A run that broke off after its last piece: the copy has its full length, but holes before the end.
    with open(f"{source}/late", "wb") as f:
        f.write(bodies["part"])
    with open(f"{target}/late", "wb") as f:
        f.seek(900)
        f.write(bodies["part"][900:])
    plan = positions.plan_ranges(spark.createDataFrame([("late", 995)], "rel_path string, size long"), F.lit(99))
    positions.write_batch(plan, f"{state}/plans", 1)
    again = {r.rel_path: r for r in positions.resume_copies(names.union(spark.createDataFrame([("late",)], "rel_path string")), source, target, state).collect()}
    assert again["late"].md5 == hashlib.md5(bodies["part"]).hexdigest()
    assert sum(r.pieces for r in again.values()) == 0
