"""Large files read and written piece by piece, each piece at its own offset.

No file is ever held whole. Pieces are dealt to tasks as rows of path, offset and length (or bytes); a task opens
the file and touches only its ranges, in blocks. Writing a piece twice changes nothing, so
repeated tasks do no harm. Files must lie on local or mounted storage, which can write at an offset.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filefeed.session import materialize, ship_package
from filefeed.sinks.files import NAME_MAX
from filefeed.sinks.tables import batch_committed, batch_ids, write_batch

BLOCK_BYTES = 8 << 20


def _local(root: str) -> str:
    if "://" in root and not root.startswith("file:"):
        raise ValueError(f"no writes at an offset on this store: {root}")
    return "/" + root.removeprefix("file:").strip("/")


def _open_for_writing(path: str) -> int:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return os.open(path, os.O_RDWR | os.O_CREAT, 0o644)


def _write_at(handle: int, data: bytes, offset: int) -> None:
    view = memoryview(data)
    while view:
        done = os.pwrite(handle, view, offset)
        view, offset = view[done:], offset + done


def plan_ranges(files: DataFrame, piece: Column | int, start: Column | int = 0, path: str = "rel_path", size: str = "size") -> DataFrame:
    """Rows of ``path``, ``offset`` and ``length`` that cover each file from ``start`` to its ``size``
    in pieces of ``piece`` bytes; the last may be shorter. Files without missing bytes have none."""
    first, step = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (start, piece))
    open_ = files.select(F.col(path).alias(path), F.col(size).cast("long").alias("_size"), first.alias("_first"), F.greatest(step, F.lit(1)).alias("_step"))
    offsets = F.explode(F.sequence("_first", F.col("_size") - 1, F.col("_step")))
    cut = open_.where("_first < _size").withColumn("offset", offsets)
    return cut.select(path, "offset", F.least("_step", F.col("_size") - F.col("offset")).alias("length"))


def read_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """``ranges`` (``rel_path, offset, length``) with their ``content``; shorter where a file ends, null where it is missing."""
    ship_package(ranges.sparkSession)
    base = _local(root)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, offset, length in zip(pdf["rel_path"], pdf["offset"], pdf["length"], strict=True):
                try:
                    with open(f"{base}/{path}", "rb") as file:
                        file.seek(offset)
                        content = file.read(length)
                except FileNotFoundError:
                    content = None
                yield pd.DataFrame({"rel_path": [path], "offset": [offset], "length": [length], "content": [content]})

    return ranges.select("rel_path", "offset", "length").mapInPandas(read, "rel_path string, offset long, length long, content binary")


def assemble_files(pieces: DataFrame, root: str) -> DataFrame:
    """Rebuild files below ``root`` from ``pieces`` (``rel_path, offset, content``), however large they are.

    Tasks write into a hidden partial file next to the final one. It is renamed into place once its pieces
    cover it without gaps. Returns ``rel_path``, ``size`` and ``route``: ``success``, or ``incomplete`` where bytes
    are missing; the partial file then stays and nothing is published. Of several pieces at an offset, the longest counts.
    """
    ship_package(pieces.sparkSession)
    base, token = _local(root), uuid.uuid4().hex[:12]

    def partial(path: str) -> str:
        folder, _, name = f"{base}/{path}".rpartition("/")
        hidden = f".{name}.{token}"
        return f"{folder}/{hidden if len(hidden.encode()) <= NAME_MAX else f'.{hashlib.md5(name.encode()).hexdigest()}.{token}'}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, own in pdf.groupby("rel_path", sort=False):
                handle = _open_for_writing(partial(path))
                for offset, content in zip(own["offset"], own["content"], strict=True):
                    _write_at(handle, content or b"", int(offset))
                os.close(handle)
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "offset": pdf["offset"], "length": [len(c or b"") for c in pdf["content"]]})

    chosen = pieces.select("rel_path", "offset", "content")
    written = materialize(chosen.mapInPandas(write, "rel_path string, offset long, length long"))
    # Without gaps, the longest pieces of all offsets add up to the end of the last one.
    whole = written.groupBy("rel_path", "offset").agg(F.max("length").alias("length")).groupBy("rel_path").agg(
        F.sum("length").alias("bytes"), F.max(F.col("offset") + F.col("length")).alias("size"))

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            routes = []
            for path, held, size in zip(pdf["rel_path"], pdf["bytes"], pdf["size"], strict=True):
                if held == size and os.path.exists(partial(path)):
                    os.truncate(partial(path), size)
                    os.replace(partial(path), f"{base}/{path}")
                # A repeated task finds the file in its place.
                routes.append("success" if held == size and os.path.exists(f"{base}/{path}") else "incomplete")
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "size": pdf["size"], "route": routes})

    return materialize(whole.mapInPandas(publish, "rel_path string, size long, route string"))


def copy_ranges(ranges: DataFrame, source: str, target: str, block: int = BLOCK_BYTES) -> DataFrame:
    """Copy ``ranges`` (``rel_path, offset, length``) of files below ``source`` to the same places below ``target``,
    ``block`` bytes at a time. Adds ``same``: whether reading the range back gave the bytes sent."""
    ship_package(ranges.sparkSession)
    here, there = _local(source), _local(target)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            same = []
            for path, offset, length in zip(pdf["rel_path"], pdf["offset"], pdf["length"], strict=True):
                handle = _open_for_writing(f"{there}/{path}")
                equal = True
                with open(f"{here}/{path}", "rb") as file:
                    for at in range(offset, offset + length, block):
                        file.seek(at)
                        data = file.read(min(block, offset + length - at))
                        _write_at(handle, data, at)
                        equal = equal and os.pread(handle, len(data), at) == data
                os.fsync(handle)
                os.close(handle)
                same.append(equal)
            yield pdf.assign(same=same)

    return ranges.select("rel_path", "offset", "length").mapInPandas(copy, "rel_path string, offset long, length long, same boolean")


def _lengths(source: str, target: str):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [[os.path.getsize(p) if os.path.isfile(p) else None for p in (f"{source}/{path}", f"{target}/{path}")] for path in pdf["rel_path"]]
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "size": pd.array([f[0] for f in found], "Int64"), "held": pd.array([f[1] for f in found], "Int64")})
    return measure


def _digests(root: str, block: int):
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path in pdf["rel_path"]:
                whole = hashlib.md5()
                try:
                    with open(f"{root}/{path}", "rb") as file:
                        while data := file.read(block):
                            whole.update(data)
                    out.append((path, os.path.getsize(f"{root}/{path}"), whole.hexdigest()))
                except FileNotFoundError:
                    out.append((path, None, None))
            yield pd.DataFrame(out, columns=["rel_path", "size", "md5"]).astype({"size": "Int64"})
    return digest


def resume_copies(files: DataFrame, source: str, target: str, state_dir: str, parts: int = 10, block: int = BLOCK_BYTES) -> DataFrame:
    """Finish copies of ``files`` (``rel_path``) from ``source`` below ``target``, each from where it ends.

    Pieces are ``1 / parts`` of the source file. The plan is saved in ``state_dir`` before anything is sent:
    pieces land out of order, so after a crash a copy's length says nothing, and the next run
    sends that plan again first. Returns, per file, ``start`` (bytes held before, 0 for a new copy), ``pieces`` sent,
    and ``size`` and ``md5`` read from the finished copy. ``route`` is ``success``, ``not.found`` without a source,
    or ``failure`` where the copy differs from its source, as when it was longer.
    """
    spark = files.sparkSession
    ship_package(spark)
    here, there = _local(source), _local(target)

    def send(number: int) -> None:
        plan = spark.read.schema("rel_path string, offset long, length long").parquet(f"{state_dir}/plans/batch={number:08d}")
        tasks = spark.sparkContext.defaultParallelism * 4
        write_batch(copy_ranges(plan.repartition(tasks, "rel_path", "offset"), source, target, block), f"{state_dir}/sent", number)

    for number in batch_ids(f"{state_dir}/plans"):
        if batch_committed(f"{state_dir}/plans", number) and not batch_committed(f"{state_dir}/sent", number):
            send(number)
    names = files.select("rel_path").distinct()
    known = materialize(names.mapInPandas(_lengths(here, there), "rel_path string, size long, held long"))
    start = F.coalesce("held", F.lit(0))
    ranges = plan_ranges(known.where("size IS NOT NULL"), F.floor(F.col("size") / parts), start)
    # An empty file has no range, but its copy has to exist.
    empty = known.where("size = 0 AND held IS NULL").select("rel_path", F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("length"))
    number = max(batch_ids(f"{state_dir}/plans"), default=-1) + 1
    write_batch(ranges.unionByName(empty), f"{state_dir}/plans", number)
    send(number)
    sent = spark.read.parquet(f"{state_dir}/sent/batch={number:08d}").groupBy("rel_path").agg(
        F.count_if(F.col("length") > 0).alias("pieces"), F.min("same").alias("same"))
    digests = names.repartition("rel_path").mapInPandas(_digests(there, block), "rel_path string, size long, md5 string")
    route = F.when(F.col("source_size").isNull(), "not.found").when(
        F.coalesce("same", F.lit(True)) & (F.col("size") == F.col("source_size")), "success").otherwise("failure")
    return materialize(known.select("rel_path", F.col("size").alias("source_size"), start.alias("start")).join(sent, "rel_path", "left").join(digests, "rel_path").select(
        "rel_path", "start", F.coalesce("pieces", F.lit(0)).alias("pieces"), "size", "md5", route.alias("route")))
