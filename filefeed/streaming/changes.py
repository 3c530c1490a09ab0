"""New and changed files of a folder tree or a remote tree, as a stream.

An offset is the time of a poll. Each poll leaves a snapshot: the path, size and modify time of every
file, in ``buckets`` files by directory. A micro-batch is the difference of two snapshots, so a batch
that is repeated after a failure finds the same files, and a restart repeats none.
Hidden names, names starting with ``_`` and empty files count like all others.

The planner lists only the first ``levels`` of directories. Tasks list what lies below, compare their
bucket with its last snapshot and read the changed files, so a task holds the names of one bucket.
"""

from __future__ import annotations

import io
import os
import time
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from filefeed.session import ship_package
from filefeed.sinks.files import filesystem, temp_name
from filefeed.sinks.tables import read_batches, write_batch
from filefeed.sources import folders
from filefeed.sources.remote import DEFAULT_PORT, classify, ftp_opener
from filefeed.streaming.jobs import run

CHANGES = "rel_path string, size long, modified_at timestamp, content binary, error string"
ARROW = pa.schema([("rel_path", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")),
                   ("content", pa.binary()), ("error", pa.string())])
BATCH_BYTES = 16 << 20


class FolderTree(NamedTuple):
    """A folder on a local disk, or on any store that ``pyarrow.fs`` knows."""

    root: str

    def connect(self) -> FolderTree:
        return self

    def entries(self, folder: str) -> Iterator[tuple]:
        fs, base = filesystem(self.root)
        return folders.entries(fs, f"{base.rstrip('/')}/{folder}".rstrip("/"))

    def read(self, path: str) -> bytes:
        fs, base = filesystem(self.root)
        return folders.read_file(fs, f"{base.rstrip('/')}/{path}")

    def close(self) -> None:
        pass


class RemoteTree(NamedTuple):
    """A directory of a remote host; ``opener`` makes sessions with the interface of ``ftplib.FTP``."""

    host: str
    root: str = "/"
    port: int = DEFAULT_PORT
    opener: Callable | None = None

    def connect(self) -> RemoteSession:
        return RemoteSession(self)


class RemoteSession:
    def __init__(self, tree: RemoteTree) -> None:
        self.root = tree.root.rstrip("/")
        self.session = (tree.opener or ftp_opener())(tree.host, tree.port)

    def entries(self, folder: str) -> Iterator[tuple]:
        """Entries of a directory, none if it has vanished. Other errors end the task, which Spark repeats:
        files of a tree that does not answer are not gone."""
        try:
            found = list(self.session.mlsd(f"{self.root}/{folder}".rstrip("/") or "/", facts=["type", "size", "modify"]))
        except Exception as exc:
            if classify(exc) == "not.found":
                return
            raise
        for name, facts in found:
            kind = facts.get("type", "file")
            if kind not in ("cdir", "pdir"):
                when = facts.get("modify")
                stamp = datetime.strptime(when[:14], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc) if when else None
                yield name, kind == "dir", "link" in kind, int(facts["size"]) if "size" in facts else None, stamp

    def read(self, path: str) -> bytes:
        body = io.BytesIO()
        self.session.retrbinary(f"RETR {self.root}/{path}", body.write)
        return body.getvalue()

    def close(self) -> None:
        self.session.quit()


def walk(tree, folder: str, deep: bool = True) -> Iterator[tuple[str, int | None, int | None]]:
    """Path, size and modify time (microseconds) of the files in ``folder``, with ``deep`` also below it.
    Links are left out."""
    waiting = [folder]
    while waiting:
        inside = waiting.pop()
        for name, is_dir, is_link, size, when in tree.entries(inside):
            path = f"{inside}/{name}" if inside else name
            if is_link:
                continue
            if not is_dir:
                yield path, size, round(when.timestamp() * 1e6) if when else None
            elif deep:
                waiting.append(path)


class Bucket(InputPartition):
    """The directories of one bucket, each with whether all below it belongs to it too."""

    def __init__(self, number: int, start: int, end: int, places: list[tuple[str, bool]]) -> None:
        self.number, self.start, self.end, self.places = number, start, end, places


class ChangeReader(DataSourceStreamReader):
    def __init__(self, tree, snapshots: str, buckets: int, levels: int) -> None:
        self.tree, self.snapshots, self.buckets, self.levels = tree, snapshots.rstrip("/"), buckets, levels
        self.polls: list[int] = []

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        return {"poll": time.time_ns() // 1_000_000}

    def partitions(self, start: dict, end: dict) -> list[Bucket]:
        self.polls.append(end["poll"])
        tree = self.tree.connect()
        places, level = [], [""]
        for _ in range(self.levels):
            places += [(folder, False) for folder in level]
            level = [f"{folder}/{e[0]}" if folder else e[0] for folder in level for e in tree.entries(folder) if e[1] and not e[2]]
        tree.close()
        dealt: list[list[tuple[str, bool]]] = [[] for _ in range(self.buckets)]
        for folder, deep in [*places, *((folder, True) for folder in level)]:
            dealt[zlib.crc32(folder.encode("utf-8", "surrogateescape")) % self.buckets].append((folder, deep))
        return [Bucket(i, start["poll"], end["poll"], own) for i, own in enumerate(dealt)]

    def snapshot(self, poll: int, bucket: int) -> dict[str, tuple] | None:
        fs, base = filesystem(self.snapshots)
        path = f"{base}/poll={poll}/bucket={bucket}.parquet"
        if fs.get_file_info(path).type != pafs.FileType.File:
            return None
        table = pq.read_table(path, filesystem=fs, partitioning=None)
        return dict(zip(table["path"].to_pylist(), zip(table["size"].to_pylist(), table["modified"].to_pylist(), strict=True), strict=True))

    def save(self, poll: int, bucket: int, files: dict[str, tuple]) -> None:
        """Publish a snapshot unless another attempt of the task has done so."""
        fs, base = filesystem(self.snapshots)
        final = f"{base}/poll={poll}/bucket={bucket}.parquet"
        fs.create_dir(f"{base}/poll={poll}", recursive=True)
        made = temp_name(final)
        table = pa.table({"path": pa.array(files, pa.string()), "size": pa.array([v[0] for v in files.values()], pa.int64()),
                          "modified": pa.array([v[1] for v in files.values()], pa.int64())})
        pq.write_table(table, made, filesystem=fs)
        if isinstance(fs, pafs.LocalFileSystem):
            try:
                os.link(made, final)
            except FileExistsError:
                pass
            os.unlink(made)
        elif fs.get_file_info(final).type == pafs.FileType.File:
            fs.delete_file(made)
        else:
            fs.move(made, final)

    def read(self, partition: Bucket) -> Iterator[pa.RecordBatch]:
        tree = self.tree.connect()
        before = self.snapshot(partition.start, partition.number) or {}
        if self.snapshot(partition.end, partition.number) is None:
            self.save(partition.end, partition.number, {p: (s, m) for folder, deep in partition.places for p, s, m in walk(tree, folder, deep)})
        now = self.snapshot(partition.end, partition.number)
        rows, held = [], 0
        for path, (_, modified) in ((p, v) for p, v in now.items() if before.get(p) != v):
            try:
                content, error = tree.read(path), None
            except Exception as exc:
                if classify(exc) == "not.found":
                    # Gone since the poll; the next one does not list it.
                    continue
                content, error = None, f"{type(exc).__name__}: {exc}"[:300]
            rows.append({"rel_path": path, "size": None if content is None else len(content), "modified_at": modified, "content": content, "error": error})
            held += len(content or b"")
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, ARROW)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)
        tree.close()

    def commit(self, end: dict) -> None:
        """Remove snapshots that this run made and no batch will compare with again."""
        fs, base = filesystem(self.snapshots)
        for poll in [p for p in self.polls if p < end["poll"]]:
            self.polls.remove(poll)
            if fs.get_file_info(f"{base}/poll={poll}").type == pafs.FileType.Directory:
                fs.delete_dir(f"{base}/poll={poll}")


def tree_changes(spark: SparkSession, tree: FolderTree | RemoteTree, snapshots: str, buckets: int = 32, levels: int = 2) -> DataFrame:
    """A stream of the files in ``tree`` that are new or have changed in size or modify time since the last
    poll, with their bytes; ``error`` says why a file could not be read.

    ``snapshots`` is a folder on shared storage that belongs to one stream, like its checkpoint.
    ``buckets`` bounds the tasks and must stay the same between restarts, as must ``levels``.
    """
    ship_package(spark)

    class TreeChanges(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tree_changes"

        def schema(self) -> str:
            return CHANGES

        def streamReader(self, schema) -> ChangeReader:
            return ChangeReader(tree, snapshots, buckets, levels)

    spark.dataSource.register(TreeChanges)
    return spark.readStream.format("tree_changes").load()


def save_changes(spark: SparkSession, tree: FolderTree | RemoteTree, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Save every new or changed file of ``tree`` with its bytes and MD5 in ``out_dir/changes``, each once,
    also across restarts. Returns all files saved so far, with the number of their micro-batch."""
    stream = tree_changes(spark, tree, f"{out_dir}/snapshots").withColumn("md5", F.md5("content"))
    run(stream.writeStream.foreachBatch(lambda batch, n: write_batch(batch, f"{out_dir}/changes", n)), f"{out_dir}/checkpoint", trigger)
    return read_batches(spark, f"{out_dir}/changes")
