"""Remote (FTP) fetches and source completion, run on executors.

Rows are spread over ``connections_per_host`` slots per host; each task opens one
connection per (host, port) it serves and reuses it for all its rows. Errors are
classified by type into ``not.found``, ``permission.denied`` and ``comms.failure``.
The connection factory is injectable so the logic can be exercised without a server.
"""

from __future__ import annotations

import ftplib
import hashlib
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from filefeed.session import ship_package

DEFAULT_PORT = 21
CONNECT_TIMEOUT_S = 30

FETCHED = StructType([
    StructField("order_id", LongType()), StructField("host", StringType()), StructField("port", IntegerType()),
    StructField("remote_path", StringType()), StructField("route", StringType()),
    StructField("size", LongType()), StructField("md5", StringType()),
    StructField("content", BinaryType()), StructField("error", StringType()),
])


def ftp_opener(user: str = "anonymous", password: str = "", timeout: int = CONNECT_TIMEOUT_S):
    """Factory of logged-in ``ftplib.FTP`` sessions (passive mode, binary transfers)."""
    def open_session(host: str, port: int):
        ftp = ftplib.FTP(timeout=timeout)
        ftp.connect(host, port)
        ftp.login(user, password)
        ftp.set_pasv(True)
        return ftp
    return open_session


def classify(exc: BaseException) -> str:
    """Route of a failed fetch, by error type and reply code."""
    if isinstance(exc, ftplib.error_perm):
        code = str(exc)[:3]
        if code in ("530", "532", "553") or "denied" in str(exc).lower():
            return "permission.denied"
        return "not.found"
    if isinstance(exc, FileNotFoundError):
        return "not.found"
    if isinstance(exc, PermissionError):
        return "permission.denied"
    return "comms.failure"


def _fetcher(opener: Callable):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions: dict = {}
        failed: dict = {}
        try:
            for pdf in batches:
                out = []
                for oid, host, port, path in zip(pdf["order_id"], pdf["host"], pdf["port"], pdf["remote_path"]):
                    port = int(port) if pd.notna(port) else DEFAULT_PORT
                    key = (host, port)
                    try:
                        if key in failed:
                            raise failed[key]
                        if key not in sessions:
                            try:
                                sessions[key] = opener(host, port)
                            except Exception as exc:
                                failed[key] = exc
                                raise
                        buf = io.BytesIO()
                        sessions[key].retrbinary(f"RETR {path}", buf.write)
                        data = buf.getvalue()
                        out.append((oid, host, port, path, "success", len(data), hashlib.md5(data).hexdigest(),
                                    data, None))
                    except Exception as exc:
                        out.append((oid, host, port, path, classify(exc), None, None, None,
                                    f"{type(exc).__name__}: {exc}"[:300]))
                yield pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])
        finally:
            for s in sessions.values():
                try:
                    s.quit()
                except Exception:
                    pass
    return fetch


def fetch_remote(requests: DataFrame, opener: Callable | None = None, connections_per_host: int = 4,
                 partitions: int | None = None) -> DataFrame:
    """Fetch ``requests(order_id, host, port, remote_path)``; one row per request."""
    ship_package(requests.sparkSession)
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    slot = F.pmod(F.xxhash64("remote_path"), F.lit(connections_per_host))
    spread = (requests.select("order_id", "host", F.col("port").cast("int").alias("port"), "remote_path")
              .withColumn("_slot", slot).repartition(n, "host", "_slot").drop("_slot"))
    return spread.mapInPandas(_fetcher(opener or ftp_opener()), FETCHED)


COMPLETED = StructType([StructField("order_id", LongType()), StructField("status", StringType())])


def _make_dirs(session, folder: str) -> None:
    """Create a remote directory and its parents; those that exist are refused and stay."""
    names = folder.strip("/").split("/")
    for depth in range(1, len(names) + 1):
        try:
            session.mkd("/" + "/".join(names[:depth]))
        except ftplib.error_perm:
            pass


def _is_gone(session, path: str) -> bool:
    try:
        session.size(path)
        return False
    except ftplib.error_perm as exc:
        return str(exc)[:3] == "550" and classify(exc) == "not.found"


def _completer(opener: Callable):
    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions: dict = {}
        for pdf in batches:
            out = []
            for oid, host, port, action, src, target in zip(pdf["order_id"], pdf["host"], pdf["port"],
                                                            pdf["action"], pdf["source"], pdf["target"]):
                if action == "keep":
                    out.append((oid, "kept"))
                    continue
                if action == "delete":
                    # Sources are never removed by this library: a delete decision is
                    # reported for the owner of the remote tree to carry out.
                    out.append((oid, "delete pending"))
                    continue
                key = (host, int(port) if pd.notna(port) else DEFAULT_PORT)
                try:
                    s = sessions.get(key) or sessions.setdefault(key, opener(*key))
                    try:
                        s.rename(src, target)
                    except ftplib.error_perm:
                        # Servers answer 550 for a missing source, a missing target
                        # directory and other refusals alike.
                        if not _is_gone(s, src):
                            _make_dirs(s, target.rsplit("/", 1)[0])
                            s.rename(src, target)
                    out.append((oid, "done"))
                except Exception as exc:
                    out.append((oid, f"warning: {type(exc).__name__}: {exc}"[:300]))
            yield pd.DataFrame(out, columns=["order_id", "status"])
        for s in sessions.values():
            try:
                s.quit()
            except Exception:
                pass
    return complete


def apply_completions(plan: DataFrame, opener: Callable | None = None) -> DataFrame:
    """Carry out completion decisions (``order_id, host, port, source, action, target``):
    ``move`` renames the remote source, creating the target's directory; ``keep`` does
    nothing; ``delete`` is reported as pending and left to the tree's owner, since sources
    are never removed here. A source already gone counts as done; other failures are
    warnings and the delivery stands.

    Moves keep a file's name, so only files of one host and name can meet. They go to one
    task and run by ``requested_at`` (where given) and ``order_id``."""
    ship_package(plan.sparkSession)
    order = [c for c in ("requested_at", "order_id") if c in plan.columns]
    spread = plan.repartition("host", F.substring_index("source", "/", -1)).sortWithinPartitions(*order)
    return (spread.select("order_id", "host", "port", "source", "action", "target")
            .mapInPandas(_completer(opener or ftp_opener()), COMPLETED))


REMOTE_ENTRY = StructType([
    StructField("host", StringType()), StructField("dir", StringType()), StructField("name", StringType()),
    StructField("is_dir", BooleanType()), StructField("is_link", BooleanType()), StructField("size", LongType()),
    StructField("modify", StringType()), StructField("depth", IntegerType()), StructField("error", StringType()),
])


def _remote_lister(opener: Callable):
    def list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions: dict = {}
        for pdf in batches:
            rows = []
            for host, port, folder, depth in zip(pdf["host"], pdf["port"], pdf["dir"], pdf["depth"]):
                key = (host, int(port) if pd.notna(port) else DEFAULT_PORT)
                try:
                    s = sessions.get(key) or sessions.setdefault(key, opener(*key))
                    entries = list(s.mlsd(folder, facts=["type", "size", "modify"]))
                except Exception as exc:
                    # A missing or unreadable subdirectory is skipped (recorded, not fatal).
                    rows.append((host, folder, None, None, None, None, None, int(depth),
                                 f"{type(exc).__name__}: {exc}"[:300]))
                    continue
                for name, facts in entries:
                    kind = facts.get("type", "file")
                    if kind in ("cdir", "pdir"):
                        continue
                    size = facts.get("size")
                    rows.append((host, folder, name, kind == "dir", "link" in kind or kind == "OS.unix=symlink",
                                 int(size) if size is not None else None, facts.get("modify"), int(depth) + 1, None))
            yield pd.DataFrame(rows, columns=[f.name for f in REMOTE_ENTRY.fields])
        for s in sessions.values():
            try:
                s.quit()
            except Exception:
                pass
    return list_dirs


def list_remote_tree(roots: DataFrame, work_dir: str, opener: Callable | None = None, max_depth: int = 100,
                     connections_per_host: int = 4) -> DataFrame:
    """Manifest of remote trees (``roots(host, port, dir)``), level by level without reading
    content, down to ``max_depth``. Each level's directories are spread over
    ``connections_per_host`` slots per host, and each level is saved to
    ``work_dir/level=N`` before the next is listed. Links are listed, never descended.
    """
    from pyspark.sql import functions as F
    spark = roots.sparkSession
    ship_package(spark)
    frontier = roots.select("host", F.col("port").cast("int").alias("port"),
                            F.regexp_replace("dir", "/+$", "").alias("dir"), F.lit(0).alias("depth"))
    ports = roots.select("host", F.col("port").cast("int").alias("port")).distinct()
    for level in range(1, max_depth + 1):
        spread = frontier.withColumn("_slot", F.pmod(F.xxhash64("dir"), F.lit(connections_per_host)))
        listed = (spread.repartition("host", "_slot").drop("_slot")
                  .mapInPandas(_remote_lister(opener or ftp_opener()), REMOTE_ENTRY))
        listed.write.mode("errorifexists").parquet(f"{work_dir}/level={level:03d}")
        saved = spark.read.schema(REMOTE_ENTRY).parquet(f"{work_dir}/level={level:03d}")
        frontier = (saved.where(F.col("is_dir") & ~F.col("is_link"))
                    .select("host", F.concat("dir", F.lit("/"), "name").alias("dir"), "depth")
                    .join(ports, "host"))
        if frontier.limit(1).count() == 0:
            break
    return spark.read.schema(REMOTE_ENTRY).parquet(f"{work_dir}/level=*")


STORED = StructType([StructField("host", StringType()), StructField("remote_path", StringType()),
                     StructField("status", StringType())])


def _remote_writer(opener: Callable):
    def put(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sessions: dict = {}
        for pdf in batches:
            out = []
            for host, port, path, data in zip(pdf["host"], pdf["port"], pdf["remote_path"], pdf["content"]):
                key = (host, int(port) if pd.notna(port) else DEFAULT_PORT)
                folder, name = path.rsplit("/", 1)
                tmp = f"{folder}/.{name}"
                try:
                    s = sessions.get(key) or sessions.setdefault(key, opener(*key))
                    s.storbinary(f"STOR {tmp}", io.BytesIO(bytes(data) if data is not None else b""))
                    s.rename(tmp, path)
                    out.append((host, path, "written"))
                except Exception as exc:
                    out.append((host, path, f"error: {type(exc).__name__}: {exc}"[:300]))
            yield pd.DataFrame(out, columns=["host", "remote_path", "status"])
        for s in sessions.values():
            try:
                s.quit()
            except Exception:
                pass
    return put


def write_remote_files(files: DataFrame, opener: Callable | None = None, connections_per_host: int = 4) -> DataFrame:
    """Upload ``files(host, port, remote_path, content)`` over FTP under a temporary dot
    name, then rename into place; one receipt row per file."""
    from pyspark.sql import functions as F
    ship_package(files.sparkSession)
    slot = F.pmod(F.xxhash64("remote_path"), F.lit(connections_per_host))
    spread = files.select("host", "port", "remote_path", "content").withColumn("_slot", slot) \
        .repartition("host", "_slot").drop("_slot")
    return spread.mapInPandas(_remote_writer(opener or ftp_opener()), STORED)
