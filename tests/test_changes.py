"""Streams of changed files over folder and remote trees."""

import ftplib
import os
from datetime import datetime, timezone

from filefeed.streaming.changes import FolderTree, RemoteTree, save_changes


def put(root, files, at):
    for path, body in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as out:
            out.write(body)
        os.utime(full, (at, at))


FIRST = {"top.txt": b"a", ".hidden": b"h", "_under/.x/deep/er/file": b"1", "empty": b"", "a/b/c/d.txt": b"dd", "a/ü ñ%.txt": b"u"}


def rows(saved):
    return sorted((r.batch, r.rel_path, bytes(r.content)) for r in saved.collect())


def test_each_change_arrives_once_across_restarts(spark, scratch):
    root, out = f"{scratch}/tree", f"{scratch}/out"
    put(root, FIRST, 1_770_000_000)
    found = rows(save_changes(spark, FolderTree(root), out))
    assert found == sorted((0, path, body) for path, body in FIRST.items())
    put(root, {"new/one": b"n", "top.txt": b"b"}, 1_770_000_100)
    put(root, {"a/b/c/d.txt": b"dd"}, 1_770_000_000)
    os.remove(f"{root}/empty")
    later = [r[1:] for r in rows(save_changes(spark, FolderTree(root), out)) if r[0] > 0]
    assert later == [("new/one", b"n"), ("top.txt", b"b")]
    assert len(rows(save_changes(spark, FolderTree(root), out))) == len(FIRST) + 2


def opener(root):
    """Sessions over a local folder that answer like an FTP server."""
    def open_session(host, port):
        class Session:
            def mlsd(self, path, facts=None):
                if not os.path.isdir(root + path):
                    raise ftplib.error_perm("550 No such directory")
                for e in os.scandir(root + path):
                    when = datetime.fromtimestamp(e.stat().st_mtime, timezone.utc).strftime("%Y%m%d%H%M%S")
                    yield e.name, {"type": "dir" if e.is_dir() else "file", "size": str(e.stat().st_size), "modify": when}

            def retrbinary(self, command, callback):
                with open(root + command.removeprefix("RETR "), "rb") as f:
                    callback(f.read())

            def quit(self):
                pass
        return Session()
    return open_session


def test_remote_trees_stream_too(spark, scratch):
    root, out = f"{scratch}/host", f"{scratch}/out"
    put(f"{root}/pub", FIRST, 1_770_000_000)
    tree = RemoteTree("ftp.invalid", "/pub", opener=opener(root))
    assert {r[1]: r[2] for r in rows(save_changes(spark, tree, out))} == FIRST
    put(f"{root}/pub", {"top.txt": b"longer"}, 1_770_000_000)
    assert [r[1:] for r in rows(save_changes(spark, tree, out)) if r[0] > 0] == [("top.txt", b"longer")]
