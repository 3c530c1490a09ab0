"""Writing bytes to a shared file tree from executors.

Every file goes to a temporary name unique to the task attempt and is then renamed
into place, so a retried or speculative task never leaves a partial file behind
and a rerun leaves the same files. Paths may be local/NFS paths or any URI
``pyarrow.fs`` understands (``hdfs://``, ``s3://``).
"""

from __future__ import annotations

import errno
import os
import shutil
import time
import uuid

import pyarrow.fs as pafs


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Spark writes local URIs with one
    slash (``file:/x``) or three."""
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def folder_exists(root: str) -> bool:
    fs, path = filesystem(root)
    return fs.get_file_info(path.rstrip("/")).type == pafs.FileType.Directory


NAME_MAX = 255


def temp_name(final_path: str) -> str:
    """A dot-prefixed sibling of ``final_path`` (``.name.<id>``), unique to this write;
    a shorter ``.tmp-<id>`` when the long form would exceed the name limit."""
    head, tail = final_path.rsplit("/", 1)
    token = uuid.uuid4().hex[:12]
    name = f".{tail}.{token}"
    if len(name.encode("utf-8", "surrogateescape")) > NAME_MAX:
        name = f".tmp-{token}"
    return f"{head}/{name}"


_MADE: set[tuple[int, str]] = set()


RENAME_TRIES = 10
RENAME_PAUSE_S = 0.1


def _account(name: str | None) -> str | int | None:
    """An account as ``shutil.chown`` takes it: numeric ids as numbers."""
    return int(name) if name is not None and name.isascii() and name.isdigit() else name


def _apply_metadata(path: str, mode: int | None, owner: str | None, group: str | None) -> None:
    """Set owner, group and permissions, each as far as possible: an unknown account or a
    refused change leaves the file as it is."""
    changes = [lambda: shutil.chown(path, user=_account(owner)) if owner else None,
               lambda: shutil.chown(path, group=_account(group)) if group else None,
               lambda: os.chmod(path, mode) if mode is not None else None]
    for change in changes:
        try:
            change()
        except (OSError, LookupError, OverflowError):
            pass


# Rename errors worth another try (a busy target, a stale handle on a network share);
# anything else cannot succeed by waiting and is raised at once.
TRANSIENT = {errno.EBUSY, errno.EAGAIN, errno.ESTALE, errno.ETXTBSY, errno.EINTR}


def _replace_with_retries(tmp: str, final_path: str) -> None:
    for attempt in range(RENAME_TRIES):
        try:
            os.replace(tmp, final_path)
            return
        except OSError as exc:
            if exc.errno not in TRANSIENT or attempt == RENAME_TRIES - 1:
                raise
            time.sleep(RENAME_PAUSE_S)


def write_atomic(fs: pafs.FileSystem, final_path: str, data: bytes, mtime_s: float | None = None,
                 mode: int | None = None, owner: str | None = None, group: str | None = None) -> None:
    """Write ``data`` to a temporary name, then rename it to ``final_path``.

    Optional modify time, permissions (``mode``), owner and group are set on the
    temporary file before the rename; metadata errors are tolerated, other errors
    remove the temporary file and raise. The rename is tried 10 times, 100 ms apart.
    Parent folders are created once per worker process; local paths use plain OS calls.
    """
    parent, name = final_path.rsplit("/", 1)
    local = isinstance(fs, pafs.LocalFileSystem)
    if local and len(name.encode("utf-8", "surrogateescape")) > NAME_MAX:
        raise OSError(errno.ENAMETOOLONG, "file name longer than 255 bytes", final_path)
    key = (id(fs), parent)
    if parent and key not in _MADE:
        if local:
            os.makedirs(parent, exist_ok=True)
        else:
            fs.create_dir(parent, recursive=True)
        _MADE.add(key)
    tmp = temp_name(final_path)
    try:
        if local:
            with open(tmp, "wb") as out:
                out.write(data)
            _apply_metadata(tmp, mode, owner, group)
            if mtime_s is not None:
                os.utime(tmp, (mtime_s, mtime_s))
            _replace_with_retries(tmp, final_path)
        else:
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            fs.move(tmp, final_path)
    except Exception:
        try:
            if local:
                os.unlink(tmp)
            else:
                fs.delete_file(tmp)
        except OSError:
            pass
        raise
