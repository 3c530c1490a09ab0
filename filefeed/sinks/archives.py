"""Zip bundles written in parallel, even when one bundle holds most of the files.

Members are range-partitioned by (feed, bundle, entry), so a large bundle spans many
tasks. Each task compresses its slice of every bundle into a *part*: an ordinary zip
file whose members are exactly that slice, with fixed entry times. A second step,
one task per bundle, streams the parts' member data into the final archive in entry
order and writes one central directory whose local-header offsets are rebased onto
the concatenation (ZIP64 records where offsets, sizes or counts need them). Member
bytes do not depend on where a part boundary falls, so reruns write equal archives.

Compression, the costly step, is spread over all tasks; the per-bundle step only
copies bytes, and a bundle that fits in one part is simply renamed into place. Archives and parts go through temporary names and renames, and parts
are removed once every archive is in place (only the run-unique folders this call
created).
"""

from __future__ import annotations

import hashlib
import io
import struct
import warnings
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

import uuid

from filefeed.session import ship_package
from filefeed.sinks.files import filesystem, temp_name

FIXED_ENTRY_TIME = (1980, 1, 1, 0, 0, 0)
COPY_CHUNK = 8 << 20
U32 = 0xFFFFFFFF
U16 = 0xFFFF

PART = StructType([
    StructField("feed", StringType()), StructField("bundle", StringType()),
    StructField("first_entry", StringType()), StructField("part_path", StringType()),
    StructField("members", LongType()), StructField("data_len", LongType()),
])
ZIP_RESULT = StructType([
    StructField("feed", StringType()), StructField("bundle", StringType()),
    StructField("zip_path", StringType()), StructField("members", LongType()),
    StructField("zip_bytes", LongType()),
])


def _part_writer(root: str, parts_dir: str):
    """Write each (feed, bundle) run of a sorted partition into one part zip."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        done, cur = [], None

        def close():
            nonlocal cur
            if cur is None:
                return
            feed, bundle, first, tmp, final, stream, zf, n = cur
            data_len = zf.start_dir
            zf.close()
            stream.close()
            fs.move(tmp, final)
            done.append((feed, bundle, first, final, n, data_len))
            cur = None

        for pdf in batches:
            for feed, bundle, entry, content in zip(pdf["feed"], pdf["bundle"], pdf["entry"], pdf["content"]):
                if cur is None or (cur[0], cur[1]) != (feed, bundle):
                    close()
                    folder = f"{base}/{parts_dir}/{feed}/{bundle}"
                    fs.create_dir(folder, recursive=True)
                    # Unique per task and first entry: parts of one bundle never collide.
                    digest = hashlib.sha1(entry.encode("utf-8", "surrogateescape")).hexdigest()
                    final = f"{folder}/{TaskContext.get().partitionId():06d}-{digest}.part"
                    tmp = temp_name(final)
                    stream = fs.open_output_stream(tmp)
                    zf = zipfile.ZipFile(_Seekless(stream), "w", compression=zipfile.ZIP_DEFLATED,
                                         allowZip64=True)
                    cur = [feed, bundle, entry, tmp, final, stream, zf, 0]
                info = zipfile.ZipInfo(entry, date_time=FIXED_ENTRY_TIME)
                info.compress_type = zipfile.ZIP_DEFLATED
                info.external_attr = 0o644 << 16
                with warnings.catch_warnings():
                    # Two versions of one path may share a bundle; both are kept.
                    warnings.simplefilter("ignore", UserWarning)
                    cur[6].writestr(info, bytes(content) if content is not None else b"")
                cur[7] += 1
        close()
        yield pd.DataFrame(done, columns=[f.name for f in PART.fields])
    return write


class _Seekless(io.RawIOBase):
    """Write-only, non-seekable file object over an Arrow output stream."""

    def __init__(self, stream):
        self._s, self._pos = stream, 0

    def writable(self):
        return True

    def write(self, b):
        self._s.write(bytes(b))
        self._pos += len(b)
        return len(b)

    def tell(self):
        return self._pos

    def flush(self):
        pass


def _extras(blob: bytes) -> list[tuple[int, bytes]]:
    out, i = [], 0
    while i + 4 <= len(blob):
        hid, size = struct.unpack_from("<HH", blob, i)
        out.append((hid, blob[i + 4:i + 4 + size]))
        i += 4 + size
    return out


def _central_records(data: bytes, count: int, base: int) -> Iterator[bytes]:
    """Central-directory records of a part, with offsets moved by ``base`` and ZIP64
    fields rebuilt from the final values."""
    pos = 0
    for _ in range(count):
        fixed = bytearray(data[pos:pos + 46])
        if fixed[:4] != b"PK\x01\x02":
            raise ValueError("bad central directory record")
        n, m, k = struct.unpack_from("<HHH", fixed, 28)
        name = data[pos + 46:pos + 46 + n]
        extra = data[pos + 46 + n:pos + 46 + n + m]
        comment = data[pos + 46 + n + m:pos + 46 + n + m + k]
        pos += 46 + n + m + k
        comp, uncomp = struct.unpack_from("<II", fixed, 20)
        offset = struct.unpack_from("<I", fixed, 42)[0]
        others = []
        for hid, body in _extras(extra):
            if hid != 0x0001:
                others.append((hid, body))
                continue
            vals, j = list(struct.unpack_from(f"<{len(body) // 8}Q", body)), 0
            if uncomp == U32:
                uncomp, j = vals[j], j + 1
            if comp == U32:
                comp, j = vals[j], j + 1
            if offset == U32:
                offset = vals[j]
        offset += base
        z64 = b""
        for v, at in ((uncomp, 24), (comp, 20), (offset, 42)):
            if v >= U32:
                z64 += struct.pack("<Q", v)
                struct.pack_into("<I", fixed, at, U32)
            else:
                struct.pack_into("<I", fixed, at, v)
        new_extra = (struct.pack("<HH", 0x0001, len(z64)) + z64 if z64 else b"") + b"".join(
            struct.pack("<HH", hid, len(body)) + body for hid, body in others)
        if z64:
            struct.pack_into("<H", fixed, 6, max(45, struct.unpack_from("<H", fixed, 6)[0]))
        struct.pack_into("<H", fixed, 30, len(new_extra))
        yield bytes(fixed) + name + new_extra + comment


def _end_records(entries: int, cd_size: int, cd_offset: int) -> bytes:
    out = b""
    if entries >= U16 or cd_size >= U32 or cd_offset >= U32:
        z64_at = cd_offset + cd_size
        out += struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, entries, entries, cd_size, cd_offset)
        out += struct.pack("<IIQI", 0x07064B50, 0, z64_at, 1)
    out += struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, min(entries, U16), min(entries, U16),
                       min(cd_size, U32), min(cd_offset, U32), 0)
    return out


def _assembler(root: str):
    """Join one bundle's parts (in entry order) into its final archive."""
    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        fs, base = filesystem(root)
        parts = pdf.sort_values("first_entry")
        feed, bundle = parts["feed"].iloc[0], parts["bundle"].iloc[0]
        folder = f"{base}/{feed}"
        fs.create_dir(folder, recursive=True)
        final = f"{folder}/{bundle}"
        if len(parts) == 1:
            # A bundle that fits in one part is already a complete archive.
            fs.move(parts["part_path"].iloc[0], final)
            size = fs.get_file_info(final).size
            return pd.DataFrame([(feed, bundle, final, int(parts["members"].iloc[0]), size)],
                                columns=[f.name for f in ZIP_RESULT.fields])
        tmp = temp_name(final)
        offset, central, members = 0, [], 0
        with fs.open_output_stream(tmp) as out:
            for path, n, data_len in zip(parts["part_path"], parts["members"], parts["data_len"]):
                with fs.open_input_stream(path) as src:
                    left = int(data_len)
                    while left:
                        chunk = src.read(min(COPY_CHUNK, left))
                        if not chunk:
                            raise ValueError(f"part {path} is shorter than recorded")
                        out.write(chunk)
                        left -= len(chunk)
                    rest = src.read()
                central.extend(_central_records(rest, int(n), offset))
                offset += int(data_len)
                members += int(n)
            cd = b"".join(central)
            out.write(cd)
            out.write(_end_records(members, len(cd), offset))
        fs.move(tmp, final)
        size = fs.get_file_info(final).size
        return pd.DataFrame([(feed, bundle, final, members, size)], columns=[f.name for f in ZIP_RESULT.fields])
    return assemble


def write_zip_bundles(members: DataFrame, out_root: str, partitions: int | None = None) -> DataFrame:
    """Write one zip per (feed, bundle) under ``out_root/<feed>/<bundle>``.

    ``members`` needs ``feed, bundle, entry, content``; entries are stored in name
    order. Returns one row per archive (the result is computed eagerly and saved under
    ``out_root/_archives-<run id>``).
    """
    spark = members.sparkSession
    ship_package(spark)
    n = partitions or spark.sparkContext.defaultParallelism * 2
    ordered = (members.select("feed", "bundle", "entry", "content")
               .repartitionByRange(n, "feed", "bundle", "entry")
               .sortWithinPartitions("feed", "bundle", "entry"))
    run = uuid.uuid4().hex[:12]
    parts_dir, manifest = f"_parts-{run}", f"_parts_manifest-{run}"
    ordered.mapInPandas(_part_writer(out_root, parts_dir), PART).write.parquet(f"{out_root}/{manifest}")
    parts = spark.read.parquet(f"{out_root}/{manifest}")
    # Parts of one bundle land in one partition; each task assembles its bundles in turn.
    assemble_one = _assembler(out_root)

    def assemble_all(batches):
        frames = [pdf for pdf in batches if len(pdf)]
        if not frames:
            return
        allparts = pd.concat(frames)
        for _, group in allparts.groupby(["feed", "bundle"], sort=False):
            yield assemble_one(group)

    archives = (parts.repartition(n, "feed", "bundle")
                .mapInPandas(assemble_all, ZIP_RESULT))
    archives.write.parquet(f"{out_root}/_archives-{run}")
    fs, base = filesystem(out_root)
    for made in (f"{base}/{parts_dir}", f"{base}/{manifest}"):  # made by this call only
        if fs.get_file_info(made).type == pafs.FileType.Directory:
            fs.delete_dir(made)
    return spark.read.parquet(f"{out_root}/_archives-{run}")


def read_zip_entries(path: str) -> list[tuple[str, bytes]]:
    """Entries of a written zip, for checks."""
    fs, p = filesystem(path)
    with fs.open_input_file(p) as f:
        data = f.read()
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        return [(i.filename, zf.read(i)) for i in zf.infolist()]



