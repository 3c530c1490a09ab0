"""Content operators over the ``content`` binary column: codecs and tar archives.

Codecs run in an Arrow-batched pandas UDF (one call per batch of rows, bytes passed
as Arrow buffers). Tar expansion is one row in, many rows out, so it runs as
``mapInPandas`` and streams members out without holding a whole batch of archives.
Errors never fail the job: they become ``failure`` rows with the input kept.
"""

from __future__ import annotations

import hashlib
import io
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from filefeed.functions import codec_bytes
from filefeed.functions.codecs import COMPRESS_ONLY, plan_compress, plan_decompress
from filefeed.llm.words import return_memory
from filefeed.session import ship_package

CODEC_RESULT = StructType([StructField("content", BinaryType()), StructField("error", StringType())])
ARROW_BATCH_ROWS = 2048
ARROW_BATCH_BYTES = 64 << 20
PIECE_BYTES = 4 << 20


def limit_arrow_batches(spark, rows: int = ARROW_BATCH_ROWS, max_bytes: int = ARROW_BATCH_BYTES) -> None:
    """Keep Arrow batches of file bytes small enough for a Python worker: at most ``rows``
    rows and ``max_bytes`` bytes per batch (lower settings already in place are kept)."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > rows:
        spark.conf.set(key, str(rows))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    if current is None or int(str(current).rstrip("b")) > max_bytes:
        spark.conf.set(key, str(max_bytes))


def _codec_udf(mode: str, max_output: int | None):
    fn = codec_bytes.compress if mode == "compress" else (
        lambda c, d: codec_bytes.decompress(c, d, max_output))

    @pandas_udf(CODEC_RESULT)
    def run(codec: pd.Series, content: pd.Series) -> pd.DataFrame:
        outs, errs = [], []
        for c, data in zip(codec, content):
            if c is None or data is None or (isinstance(c, float) and pd.isna(c)):
                outs.append(data)
                errs.append(None)
                continue
            try:
                outs.append(fn(c, bytes(data)))
                errs.append(None)
            except Exception as exc:
                outs.append(None)
                errs.append(f"{type(exc).__name__}: {exc}"[:500])
        found = pd.DataFrame({"content": outs, "error": errs})
        del outs, errs
        return_memory()
        return found
    return run


def decompress_column(codec: Column, content: Column, max_output: int | None = None) -> Column:
    """``struct<content, error>``: the decoded bytes of ``content``; a null codec passes through."""
    return _codec_udf("decompress", max_output)(codec, content)


def compress_column(codec: Column, content: Column) -> Column:
    return _codec_udf("compress", None)(codec, content)


def decompress_files(df: DataFrame, rename: bool = True, max_output: int | None = None) -> DataFrame:
    """Decompress each row by its MIME type.

    Adds ``codec``, ``route``, ``error``, ``new_filename``, ``new_mime_type`` and
    replaces ``content`` with the decoded bytes. Missing types and snappy-hadoop route
    to ``failure``; unknown types pass untouched; a stream that does not decode
    completely routes to ``failure`` with name, type and bytes kept.
    """
    ship_package(df.sparkSession)
    p = plan_decompress(rename=rename)
    staged = df.select("*", p["codec"].alias("codec"), p["route"].alias("_plan_route"),
                       p["new_filename"].alias("_new_name"), p["new_mime_type"].alias("_new_type"))
    decodes = F.col("codec").isNotNull() & ~F.col("codec").isin(*COMPRESS_ONLY)
    res = staged.withColumn("_res", decompress_column(F.when(decodes, F.col("codec")), F.col("content")))
    failed = decodes & F.col("_res.error").isNotNull()
    return (res.withColumn("route", F.when(failed, "failure").otherwise(F.col("_plan_route")))
            .withColumn("error", F.col("_res.error"))
            .withColumn("new_filename", F.when(failed, F.col("filename")).otherwise(F.col("_new_name")))
            .withColumn("new_mime_type", F.when(failed, F.col("mime_type")).otherwise(F.col("_new_type")))
            .withColumn("content", F.when(decodes & ~failed, F.col("_res.content")).otherwise(F.col("content")))
            .drop("_res", "_plan_route", "_new_name", "_new_type"))


def compress_files(df: DataFrame, codec: Column, rename: bool = True, verify: bool = True) -> DataFrame:
    """Compress each row with ``codec`` (a literal or per-row column; null passes through).

    Adds ``route``, ``error``, ``new_filename``, ``new_mime_type``; replaces ``content``.
    With ``verify``, adds ``restored_md5``: the MD5 of the output decoded again (of the
    output itself when unchanged), which must equal the input's.
    """
    ship_package(df.sparkSession)
    p = plan_compress(codec, rename=rename)
    staged = (df.withColumn("_codec", codec)
              .withColumn("_res", compress_column(F.col("_codec"), F.col("content")))
              .withColumn("_failed", F.col("_res.error").isNotNull()))
    failed = F.col("_failed")
    out = (staged.withColumn("route", F.when(failed, "failure").otherwise("success"))
           .withColumn("error", F.col("_res.error"))
           .withColumn("new_filename", F.when(failed, F.col("filename")).otherwise(p["new_filename"]))
           .withColumn("new_mime_type", F.when(failed, F.col("mime_type")).otherwise(p["new_mime_type"]))
           .withColumn("content", F.when(failed, F.col("content")).otherwise(F.col("_res.content")))
           .drop("_res"))
    if verify:
        readable = F.col("_codec").isNotNull() & ~F.col("_codec").isin(*COMPRESS_ONLY) & ~failed
        back = decompress_column(F.when(readable, F.col("_codec")), F.col("content"))
        out = out.withColumn("_back", back).withColumn(
            "restored_md5",
            F.when(readable, F.md5("_back.content"))
             .when(F.col("_codec").isNull() | failed, F.md5("content")))
        out = out.drop("_back")
    return out.drop("_codec", "_failed")


TAR_MEMBER = StructType([
    StructField("file_id", LongType()), StructField("entry_index", IntegerType()),
    StructField("route", StringType()), StructField("entry_name", StringType()),
    StructField("is_dir", BooleanType()), StructField("size", LongType()),
    StructField("md5", StringType()), StructField("untar_dir_name", StringType()),
    StructField("error", StringType()),
])
TAR_MEMBER_WITH_CONTENT = StructType(TAR_MEMBER.fields + [StructField("content", BinaryType())])


def _stored_name(data: bytes, member: tarfile.TarInfo) -> str:
    """The entry name as stored in the archive (Python trims a directory's trailing ``/``)."""
    if not member.isdir():
        return member.name
    if "path" in member.pax_headers:
        return member.pax_headers["path"]
    hdr = data[member.offset:member.offset + 512]
    name = hdr[0:100].split(b"\0", 1)[0]
    if hdr[257:262] == b"ustar":
        prefix = hdr[345:500].split(b"\0", 1)[0]
        if prefix:
            name = prefix + b"/" + name
    raw = name.decode("utf-8", "surrogateescape")
    return raw if raw.rstrip("/") == member.name else member.name + "/"


def _unsafe(name: str) -> bool:
    return name.startswith("/") or ".." in name.split("/")


def read_tar(data: bytes) -> list[tuple[str, bool, bytes | None]]:
    """Members of a plain tar as (stored name, is_dir, bytes). Raises on corrupt or
    truncated archives, unsafe names and link entries."""
    if not data:
        raise ValueError("empty archive")
    out = []
    with tarfile.open(fileobj=io.BytesIO(data), mode="r:") as tf:
        for m in tf:
            name = _stored_name(data, m)
            if _unsafe(name):
                raise ValueError(f"unsafe entry name {name!r}")
            if m.issym() or m.islnk():
                raise ValueError(f"link entry {name!r}")
            if m.isdir():
                out.append((name, True, None))
            else:
                f = tf.extractfile(m)
                body = f.read() if f is not None else b""
                if len(body) != m.size:
                    raise ValueError("truncated member")
                out.append((name, False, body))
        # The reader also stops quietly at a damaged header or at the end of the data.
        end = data[tf.offset:tf.offset + 512]
        if len(end) < 512 or any(end):
            raise ValueError("no end-of-archive block after the last member")
    if len(data) % 512:
        raise ValueError("archive length is not a multiple of 512")
    return out


def _tar_rows(drop_sidecars: bool, with_content: bool):
    cols = [f.name for f in (TAR_MEMBER_WITH_CONTENT if with_content else TAR_MEMBER).fields]

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for fid, data in zip(pdf["file_id"], pdf["content"]):
                try:
                    members = read_tar(bytes(data) if data is not None else b"")
                except Exception as exc:
                    rows.append([fid, None, "failure", None, None, None, None, None,
                                 f"{type(exc).__name__}: {exc}"[:500]] + ([None] if with_content else []))
                    continue
                first = members[0] if members else None
                untar_dir = first[0] if first is not None and first[1] else ""
                if drop_sidecars:
                    members = [m for m in members if not ("/" not in m[0] and "._" in m[0])]
                for i, (name, is_dir, body) in enumerate(members):
                    row = [fid, i, "success", name, is_dir, 0 if is_dir else len(body),
                           None if is_dir else hashlib.md5(body).hexdigest(), untar_dir, None]
                    if with_content:
                        row.append(None if is_dir else body)
                    rows.append(row)
            yield pd.DataFrame(rows, columns=cols)
    return explode


def explode_tars(df: DataFrame, drop_sidecars: bool = False, with_content: bool = False) -> DataFrame:
    """One row per member of each tar in ``df(file_id, content)``, in archive order.

    A corrupt or truncated archive, an absolute or ``..`` name, or a link entry gives one
    ``failure`` row with null entry columns. ``drop_sidecars`` removes top-level
    names containing ``._`` before numbering.
    """
    ship_package(df.sparkSession)
    schema = TAR_MEMBER_WITH_CONTENT if with_content else TAR_MEMBER
    return df.select("file_id", "content").mapInPandas(_tar_rows(drop_sidecars, with_content), schema)


UNPACKED = StructType([
    StructField("file_id", LongType()), StructField("feed", StringType()), StructField("path", StringType()),
    StructField("entry_index", IntegerType()), StructField("route", StringType()),
    StructField("name", StringType()), StructField("content", BinaryType()),
])


def _unpack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Results leave in pieces of about ``PIECE_BYTES``, however much a batch of archives holds."""
    cols = [f.name for f in UNPACKED.fields]
    for pdf in batches:
        rows, held = [], 0
        for fid, feed, path, route, name, new_name, data in zip(
                pdf["file_id"], pdf["feed"], pdf["path"], pdf["route"], pdf["filename"], pdf["new_filename"],
                pdf["content"]):
            if held > PIECE_BYTES:
                yield pd.DataFrame(rows, columns=cols)
                rows, held = [], 0
            held += len(data) if data is not None else 0
            if route != "success":
                rows.append([fid, feed, path, None, "failure", name, None])
            elif not str(new_name).lower().endswith(".tar"):
                rows.append([fid, feed, path, None, "success", new_name, data])
            else:
                try:
                    members = read_tar(bytes(data) if data is not None else b"")
                except Exception:
                    rows.append([fid, feed, path, None, "failure", None, None])
                    continue
                for i, (entry, is_dir, body) in enumerate(members):
                    rows.append([fid, feed, path, i, "success", entry, None if is_dir else body])
        yield pd.DataFrame(rows, columns=cols)
        del pdf, rows
        return_memory()


def unpack_decoded(decoded: DataFrame) -> DataFrame:
    """One pass over decompressed files: failures stay one row (original name), decoded
    tars expand into their members, everything else passes as one row (new name)."""
    ship_package(decoded.sparkSession)
    return (decoded.select("file_id", "feed", "path", "route", "filename", "new_filename", "content")
            .mapInPandas(_unpack_rows, UNPACKED))
