"""WARC archives of crawled pages, with an index of every record.

Writing comes with the index: each task streams its records into one archive file and
returns offset, length, URL and digest per record. Reading starts from the index: selected
records are sorted by place, neighbouring ones are fetched with one read, and tasks share
the ranges evenly. So a few records cost a few reads, however large the archives.

A page whose payload equals another's is a ``revisit`` record without the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.operators.joins import broadcast_if_small
from filefeed.session import fresh_dir, materialize, ship_package
from filefeed.sinks.files import filesystem

LEAST_SHARED = 100
GAP, RANGE = 64 << 10, 8 << 20
#: A reading task gets at most about this many bytes of archives; if they are few, at least this many.
MOST_READ, LEAST_READ = 128 << 20, 1 << 20
INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
         "archive string, offset long, length long")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One gzipped WARC record. A revisit keeps the HTTP headers, which state the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
               "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        headers.append(f"X-Page-ID: {page_id}")
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page: {refers_to}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(body: bytes) -> dict:
    """A record's headers and payload; the payload of a revisit is None."""
    head, _, rest = gzip.decompress(body).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    fields["payload"] = payload if fields["WARC-Type"] == "response" else None
    return fields


def write_archives(pages: DataFrame, folder: str | None = None, files: int | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return the index.

    Of equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest page_id is
    the response and the others refer to it; rows that repeat both id and payload have one
    response among them. Pages without an id never refer to others nor are referred to. A null html
    is an empty payload. A repeated task writes a new archive; the index names only archives
    of tasks that ended well.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or fresh_dir(spark, "warc")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    shared = (rows.filter((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    # Rows that repeat an id and payload meet in one task, next to each other.
    placed = rows.join(broadcast_if_small(materialize(shared)), "digest", "left")
    keys = ["page_id", "digest"]
    placed = (placed.repartition(files, *keys) if files else placed.repartition(*keys)).sortWithinPartitions(*keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset, before = None, 0, None
        for batch in batches:
            index = []
            for page_id, url, html, digest, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "first")), strict=True):
                page_id, url, digest, first = page_id.as_py(), url.as_py(), digest.as_py(), first.as_py()
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                revisit = first is not None and page_id is not None and (page_id != first or before == (page_id, digest))
                before = (page_id, digest)
                body = record(page_id, url, payload, digest, first, revisit)
                out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                out.write(body)
                index.append((page_id, url, digest, len(payload), "revisit" if revisit else "response",
                              first if revisit else None, name, offset, len(body)))
                offset += len(body)
            if index:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), types, strict=True)],
                                                 [f.split()[0] for f in INDEX.split(", ")])
        if out:
            out.close()

    return materialize(placed.mapInArrow(write, INDEX)).withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def read_records(index: DataFrame, keep_payload: bool = True) -> DataFrame:
    """The records that ``index`` names, read back: ``page_id, url, payload_bytes,
    payload_digest, record_type, refers_to`` and ``payload`` (null for revisits).

    Payloads are checked against their digests; a damaged record raises an error.
    """
    ship_package(index.sparkSession)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        held: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if held and (place[0] != held[-1][0] or place[1] - held[-1][1] - held[-1][2] > GAP
                             or place[1] + place[2] - held[0][1] > RANGE):
                    yield held
                    held = []
                held.append(place)
        if held:
            yield held

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, pa.NativeFile] = {}
        for held in ranges(batches):
            path, first = held[0][0], held[0][1]
            if path not in files:
                for old in files.values():
                    old.close()
                fs, own = filesystem(path)
                files = {path: fs.open_input_file(own)}
            body = files[path].read_at(held[-1][1] + held[-1][2] - first, first)
            out = []
            for _, offset, length in held:
                r = parse_record(body[offset - first:offset - first + length])
                digest = r["WARC-Payload-Digest"].removeprefix("sha256:")
                if r["payload"] is not None and hashlib.sha256(r["payload"]).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} of {path}")
                number = [int(r[k]) if k in r else None for k in ("X-Page-ID", "X-Refers-To-Page")]
                out.append((number[0], r.get("WARC-Target-URI"), r["payload_bytes"], digest, r["WARC-Type"], number[1],
                            r["payload"] if keep_payload else None))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                             [f.split()[0] for f in schema.split(", ")])

    places = index.select("archive", "offset", "length")
    # The index is far smaller than what it points to, so its own size says nothing about the work.
    total = places.agg(F.sum("length")).first()[0] or 0
    slots = 3 * index.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(total // MOST_READ, min(total // LEAST_READ, slots))
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, schema)
