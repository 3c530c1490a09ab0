"""Sending built HTTP requests from executors, one session per task."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from filefeed.functions.http import multipart_form, read_form
from filefeed.session import ship_package

CONNECT_TIMEOUT_S = 30
READ_TIMEOUT_S = 180

SENT = StructType([
    StructField("request_id", LongType()), StructField("route", StringType()),
    StructField("status", IntegerType()), StructField("body", StringType()),
    StructField("error", StringType()),
])


def requests_transport():
    """A transport backed by one ``requests.Session`` per task."""
    import requests
    session = requests.Session()

    def send(method: str, url: str, content_type: str | None, body: str | bytes | None):
        headers = {"Content-Type": content_type} if content_type else {}
        r = session.request(method, url, data=body.encode("utf-8") if isinstance(body, str) else body,
                            headers=headers, timeout=(CONNECT_TIMEOUT_S, READ_TIMEOUT_S))
        return r.status_code, r.content.decode("utf-8", "replace")
    return send


def _sender(make_transport: Callable):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_transport()
        for pdf in batches:
            out = []
            for rid, route, method, url, ctype, body in zip(pdf["request_id"], pdf["route"], pdf["method"],
                                                            pdf["full_url"], pdf["content_type"], pdf["body"]):
                if route != "success":
                    out.append((rid, "failure", None, "", "unsupported method"))
                    continue
                try:
                    status, text = send(method, url, None if pd.isna(ctype) else ctype,
                                        None if pd.isna(body) else body)
                    out.append((rid, "success" if 200 <= status < 300 else "failure", int(status), text, None))
                except Exception as exc:
                    out.append((rid, "failure", None, "", f"{type(exc).__name__}: {exc}"[:300]))
            yield pd.DataFrame(out, columns=[f.name for f in SENT.fields])
    return run


def send_requests(built: DataFrame, make_transport: Callable | None = None) -> DataFrame:
    """Send rows of ``request_id, route, method, full_url, content_type, body``; return the
    status and UTF-8 body of each reply (``''`` on error), non-2xx routed to ``failure``."""
    ship_package(built.sparkSession)
    cols = ["request_id", "route", "method", "full_url", "content_type", "body"]
    return built.select(*cols).mapInPandas(_sender(make_transport or requests_transport), SENT)


UPLOADED = StructType([
    StructField("request_id", LongType()), StructField("route", StringType()), StructField("field", StringType()),
    StructField("filename", StringType()), StructField("size", LongType()), StructField("md5", StringType()),
    StructField("error", StringType()),
])


def _uploader(make_transport: Callable, field: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_transport()
        for pdf in batches:
            out = []
            for rid, url, name, content in zip(pdf["request_id"], pdf["url"], pdf["filename"], pdf["content"]):
                ctype, body = multipart_form(field, name, bytes(content))
                route, error = "failure", None
                try:
                    status, _ = send("POST", url, ctype, body)
                    route = "success" if 200 <= status < 300 else "failure"
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"[:300]
                sent_field, sent_name, data = read_form(ctype, body)
                out.append((rid, route, sent_field, sent_name, len(data), hashlib.md5(data).hexdigest(), error))
            yield pd.DataFrame(out, columns=[f.name for f in UPLOADED.fields])
    return run


def upload_files(files: DataFrame, make_transport: Callable | None = None, field: str = "files") -> DataFrame:
    """Post each row of ``request_id, url, filename, content`` as a form with one file.

    Returns the route (``success`` for 2xx replies) and what the sent form holds."""
    ship_package(files.sparkSession)
    return files.select("request_id", "url", "filename", "content").mapInPandas(
        _uploader(make_transport or requests_transport, field), UPLOADED)
