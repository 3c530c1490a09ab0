"""Outgoing HTTP requests built as columns: method, URL with query, content type, body."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

FORM_TYPE = "application/x-www-form-urlencoded"
JSON_TYPE = "application/json; charset=UTF-8"
METHODS = ("GET", "POST", "PUT")


def sorted_pairs(params: Column) -> Column:
    """Map entries with non-null values, sorted by key."""
    entries = F.coalesce(F.map_entries(params), F.array().cast("array<struct<key:string,value:string>>"))
    return F.array_sort(F.filter(entries, lambda e: e["value"].isNotNull()))


def form_encode(pairs: Column) -> Column:
    """``key=value`` pairs joined by ``&``, both sides form-encoded (space as ``+``)."""
    return F.array_join(F.transform(pairs, lambda e: F.concat(F.url_encode(e["key"]), F.lit("="),
                                                              F.url_encode(e["value"]))), "&")


def request_columns(method: str = "method", body_format: str = "body_format", url: str = "url",
                    params: str = "params") -> dict[str, Column]:
    """The request each notification row becomes; unknown methods route to ``failure``."""
    m = F.upper(F.col(method))
    pairs = sorted_pairs(F.col(params))
    encoded = form_encode(pairs)
    has_pairs = F.size(pairs) > 0
    u = F.col(url)
    sep = F.when(F.instr(u, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    as_json = (m == "PUT") | ((m == "POST") & (F.col(body_format) == "json"))
    ok = m.isin(*METHODS)
    json_body = F.to_json(F.map_from_entries(pairs))
    return {
        "route": F.when(ok, F.lit("success")).otherwise(F.lit("failure")),
        "method": F.when(ok, m),
        "full_url": F.when(m == "GET", F.when(has_pairs, F.concat(u, sep, encoded)).otherwise(u))
                     .when(ok, u),
        "content_type": F.when(as_json, F.lit(JSON_TYPE)).when(m == "POST", F.lit(FORM_TYPE)),
        "body": F.when(as_json, json_body).when(m == "POST", encoded),
    }


def multipart_form(field: str, filename: str, content: bytes) -> tuple[str, bytes]:
    """Content type and body of a form with one file. Quotes and backslashes in the name are
    escaped, line breaks (which would end the header) percent-encoded."""
    boundary = uuid.uuid4().hex
    while boundary.encode() in content:
        boundary = uuid.uuid4().hex
    name = filename.replace("\\", "\\\\").replace('"', '\\"').replace("\r", "%0D").replace("\n", "%0A")
    head = (f'--{boundary}\r\nContent-Disposition: form-data; name="{field}"; filename="{name}"\r\n'
            "Content-Type: application/octet-stream\r\n\r\n")
    return f"multipart/form-data; boundary={boundary}", head.encode() + content + f"\r\n--{boundary}--\r\n".encode()


_FILE_PART = re.compile(rb'Content-Disposition: form-data; name="([^"]*)"; filename="((?:[^"\\]|\\.)*)"', re.DOTALL)


def read_form(content_type: str, body: bytes) -> tuple[str, str, bytes]:
    """Field, file name and bytes of the one file in a form; ``ValueError`` if malformed."""
    boundary = content_type.partition("boundary=")[2].encode()
    parts = (b"\r\n" + body).split(b"\r\n--" + boundary) if boundary else []
    if len(parts) != 3 or parts[0] or parts[2] != b"--\r\n":
        raise ValueError("not a form with one part")
    head, blank, content = parts[1].partition(b"\r\n\r\n")
    found = _FILE_PART.search(head)
    if not blank or not found:
        raise ValueError("the form's part is not a file")
    return found[1].decode(), re.sub(r"\\(.)", r"\1", found[2].decode(), flags=re.DOTALL), content
