"""Multipart forms, and completing the sources of fetched files."""

import ftplib
import os

import pytest

from filefeed.functions.http import multipart_form, read_form
from filefeed.sources.remote import apply_completions


@pytest.mark.parametrize("name", ["a.txt", 'q"uo\\te.txt', "50% off ü.bin", "", "a b.TXT"])
@pytest.mark.parametrize("content", [b"", b"\r\n--x--\r\n", bytes(range(256)), b"\r\n\r\n"])
def test_form_keeps_name_and_bytes(name, content):
    kind, body = multipart_form("files", name, content)
    assert read_form(kind, body) == ("files", name, content)


def test_malformed_forms_are_refused():
    kind, body = multipart_form("files", "a", b"data")
    for bad in (body[:-4], b"", body + body):
        with pytest.raises(ValueError):
            read_form(kind, bad)


def test_moves_create_their_target_and_report_refusals(spark, scratch):
    def opener(host, port):
        class Session:
            def rename(self, source, target):
                if "locked" in source or not os.path.exists(scratch + source) or not os.path.isdir(os.path.dirname(scratch + target)):
                    raise ftplib.error_perm("550 Failed")
                os.replace(scratch + source, scratch + target)

            def mkd(self, path):
                if os.path.isdir(scratch + path):
                    raise ftplib.error_perm("550 Exists")
                os.mkdir(scratch + path)

            def size(self, path):
                if not os.path.exists(scratch + path):
                    raise ftplib.error_perm("550 No such file")

            def quit(self):
                pass
        return Session()

    for name in ("a", "locked"):
        open(f"{scratch}/{name}", "w").close()
    plan = spark.createDataFrame([(1, "h", 21, "/a", "move", "/new/deep/a"), (2, "h", 21, "/gone", "move", "/new/gone"),
                                  (3, "h", 21, "/locked", "move", "/new/locked")],
                                 "order_id long, host string, port int, source string, action string, target string")
    got = {r.order_id: r.status for r in apply_completions(plan, opener).collect()}
    assert got[1] == got[2] == "done" and got[3].startswith("warning")
    assert os.path.exists(f"{scratch}/new/deep/a") and os.path.exists(f"{scratch}/locked")
