"""HTTP and FTP senders against in-process stand-ins (no network, no servers)."""

import ftplib

from filefeed.functions.http import request_columns
from filefeed.sinks.http import send_requests
from filefeed.sources.remote import classify, fetch_remote


def test_http_routes_by_status(spark):
    rows = [(1, "get", None, "http://h.invalid/a?x=1", {"k": "a b", "z": None}),
            (2, "POST", "json", "http://h.invalid/b", {"b": "2", "a": "1"}),
            (3, "POST", "form", "http://h.invalid/c", {"q": "~*"}),
            (4, "DELETE", None, "http://h.invalid/d", None)]
    df = spark.createDataFrame(rows, "request_id long, method string, body_format string, url string, "
                                     "params map<string,string>")
    cols = request_columns()
    built = df.select("request_id", *[cols[k].alias(k) for k in
                                      ("route", "method", "full_url", "content_type", "body")])
    b = {r.request_id: r for r in built.collect()}
    assert b[1].full_url == "http://h.invalid/a?x=1&k=a+b" and b[1].body is None
    assert b[2].body == '{"a":"1","b":"2"}' and b[2].content_type.startswith("application/json")
    assert b[3].body == "q=%7E*" and b[3].content_type == "application/x-www-form-urlencoded"
    assert b[4].route == "failure" and b[4].full_url is None

    def transport():
        def send(method, url, content_type, body):
            return (200, "ok") if "/a" in url else (500, "boom")
        return send

    sent = {r.request_id: r for r in send_requests(built, transport).collect()}
    assert (sent[1].route, sent[1].status, sent[1].body) == ("success", 200, "ok")
    assert (sent[2].route, sent[2].status) == ("failure", 500)
    assert sent[4].route == "failure" and sent[4].status is None


def test_ftp_fetch_classification(spark):
    store = {"/d/a.txt": b"abc"}

    def opener(host, port):
        if host == "down.invalid":
            raise OSError("unreachable")

        class Session:
            def retrbinary(self, cmd, callback):
                path = cmd[5:]
                if path == "/d/secret":
                    raise ftplib.error_perm("553 Permission denied")
                if path not in store:
                    raise ftplib.error_perm("550 No such file")
                callback(store[path])

            def quit(self):
                pass
        return Session()

    reqs = spark.createDataFrame([(1, "up.invalid", None, "/d/a.txt"), (2, "up.invalid", 21, "/d/none"),
                                  (3, "up.invalid", 21, "/d/secret"), (4, "down.invalid", 21, "/d/a.txt")],
                                 "order_id long, host string, port int, remote_path string")
    got = {r.order_id: r for r in fetch_remote(reqs, opener).collect()}
    assert got[1].route == "success" and bytes(got[1].content) == b"abc" and got[1].port == 21
    assert got[2].route == "not.found"
    assert got[3].route == "permission.denied"
    assert got[4].route == "comms.failure"
    assert classify(TimeoutError()) == "comms.failure"


def test_remote_tree_listing_and_upload(spark, scratch):
    # A made-up remote tree served by an in-process stand-in.
    def opener(host, port):
        tree = {"/pub": [("a.txt", {"type": "file", "size": "3"}), ("sub", {"type": "dir"}),
                         (".", {"type": "cdir"}), ("ln", {"type": "OS.unix=symlink"})],
                "/pub/sub": [("b.txt", {"type": "file", "size": "5"}), ("deep", {"type": "dir"})],
                "/pub/sub/deep": []}

        class Session:
            def mlsd(self, path, facts=None):
                if path not in tree:
                    raise ftplib.error_perm("550 no such directory")
                return iter(tree[path])

            def storbinary(self, cmd, fp):
                assert cmd.startswith("STOR ") and "/." in cmd

            def rename(self, a, b):
                pass

            def quit(self):
                pass
        return Session()

    from filefeed.sources.remote import list_remote_tree, write_remote_files
    roots = spark.createDataFrame([("h.invalid", 21, "/pub/")], "host string, port int, dir string")
    got = {(r.dir, r.name): (r.is_dir, r.is_link, r.size, r.depth)
           for r in list_remote_tree(roots, f"{scratch}/levels", opener).collect() if r.name}
    assert got == {("/pub", "a.txt"): (False, False, 3, 1), ("/pub", "sub"): (True, False, None, 1),
                   ("/pub", "ln"): (False, True, None, 1), ("/pub/sub", "b.txt"): (False, False, 5, 2),
                   ("/pub/sub", "deep"): (True, False, None, 2)}
    files = spark.createDataFrame([("h.invalid", 21, "/in/x.bin", bytearray(b"xyz"))],
                                  "host string, port int, remote_path string, content binary")
    assert [r.status for r in write_remote_files(files, opener).collect()] == ["written"]
