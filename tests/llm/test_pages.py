"""WARC round trips and main texts over small invented pages."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from filefeed.llm import templates, warc

SCHEMA = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    body = "<p>é</p>" * 30
    rows = [(3, "http://a.example/x y\n", body), (1, None, body), (1, None, body), (None, "u", body), (4, "u", "<p>"), (5, "u", "<p>"), (6, "u", None), (7, "u", "z" * 100_000)]
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA), files=3)
    assert index.count() == len(rows)
    found = warc.read_records(index)
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found.collect())
    assert [k for k in kinds if k[1] == "revisit"] == [(1, "revisit", 1), (3, "revisit", 1)]
    size = {i: len((h or "").encode()) for i, _, h in rows}
    for r in found.collect():
        assert r.payload_bytes == size[r.page_id]
        if r.payload is not None:
            assert hashlib.sha256(bytes(r.payload)).hexdigest() == r.payload_digest
    some = warc.read_records(index.filter(F.col("page_id") == 7)).collect()
    assert [bytes(r.payload) for r in some] == [b"z" * 100_000]
    path = index.select("archive").first()[0].removeprefix("file://")
    assert gzip.open(path).read().startswith(b"WARC/1.1\r\n")


def test_main_text_drops_other_parts(spark):
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>'</script></head><body class='with-sidebar'><nav><a>Menu</a></nav>"
            "<div class='cookie-notice'>Cookies</div><article><h1>A &amp; B</h1><p>One <b>bold</b>\n  word<p>Two&nbsp;x<form>Mail</form>"
            "<section id=comments><p>Nice!</p></section></article><footer>&copy;</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "u", ""), (4, "u", "plain &lt;text"), (None, "u", "<p>a<!-- cut")]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "A & B\nOne bold word\nTwo x", 2: "", 3: "", 4: "plain <text", None: "a"}


def test_template_is_what_a_host_repeats(spark):
    rows = [(i, f"http://{'a' if i < 20 else 'b'}.example/{i}", f"<body><div><p>Weather by us</p></div><div><p>Story {i}</p></div></body>") for i in range(22)]
    rows += [(100 + i, f"http://a.example/{i}", "<article><p>Told again</p></article>") for i in range(20)]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3] == "Story 3"
    assert found[21] == "Weather by us\nStory 21"
    assert found[105] == "Told again"
    assert templates.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_boxes_repeated_in_articles_are_template(spark):
    box = "<div class=box><p>Get our app</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<main><h2>Page {i}</h2><article><div><p>Story {i}</p>{box}</div></article></main>") for i in range(12)]
    rows += [(100 + i, f"http://a.example/{i}", f"<main><p>Day {i}</p><div><article><div><p>Told again</p></div></article></div></main>") for i in range(12)]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Page {i}\nStory {i}" for i in range(12)} | {100 + i: f"Day {i}\nTold again" for i in range(12)}


def test_template_does_not_depend_on_the_size_of_a_host(spark):
    rows = [(i, None, f"<div><p>{'Sports desk' if i < 12 else f'Desk {i}'}</p></div><div><p>Story {i}</p></div>") for i in range(100)]
    rows += [(100 + i, None, "<div><p>One page, fetched often</p></div>") for i in range(12)]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3] == "Story 3"
    assert found[50] == "Desk 50\nStory 50"
    assert found[105] == "One page, fetched often"


def test_a_sentence_that_many_articles_quote_stays(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><p>Story {i}</p><div><p>As we said before.</p></div><div class=box><p>Get our app</p></div></article>") for i in range(15)]
    found = {r.page_id: r.text for r in templates.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Story {i}\nAs we said before." for i in range(15)}


def test_large_broken_pages_are_read_in_one_pass():
    assert len(templates.page_blocks("<b " * 300_000)[0]) == 1
    assert [b["text"] for b in templates.page_blocks('<a ">" ' * 100_000 + "'>end")[0]][0].endswith("end")
    blocks, subtrees = templates.page_blocks("<div>x" * 100_000 + "</p>" * 100_000)
    assert len(blocks) == len(subtrees) == 100_000


def test_records_are_read_in_many_tasks(spark):
    rng = random.Random(2)
    pages = [(i, "u", rng.randbytes(40_000).hex()) for i in range(150)]
    index = warc.write_archives(spark.createDataFrame(pages, SCHEMA), files=2)
    tasks = warc.read_records(index).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 5 and max(r["count"] for r in tasks) < 50
