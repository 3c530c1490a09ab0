"""Main text of web pages, without the parts that a site repeats on every page.

A page's elements form a tree. Parts whose tag, role or class says that they are no article
text (menus, adverts, comments, forms, scripts and the like) are dropped while it is read.
The rest is a list of text blocks, and every element subtree has a hash and covers a run of them. Spark counts
on how many pages of a host each subtree occurs; those found on many pages are the site's
template, and their blocks go. Inside what a page marks as its article or main part, Spark
counts different articles instead, and only subtrees of the article. So a box that stands in
many articles goes, while an article stays however often a site publishes it.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.operators.joins import broadcast_if_small
from filefeed.session import materialize, ship_package

_NAME = re.compile(r"<!?(/?)([a-zA-Z][^\s/>]*|[!?])")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_RAW = {t: re.compile(rf"</{t}\s*>|\Z", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset("head nav footer aside form script style noscript iframe template svg button select textarea title".split())
#: Words of a class, id or role that mark such parts.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar "
    "navigation newsletter notice popup promo related reply share sharing sidebar social sponsor sponsored subscribe widget".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr "
                   "br img label".split())
#: An opening tag ends an open element of these, as the closing tag may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: First parts of a class name that say something about the page, not about the element.
SETTINGS = {"with", "has", "no", "without", "hide", "show"}


def _marks_other_part(names: str) -> bool:
    """Whether a class, id or role, or its first or last part, is one of ``DROPPED_NAMES``."""
    for name in names.lower().split():
        parts = re.split(r"[-_:]+", name)
        if name in DROPPED_NAMES or parts[0] in DROPPED_NAMES or (parts[-1] in DROPPED_NAMES and parts[0] not in SETTINGS):
            return True
    return False


class _Element:
    __slots__ = ("tag", "dropped", "main", "nested", "whole", "named", "hash", "first", "free")

    def __init__(self, tag: str, dropped: bool, main: bool, names: str, first: int, nested: bool = False, whole: bool = False) -> None:
        self.tag, self.dropped, self.main = tag, dropped, main
        # ``nested`` elements lie in an article or are one; ``whole`` ones are judged by their parts only.
        self.nested, self.whole = nested, whole
        self.named = bool(names)
        self.hash = hashlib.blake2b(f"{tag} {names}".encode("utf-8", "surrogatepass"), digest_size=8)
        #: The number of blocks before it, and its blocks and subtrees that lie in no article yet.
        self.first = first
        self.free: list[dict] = []


def _tag_ends(page: str) -> tuple[list[int], list[int]]:
    """Places of ``>`` and quotes, and for each where a tag ends that is open there, or -1.

    Found from the last to the first, so that many tags that never end take no longer than one.
    """
    places = [m.start() for m in re.finditer("[>\"']", page)]
    ends = [-1] * (len(places) + 1)
    later: dict[str, int] = {}
    for i in range(len(places) - 1, -1, -1):
        sign = page[places[i]]
        if sign == ">":
            ends[i] = places[i] + 1
        else:
            ends[i] = ends[later[sign] + 1] if sign in later else -1
            later[sign] = i
    return places, ends


def _tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Tags and comments: start, end, ``/`` of a closing tag, lower-case name, attributes.
    A position sent back is where the next one is looked for. A tag that never ends is text."""
    known: tuple[list[int], list[int]] | None = None
    at = page.find("<")
    while at >= 0:
        after = at + 1
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            after = len(page) if end < 0 else end + 3
            after = (yield at, after, "", "", "") or after
        elif name := _NAME.match(page, at):
            if known is None:
                rest = _REST.match(page, name.end())
                end = rest.end() if rest else -1
                if not rest:
                    known = _tag_ends(page)
            else:
                end = known[1][bisect_left(known[0], name.end())]
            if end >= 0:
                after = (yield at, end, name[1], name[2].lower(), page[name.end():end - 1]) or end
        at = page.find("<", after)


def page_blocks(page: str) -> tuple[list[dict], list[dict]]:
    """The text blocks of a page in their order, and its element subtrees.

    A block has its ``text``; a subtree its hash and the blocks ``first`` to ``last`` (excluded). Both have
    ``within``, the hash of the article or main part around them; without one, of the page.
    """
    blocks: list[dict] = []
    subtrees: list[dict] = []
    stack = [_Element("", False, False, "", 0)]
    opened: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        top = stack[-1]
        if block and not top.dropped:
            blocks.append({"text": block.encode("utf-8", "replace").decode(), "within": 0})
            top.free.append(blocks[-1])
            top.hash.update(block.encode("utf-8", "surrogatepass"))

    def close() -> None:
        flush()
        done = stack.pop()
        opened[done.tag] -= 1
        digest = done.hash.digest()
        own = int.from_bytes(digest, "little", signed=True)
        # A single paragraph of an article is prose, however many articles quote it.
        prose = done.main and len(blocks) - done.first == 1 and not done.named
        top = stack[-1]
        if done.whole:
            for part in done.free:
                part["within"] = own
        elif done.free:
            if not prose:
                subtrees.append({"subtree": own, "first": done.first, "last": len(blocks), "within": 0})
                done.free.append(subtrees[-1])
            # The longer list takes in the shorter, which keeps deep pages fast.
            small, large = sorted((top.free, done.free), key=len)
            large += small
            top.free = large
        top.hash.update(digest)

    at = 0
    tags = _tags(page)
    found = next(tags, None)
    while found:
        start, end, closing, tag, attributes = found
        text.append(page[at:start])
        at = end
        if tag in ("", "!", "?", "doctype"):
            pass
        elif tag in INLINE:
            if tag == "br" and not closing:
                text.append(" ")
        elif closing:
            if opened[tag] > 0:
                while stack[-1].tag != tag:
                    close()
                close()
            else:
                flush()
        else:
            flush()
            if tag in _RAW:
                at = _RAW[tag].search(page, at).end()
            elif tag not in VOID:
                if stack[-1].tag == "p" or stack[-1].tag in ENDS.get(tag, ()):
                    close()
                names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes))
                top = stack[-1]
                dropped = top.dropped or tag in DROPPED or (tag == "header" and not top.main) or (
                    tag not in ("html", "body", "main") and _marks_other_part(names))
                main = tag in ("article", "main") or "main" in names.lower().split()
                # An article inside another, such as a teaser, is a part of that one.
                stack.append(_Element(tag, dropped, top.main or main, names, len(blocks), top.nested or tag == "article", main and not top.nested))
                opened[tag] += 1
        try:
            found = tags.send(at)
        except StopIteration:
            break
    text.append(page[at:])
    while len(stack) > 1:
        close()
    flush()
    own = int.from_bytes(stack[0].hash.digest(), "little", signed=True)
    for part in stack[0].free:
        part["within"] = own
    return blocks, subtrees


def main_text(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    White space in a block becomes one space, character references are decoded, and blocks
    are joined by line breaks. A subtree is template if it occurs on ``least_pages`` different pages
    of a host, or in as many different articles, however many pages the host has. Inside an article, a single
    paragraph without a class or id is prose and always stays. A null or empty page has an empty text. Pages
    without a URL count as one host.
    """
    ship_package(pages.sparkSession)
    block = pa.list_(pa.struct([("text", pa.string()), ("within", pa.int64())]))
    subtree = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("within", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [page_blocks(p or "") for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([b for b, _ in parts], block), pa.array([s for _, s in parts], subtree)],
                ["page_id", "url", "blocks", "subtrees"])

    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    read_pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        read, f"page_id {kind}, url string, blocks array<struct<text:string,within:long>>, "
              "subtrees array<struct<subtree:long,first:int,last:int,within:long>>")
    found = materialize(read_pages.withColumn("host", host).withColumn("row", F.monotonically_increasing_id()))
    seen = found.select("row", "host", F.explode("subtrees").alias("s")).select("row", "host", "s.*")
    places = seen.select("host", "within", "subtree").distinct()
    repeated = places.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages).select("host", "subtree")
    template = seen.join(broadcast_if_small(materialize(repeated)), ["host", "subtree"]).groupBy("row").agg(
        F.collect_set(F.struct("first", "last", "within")).alias("template"))
    own = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b, i: ~F.exists(
        "template", lambda t: (t["first"] <= i) & (i < t["last"]) & (t["within"] == b["within"]))))
    return found.join(broadcast_if_small(materialize(template)), "row", "left").select(
        "page_id", "url", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text"))
