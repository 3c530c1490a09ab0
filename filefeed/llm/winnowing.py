"""Benchmark passages in documents, found by winnowed fingerprints.

A text's words are hashed, every 5 consecutive words give a gram, and of every 6 consecutive
grams the smallest hash is the fingerprint of the 10 words they span. So any 10 words that a
document shares with a benchmark item have the same fingerprint in both. Documents and items
are joined on fingerprints; each hit is then extended to its whole window, which must occur
in an item, and overlapping windows join up to passages.

Everything runs in DataFrame functions, and texts are not shuffled while the fingerprints
and windows of the benchmark fit a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filefeed.operators.joins import broadcast_if_small
from filefeed.session import materialize

#: ASCII characters that are no digits or lower-case letters part words.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, GRAM = 10, 5


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, A-Z folded; none for a null."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.transform(F.array_remove(F.split(folded, BREAK), ""), lambda w: F.xxhash64(w))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _window(hashes: Column, first: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(hashes, first + i) for i in range(size)])


def _fingerprint(hashes: str, first: str) -> Column:
    """The smallest gram hash of the window that starts at ``first``."""
    at = [F.get(hashes, F.col(first) + i) for i in range(WINDOW)]
    return F.least(*[F.xxhash64(*at[i:i + GRAM]) for i in range(WINDOW - GRAM + 1)])


def find_passages(texts: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Every row of ``texts`` with ``n_words``, ``n_hit`` and ``items``.

    A word is hit inside any occurrence of 10 consecutive words of an item; an item of fewer
    words must occur whole. ``items`` lists the ids, as strings in their order, of items with
    an occurrence. Null and wordless texts have no hits; null and wordless items match
    nothing, nor do items without an id. Repeated rows keep one row each. Other columns pass
    through, but for earlier ones of these names, which are replaced.
    """
    texts = texts.drop("n_words", "n_hit", "items")
    passed = texts.columns
    parts = (items.select(F.col(item).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("h"))
             .filter("item is not null and size(h) > 0"))
    sizes = sorted(r[0] for r in parts.select(F.least(F.size("h"), F.lit(WINDOW))).distinct().collect())
    identity = [F.xxhash64(text).alias("_t1"), F.xxhash64(F.lit(1), F.col(text)).alias("_t2")]
    rows = texts.select(*identity, word_hashes(F.col(text)).alias("h"))
    hits = []
    for size in sizes:
        # Fewer words than a window are compared as a whole; each length among the items is one pass.
        own = parts.filter(F.size("h") == size if size < WINDOW else F.size("h") >= size)
        own, places = (x.select("*", F.posexplode_outer("h").alias("start", "_")).filter(F.col("start") + size <= F.size("h")) for x in (own, rows))
        if size == WINDOW:
            places = places.withColumn("f", _fingerprint("h", "start")).join(
                broadcast_if_small(own.select(_fingerprint("h", "start").alias("f")).distinct()), "f", "left_semi")
        hits.append(places.select("_t1", "_t2", "start", (F.col("start") + size).alias("end"), _window(F.col("h"), F.col("start"), size).alias("w"))
                    .join(broadcast_if_small(own.select("item", _window(F.col("h"), F.col("start"), size).alias("w")).distinct()), "w"))
    if not hits:
        return texts.select(*passed, F.size(word_hashes(F.col(text))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"))
    found = reduce(DataFrame.union, hits).groupBy("_t1", "_t2").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item").alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["at"], s["end"]).alias("at"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["at"], s["start"]))).alias("n")),
        lambda a: a["n"])
    found = materialize(found.select("_t1", "_t2", covered.alias("n_hit"), F.array_sort("items").alias("items")))
    return texts.select(*passed, *identity, F.size(word_hashes(F.col(text))).cast("long").alias("n_words")).join(
        broadcast_if_small(found), ["_t1", "_t2"], "left").select(
        *passed, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
