"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), where ``root`` is the smallest
    node it reaches.

    Each step replaces links by links to the smallest known neighbour and is written as a
    table, so plans stay short and a lost executor rereads instead of recomputing. The steps
    end once a full turn changes nothing; their number grows with the logarithm of the
    longest chain. No step gathers a node's neighbours in one row.
    """
    links = materialize(links.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = large.filter(F.col("a") != F.col("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        links = materialize(small.filter(F.col("a") != F.col("b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 31))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
