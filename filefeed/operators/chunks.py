"""Chunked transfer: cut files into pieces and rebuild them from pieces.

All native: pieces come from ``sequence`` + ``explode`` + binary ``substring``, and
reassembly is ``listagg(bytes) WITHIN GROUP (ORDER BY offset)`` per transfer, after
exact repeats are removed. Coverage is checked with a running maximum of
piece ends in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_chunks(df: DataFrame, chunk_size: int | None = None, parts: int = 10) -> DataFrame:
    """One row per piece: ``offset``, ``length``, ``total_size``, ``bytes``.

    The piece size is ``max(1, size div parts)`` (or a fixed ``chunk_size``); the last
    piece is shorter; an empty file gives one empty piece at offset 0.
    """
    size = F.octet_length("content").cast("long")
    c = F.lit(chunk_size).cast("long") if chunk_size else F.greatest(F.lit(1).cast("long"), F.floor(size / parts))
    offsets = F.when(size == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), size - 1, c))
    exploded = df.withColumn("total_size", size).withColumn("_c", c).withColumn("offset", F.explode(offsets))
    length = F.least(F.col("_c"), F.col("total_size") - F.col("offset"))
    return (exploded.withColumn("length", length)
            .withColumn("bytes", F.expr("substring(content, offset + 1, least(_c, total_size - offset))"))
            .drop("_c", "content"))


def integrity(chunks: DataFrame, key: str = "transfer_id") -> DataFrame:
    """Per transfer: pieces, exact repeats, conflicting offsets, size, missing bytes, completeness."""
    digest = chunks.withColumn("_d", F.sha2("bytes", 256))
    per_piece = digest.groupBy(key, "offset", "_d").agg(F.count("*").alias("_n"),
                                                         F.max("length").alias("length"),
                                                         F.max("total_size").alias("_ts"))
    conflicts = (per_piece.groupBy(key, "offset").agg(F.countDistinct("_d").alias("_v"))
                 .groupBy(key).agg(F.count(F.when(F.col("_v") >= 2, 1)).alias("conflicts")))
    spans = per_piece.select(key, "offset", (F.col("offset") + F.col("length")).alias("_end"))
    w = Window.partitionBy(key).orderBy("offset", "_end").rowsBetween(Window.unboundedPreceding, -1)
    sizes = per_piece.groupBy(key).agg(F.sum("_n").alias("pieces"), F.sum(F.col("_n") - 1).alias("repeats"),
                                       F.max("_ts").alias("total_size"))
    cover = (spans.join(sizes.select(key, "total_size"), key)
             .withColumn("_prev", F.greatest(F.coalesce(F.max("_end").over(w), F.lit(0)), F.lit(0)))
             .withColumn("_gain", F.greatest(F.lit(0), F.least("_end", "total_size") - F.greatest("offset", "_prev")))
             .groupBy(key).agg(F.sum("_gain").alias("_covered"),
                               F.max(F.col("_end") > F.col("total_size")).alias("_overrun")))
    out = sizes.join(conflicts, key).join(cover, key)
    missing = (F.col("total_size") - F.col("_covered")).cast("long")
    return out.select(key, F.col("pieces").cast("long"), F.col("repeats").cast("long"),
                      F.col("conflicts").cast("long"), "total_size", missing.alias("missing_bytes"),
                      ((F.col("conflicts") == 0) & (missing == 0) & ~F.col("_overrun")).alias("complete"))


def reassemble(chunks: DataFrame, key: str = "transfer_id") -> DataFrame:
    """Rebuild each transfer's bytes, or route it to ``failure``.

    Pieces equal in offset and bytes count once. A transfer fails when an offset carries
    different bytes, a piece's length disagrees with its bytes, or the pieces do not
    tile ``[0, total_size)`` exactly (no gap, no overlap). Output: ``key, filename,
    route, content`` (content null on failure).
    """
    # Dealt out by transfer once; all steps below keep that partitioning, so bytes move once.
    chunks = chunks.repartition(key)
    # One row per (offset, bytes); a length that disagrees with the bytes on any copy is kept as a flag.
    uniq = (chunks.withColumn("_d", F.sha2("bytes", 256))
            .withColumn("_bad_len", (F.octet_length("bytes") != F.col("length")).cast("int"))
            .groupBy(key, "offset", "_d")
            .agg(F.min("filename").alias("filename"), F.max("total_size").alias("total_size"),
                 F.max("length").alias("length"), F.max("_bad_len").alias("_bad_len"),
                 F.first("bytes").alias("bytes")))
    w = Window.partitionBy(key).orderBy("offset")
    ordered = (uniq.withColumn("_prev_end", F.lag(F.col("offset") + F.col("length")).over(w))
               .withColumn("_gap", F.coalesce(F.col("_prev_end"), F.lit(0)) != F.col("offset")))
    g = ordered.groupBy(key).agg(
        F.min("filename").alias("filename"),
        F.max("total_size").alias("total_size"),
        F.max(F.col("offset") + F.col("length")).alias("_end"),
        F.max("_bad_len").alias("_bad_len"),
        F.max(F.col("_gap").cast("int")).alias("_gap"),
        F.count("*").alias("_n"), F.countDistinct("offset").alias("_offsets"),
        F.expr("listagg(bytes, X'') WITHIN GROUP (ORDER BY offset)").alias("_content"))
    ok = ((F.col("_n") == F.col("_offsets")) & (F.col("_bad_len") == 0) & (F.col("_gap") == 0)
          & (F.col("_end") == F.col("total_size")))
    return g.select(key, "filename", F.when(ok, "success").otherwise("failure").alias("route"),
                    F.when(ok, F.col("_content")).alias("content"))
