"""Operators over remote listings (one row per entry seen by a poll)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hidden_entry(name: str = "name", dir_col: str = "dir") -> Column:
    """True when the name or any component of its directory starts with a dot."""
    dotted_dir = F.exists(F.split(F.col(dir_col), "/"), lambda c: c.startswith("."))
    return F.col(name).startswith(".") | dotted_dir


def files_only(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_dir") & ~F.col("is_link"))


def full_match(c: Column | str, pattern: str) -> Column:
    """Whole-string regex match, as a file filter expects (``a`` does not match ``ab``)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"\A(?:" + pattern + r")\z")


def filter_listing(df: DataFrame, file_pattern: str = r"[^.].*", path_pattern: str | None = None,
                   ignore_dotted: bool = True) -> DataFrame:
    """Keep plain files whose name and directory fully match; a dotted name or directory
    hides the entry (and so its whole subtree)."""
    keep = ~F.col("is_dir") & ~F.col("is_link") & full_match("name", file_pattern)
    if ignore_dotted:
        keep = keep & ~hidden_entry()
    if path_pattern is not None:
        keep = keep & full_match("dir", path_pattern)
    return df.where(keep)


# Spark cuts groups before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold) up to this rank.
GROUP_LIMIT = 1000
GROUP_PARTS = 32


def first_per_group(df: DataFrame, keys: list[str], order: str, n: int, rank: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group by ``order``, with their 1-based ``rank``.

    Up to 1000, ``rank <= n`` over ``row_number`` is planned as a group limit that also
    runs before the shuffle. For a larger ``n`` the parts of a group are ranked first, in
    tasks of their own, so at most ``32 * n`` rows of a group meet in one task.
    """
    by_order = F.col(order).asc()
    if n > GROUP_LIMIT:
        part = F.pmod(F.xxhash64(order), F.lit(GROUP_PARTS))
        df = df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys, part).orderBy(by_order))).where(F.col(rank) <= n)
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(by_order))).where(F.col(rank) <= n)


def cap_per_directory(df: DataFrame, n: int, keys: tuple[str, ...] = ("host", "dir"),
                      order: str = "name") -> DataFrame:
    """The ``n`` first entries of each directory by name, with their 1-based ``rank``."""
    if n <= 0:
        return df.withColumn("rank", F.lit(0)).where(F.lit(False))
    return first_per_group(df, list(keys), order, n)


def lookup_case_blind(requests: DataFrame, listing: DataFrame, req_dir: Column,
                      cols: tuple[str, ...] = ("size", "modified_at")) -> DataFrame:
    """Attach to each request the entry of its host and directory whose name equals the
    requested one ignoring case; the smallest matching name wins.

    The listing is reduced to one winner per (host, dir, lower-cased name) before the
    join, so the join is one-to-one and a crowded directory spreads by name.
    """
    winners = (listing.groupBy("host", "dir", F.lower("name").alias("_lname"))
               .agg(F.min(F.struct("name", *cols)).alias("_w")))
    req = requests.withColumn("_dir", req_dir).withColumn("_lname", F.lower("name"))
    j = req.join(winners, (req["host"] == winners["host"]) & (req["_dir"] == winners["dir"])
                 & (req["_lname"] == winners["_lname"]), "left")
    return j.select(req["*"], F.col("_w.name").alias("matched_name"),
                    *[F.col(f"_w.{c}").alias(f"matched_{c}") for c in cols]
                    ).drop("_dir", "_lname")


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Each row joined to the row before it among rows with the same ``keys`` (in
    ``order``), as ``prev_<col>`` columns; first rows of a key are left out.

    A ``lag`` window would put all rows of one key into one task. Instead the rows are
    sorted globally (range partitioning spreads even a single hot key over many
    partitions), numbered consecutively from per-partition counts (one small row per
    partition), and joined to their predecessor on that number, a key that never skews.
    """
    from filefeed.session import materialize
    spark = df.sparkSession
    sorted_rows = (df.select(*keys, *order, *[c for c in cols if c not in keys + order])
                   .orderBy(*keys, *order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    staged = materialize(sorted_rows)
    counts = sorted(tuple(r) for r in staged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    starts = F.broadcast(spark.createDataFrame(offsets, "_pid int, _start long"))
    numbered = staged.join(starts, "_pid").withColumn(
        "_idx", F.col("_start") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    prev = numbered.select((F.col("_idx") + 1).alias("_idx"),
                           *[F.col(c).alias(f"prev_{c}") for c in keys + order + [c for c in cols if c not in keys + order]])
    j = numbered.join(prev, "_idx")
    same = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"prev_{k}"))
        same = cond if same is None else same & cond
    return j.where(same).drop("_pid", "_mid", "_start", "_idx", *[f"prev_{k}" for k in keys])
