"""Picking one row per key.

The feed tables are at-least-once: a file seen by two polls appears twice under one
``file_id``, and a path re-sent later appears under a new id. These helpers pick one
row per key with ``row_number`` over a window; Spark plans the ``rn = 1`` filter as a
group limit that also runs before the shuffle, so repeated rows are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filefeed.functions.names import full_path


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def one_per_file(df: DataFrame) -> DataFrame:
    """One row per ``file_id``: the one seen first (earliest ``landed_at``)."""
    return first_per_key(df, ["file_id"], [F.col("landed_at").asc()])


def current_per_path(df: DataFrame) -> DataFrame:
    """One row per full path: the latest landed version (ties: larger ``file_id``),
    with a ``full_path`` column added."""
    with_path = df.withColumn("full_path", full_path())
    return first_per_key(with_path, ["full_path"],
                         [F.col("landed_at").desc(), F.col("file_id").desc()])


def current_remote(df: DataFrame) -> DataFrame:
    """Current state of a remote listing: per (host, dir, name) the latest poll row
    (ties: larger ``entry_id``)."""
    return first_per_key(df, ["host", "dir", "name"],
                         [F.col("listed_at").desc(), F.col("entry_id").desc()])
