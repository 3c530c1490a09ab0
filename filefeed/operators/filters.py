"""File filters: size and age bounds, hidden names, name and directory patterns."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.operators.listing import full_match


def filter_files(df: DataFrame, as_of: datetime, min_size: int = 0, max_size: int | None = None,
                 min_age: timedelta = timedelta(0), max_age: timedelta | None = None,
                 file_pattern: str = r"[^.].*", path_pattern: str | None = None) -> DataFrame:
    """Keep files within inclusive size and age bounds whose name fully matches
    ``file_pattern`` and whose relative directory (no trailing ``/``) fully matches
    ``path_pattern``. Files at the root always pass the path test; files inside hidden
    directories are still considered. Size and time bounds reach the Parquet scan
    as pushed filters.
    """
    now = F.lit(as_of).cast("timestamp")
    cond = (F.col("size") >= min_size) & full_match("filename", file_pattern)
    if max_size is not None:
        cond = cond & (F.col("size") <= max_size)
    # age = as_of - modified_at within [min_age, max_age]
    cond = cond & (F.col("modified_at") <= F.lit(as_of - min_age).cast("timestamp"))
    if max_age is not None:
        cond = cond & (F.col("modified_at") >= F.lit(as_of - max_age).cast("timestamp"))
    cond = cond & (F.col("modified_at") <= now)
    if path_pattern is not None:
        rel = F.regexp_replace(F.col("path"), "/$", "")
        cond = cond & ((F.col("path") == "/") | full_match(rel, path_pattern))
    return df.where(cond)
