"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a dimension only below this many rows; above it the join shuffles.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Used for configuration tables (one row per feed). The count is a cheap scan and
    guards against a dimension that has grown; a larger one joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def together_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` in one partition when a count proves it has at most ``max_rows`` rows.

    For tables that are grouped by one key after another: in one partition this needs no shuffle.
    Spark plans the rest of a query anew after each shuffle, which for few rows costs the driver
    more time and memory than the work itself. A larger table stays dealt as it is.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return df.coalesce(1)
    return df
