"""Bounded samples of labelled rows, which the classifiers of this package are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``; null for a null key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(divisor))


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a rerun takes the same ones. Only the label
    counts reach the driver. Rows without a label or key are left out.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < shares[F.col(label)])


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """``rows`` with ``label`` from the table ``labels``, for a sample as above.

    The sample is drawn from the labels alone; its size is bounded by ``per_label``, so it is
    sent to the rows. Of several labels for a key, the largest counts.
    """
    own = labels.groupBy(key).agg(F.max(label).alias(label))
    return rows.join(F.broadcast(labelled_sample(own, label, key, per_label)), key)
