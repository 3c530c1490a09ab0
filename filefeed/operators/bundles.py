"""Choosing files for hourly zip bundles and naming their entries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filefeed.operators.dedupe import current_per_path

BUNDLE_STAMP = "yyyyMMddHHmmss"


def hour_start(as_of: datetime) -> datetime:
    return as_of.replace(minute=0, second=0, microsecond=0)


def slot_stamp(as_of: datetime) -> str:
    """``yyyyMMddHHmmss`` of the hour before the one holding ``as_of``."""
    return (hour_start(as_of) - timedelta(hours=1)).strftime("%Y%m%d%H%M%S")


def bundle_candidates(landed: DataFrame) -> DataFrame:
    """Each path's current version, hidden (dot) names excluded."""
    return current_per_path(landed).where(~F.col("filename").startswith("."))


def select_cutoff(candidates: DataFrame, as_of: datetime) -> DataFrame:
    """Every candidate modified before the current hour joins the previous hour's bundle;
    there is no lower bound, so stragglers are swept up."""
    cut = F.lit(hour_start(as_of)).cast("timestamp")
    return (candidates.where(F.col("modified_at") < cut)
            .withColumn("bundle", F.lit(slot_stamp(as_of) + ".zip")))


def first_14_digits(filename: str = "filename") -> Column:
    return F.regexp_extract(F.col(filename), "[0-9]{14}", 0)


def select_slot(candidates: DataFrame, as_of: datetime) -> DataFrame:
    """Candidates whose first 14 consecutive digits equal the previous hour's slot."""
    s = slot_stamp(as_of)
    return candidates.where(first_14_digits() == s).withColumn("bundle", F.lit(s + ".zip"))


def hourly_backfill(candidates: DataFrame) -> DataFrame:
    """Every candidate into its feed's bundle for the hour of its modify time."""
    return candidates.withColumn(
        "bundle", F.concat(F.date_format(F.date_trunc("hour", "modified_at"), BUNDLE_STAMP), F.lit(".zip")))


def with_entry_names(members: DataFrame, group: tuple[str, ...] = ("feed", "bundle"),
                     keep_dirs: bool = False) -> DataFrame:
    """Entry name inside the zip: the file name, or ``path + filename`` where the name
    occurs more than once in the bundle. ``keep_dirs`` always keeps the relative path."""
    if keep_dirs:
        rel = F.when(F.col("path") == "/", F.col("filename")).otherwise(F.concat("path", "filename"))
        return members.withColumn("entry", rel)
    # Name counts combine map-side, so a bundle holding most files is not one task.
    counts = members.groupBy(*group, "filename").agg(F.count("*").alias("_same_name"))
    named = members.join(counts, [*group, "filename"])
    entry = F.when(F.col("_same_name") > 1, F.concat("path", "filename")).otherwise(F.col("filename"))
    return named.withColumn("entry", entry).drop("_same_name")


def bundle_summary(members: DataFrame, group: tuple[str, ...] = ("feed", "bundle")) -> DataFrame:
    """Members, bytes and sorted entry names per bundle."""
    return members.groupBy(*group).agg(F.count("*").alias("members"), F.sum("size").alias("bytes"),
                                       F.array_sort(F.collect_list("entry")).alias("entries"))
