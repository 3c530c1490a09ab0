"""DataFrame-level enrichers over the ``files`` table, for use with ``DataFrame.transform``.

Each adds columns computed natively from the file's name and metadata and passes
every other column through.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.functions.codecs import plan_decompress
from filefeed.functions.destinations import target_dir
from filefeed.functions.messages import local_time_guess
from filefeed.functions.permissions import permission_mode, symbolic_permissions


def with_name_time(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Adds ``time`` (text by stamp length) and ``name_ts`` (UTC instant)."""
    return df.withColumn("time", N.name_time_text("filename")).withColumn("name_ts", N.name_ts("filename", lenient))


def with_name_fields(df: DataFrame) -> DataFrame:
    """Adds ``station``, ``obs_time`` and ``name_ok`` from fixed token positions."""
    out = df.withColumn("station", N.station("filename")).withColumn("obs_time", N.obs_time_text("filename"))
    return out.withColumn("name_ok", (F.col("station") != "") & (F.col("obs_time") != ""))


def with_correction(df: DataFrame) -> DataFrame:
    """Adds ``type_tag`` (``0`` for corrections) and ``bbb`` (the correction code)."""
    return df.withColumn("type_tag", N.type_tag("filename")).withColumn("bbb", N.correction_code("filename"))


def with_local_time(df: DataFrame, as_of: datetime, threshold_hours: int = 6, offset_hours: int = 8) -> DataFrame:
    """Adds ``local_ts``: the name time shifted when it lags ``as_of`` beyond the threshold."""
    return df.withColumn("local_ts", local_time_guess(N.name_ts("filename"), as_of, threshold_hours, offset_hours))


def with_permissions(df: DataFrame, column: str = "permissions") -> DataFrame:
    """Adds ``symbolic`` and ``mode`` for a permission column in either form."""
    return df.withColumn("symbolic", symbolic_permissions(column)).withColumn("mode", permission_mode(column))


def with_destination(df: DataFrame, template: str | None = None, dot_rename: bool = True,
                     temp_name: str | None = None, home: str | None = None) -> DataFrame:
    """Adds ``dir``, ``final_path`` and ``temp_path`` from a ``${name}`` template (a literal,
    or the ``target_dir`` column when ``template`` is None). A relative result resolves
    against ``home`` (a remote login directory) when given."""
    tpl = F.lit(template) if template is not None else F.col("target_dir")
    d = target_dir(tpl)
    if home is not None:
        d = F.when(d.startswith("/"), d).otherwise(target_dir(F.concat(F.lit(home.rstrip("/") + "/"), d)))
    out = df.withColumn("dir", d).withColumn("final_path", F.concat("dir", "filename"))
    tmp = (F.concat("dir", F.lit(temp_name)) if temp_name else
           F.concat("dir", F.lit("."), "filename") if dot_rename else F.col("final_path"))
    return out.withColumn("temp_path", tmp)


def resolve_codec(df: DataFrame, rename: bool = True) -> DataFrame:
    """Adds ``codec``, ``route``, ``new_filename`` and ``new_mime_type`` for decompression."""
    p = plan_decompress(rename=rename)
    for name, col in p.items():
        df = df.withColumn(name, col)
    return df
