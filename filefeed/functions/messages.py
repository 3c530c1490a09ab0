"""File notices and audit records as JSON built with ``to_json(struct(...))``.

Keys are emitted in code-point order; ``to_json`` leaves out null fields, which is
how a correction's notice loses its ``CCX`` key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from filefeed.functions import names as N

# Constant fields every notice carries.
NOTICE_CONSTANTS = {"CCCC": "", "MD5": "", "PQC": "0", "FileType": "O", "DataType": "AWS"}

MAIN_CLUSTER = "main"
CORRECTIONS_CLUSTER = "corrections"
CORRECTIONS_TOPIC = "corrections"
MONITORING_TOPIC = "monitoring"


def _json(fields: dict[str, Column]) -> Column:
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))


def _ts_text(as_of: datetime, pattern: str) -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp"), pattern)


def nas_path(absolute_path: Column | str = "absolute_path") -> Column:
    """The directory without its trailing ``/``."""
    c = F.col(absolute_path) if isinstance(absolute_path, str) else absolute_path
    return F.regexp_replace(c, "/$", "")


def kib_text(size: Column) -> Column:
    """``size div 1024``, a dot, ``size mod 1024``: 1536 -> ``1.512``, 1025 -> ``1.1``."""
    return F.concat(F.floor(size / 1024).cast("long").cast("string"), F.lit("."),
                    F.pmod(size, F.lit(1024)).cast("string"))


def last_extension(filename: Column) -> Column:
    """The last extension with its dot (``.gz`` for ``a.BIN.gz``); ``''`` without a dot."""
    return F.when(F.instr(filename, ".") > 0,
                  F.concat(F.lit("."), F.substring_index(filename, ".", -1))).otherwise(F.lit(""))


def _common(filename: Column, feed: Column, absolute_path: Column) -> dict[str, Column]:
    corr = N.is_correction(filename)
    fields = {k: F.lit(v) for k, v in NOTICE_CONSTANTS.items()}
    fields.update({
        "BBB": N.correction_code(filename),
        "TypeTag": N.type_tag(filename),
        "CCX": F.when(~corr, F.lit("")),
        "TYPE": feed,
        "FileName": filename,
        "NasPath": nas_path(absolute_path),
    })
    return fields


def structured_key(as_of: datetime, filename: str = "filename", feed: str = "feed",
                   absolute_path: str = "absolute_path", size: str | None = "size") -> Column:
    """The 18-field key of a structured notice (17 for corrections). With ``size=None`` it
    lacks the two size fields."""
    fn = F.col(filename)
    fields = _common(fn, F.col(feed), F.col(absolute_path))
    obs = N.obs_time_text(fn)
    fields.update({
        "IIIII": N.station(fn),
        "OTime": obs,
        "InTime": obs,
        "STime": _ts_text(as_of, "yyyy-MM-dd HH:mm:ss"),
        "Format": F.lit("txt"),
    })
    if size is not None:
        fields.update({"FileSize": kib_text(F.col(size)), "Lenth": F.col(size).cast("string")})
    return _json(fields)


def pointer_key(as_of: datetime, filename: str = "filename", feed: str = "feed",
                absolute_path: str = "absolute_path", size: str = "size") -> Column:
    """The 18-field notice of an unstructured file: location, extension and size."""
    fn, sz = F.col(filename), F.col(size)
    fields = _common(fn, F.col(feed), F.col(absolute_path))
    fields.update({
        "IIIII": F.lit(""),
        "OTime": F.lit(""),
        "InTime": F.lit(""),
        "STime": _ts_text(as_of, "yyyy-MM-dd"),
        "Format": last_extension(fn),
        "FileSize": sz.cast("string"),
        "Lenth": sz.cast("string"),
    })
    return _json(fields)


def local_time_guess(ts: Column, as_of: datetime, threshold_hours: int = 6,
                     offset_hours: int = 8) -> Column:
    """Treat a name time lagging ``as_of`` by more than ``threshold_hours`` whole hours
    as UTC and shift it by ``offset_hours``; otherwise keep it. Null stays null."""
    lag_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(ts)
    lag_h = F.floor(lag_us / F.lit(3_600_000_000))
    shifted = ts + F.make_interval(hours=F.lit(offset_hours))
    return F.when(lag_h > threshold_hours, shifted).otherwise(ts)


def local_time_text(filename: Column | str, as_of: datetime, threshold_hours: int = 6,
                    offset_hours: int = 8) -> Column:
    """The guessed local name time as ``yyyy-MM-dd HH:mm:ss.SSS``; ``''`` without a time."""
    t = local_time_guess(N.name_ts(filename), as_of, threshold_hours, offset_hours)
    return F.coalesce(F.date_format(t, "yyyy-MM-dd HH:mm:ss.SSS"), F.lit(""))


def monitoring_value(as_of: datetime, system: str = "OBS.SITE", filename: str = "filename",
                     feed: str = "feed", size: str = "size") -> Column:
    """The audit record of one processed file, as a JSON object."""
    fn = F.col(filename)
    stamp = _ts_text(as_of, "yyyy-MM-dd HH:mm:ss.SSS")
    fields = {
        "DATA_TYPE": F.col(feed),
        "DATA_TIME": local_time_text(fn, as_of),
        "SYSTEM": F.lit(system),
        "PROCESS_START_TIME": stamp,
        "PROCESS_END_TIME": stamp,
        "RECORD_TIME": stamp,
        "FILE_NAME_O": fn,
        "FILE_NAME_N": fn,
        "FILE_SIZE": F.col(size).cast("long"),
        "PROCESS_STATE": F.lit(0),
        "BUSINESS_STATE": F.lit(2),
        "IIiii": F.when(F.instr(fn, "_I_") > 0, F.lit("")),
    }
    return _json(fields)


def route_columns(as_of: datetime, structured: Column, topic: Column,
                  filename: str = "filename", content: str = "content") -> dict[str, Column]:
    """Envelope, cluster, topic and value of a file's notice.

    Structured files send their bytes with the structured key; unstructured files send
    a pointer with a null value, except corrections, which carry their bytes on the
    corrections cluster. Corrections always go to the corrections topic.
    """
    corr = N.is_correction(filename)
    is_struct = F.coalesce(structured, F.lit(False))
    return {
        "cluster": F.when(~is_struct & corr, F.lit(CORRECTIONS_CLUSTER)).otherwise(F.lit(MAIN_CLUSTER)),
        "topic": F.when(corr, F.lit(CORRECTIONS_TOPIC)).otherwise(topic),
        "key": F.when(is_struct, structured_key(as_of)).otherwise(pointer_key(as_of)),
        "value": F.when(is_struct | corr, F.col(content)),
    }
