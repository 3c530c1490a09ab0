"""What a file name says: its observation time, station, fields and correction flag.

All are native column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp is the first maximal run of 10 or more ASCII digits.
STAMP_PATTERN = r"[0-9]{10,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_stamp(filename: Column | str) -> Column:
    """The first run of 10+ digits in the name, or null."""
    run = F.regexp_extract(_col(filename), STAMP_PATTERN, 0)
    return F.when(run != "", run)


def _part(stamp: Column, pos: int, length: int) -> Column:
    return F.substring(stamp, pos, length).cast("int")


def stamp_ts(stamp: Column, lenient: bool = False) -> Column:
    """Read a 10, 12, 14 or 17 digit stamp as a UTC instant; other lengths give null.

    Strict by default: impossible fields (month 13, hour 24, 30 February) give null.
    ``lenient=True`` rolls overflowing fields over instead, as a calendar add would.
    """
    n = F.length(stamp)
    year, month, day, hour = (_part(stamp, 1, 4), _part(stamp, 5, 2), _part(stamp, 7, 2),
                              _part(stamp, 9, 2))
    minute = F.when(n >= 12, _part(stamp, 11, 2)).otherwise(F.lit(0))
    second = F.when(n >= 14, _part(stamp, 13, 2)).otherwise(F.lit(0))
    millis = F.when(n == 17, _part(stamp, 15, 3)).otherwise(F.lit(0))
    valid_len = n.isin(10, 12, 14, 17)
    if not lenient:
        secs = (second.cast("decimal(10,3)") + millis.cast("decimal(10,3)") / 1000).cast("decimal(16,6)")
        ts = F.try_make_timestamp(year, month, day, hour, minute, secs, F.lit("UTC"))
        # make_timestamp accepts second 60 (as the next minute); a stamp may not.
        return F.when(valid_len & (second < 60), ts)
    base = F.try_make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    shift = F.make_interval(F.lit(0), month - 1, F.lit(0), day - 1, hour, minute,
                            (second + millis / 1000).cast("decimal(18,6)"))
    return F.when(valid_len, base + shift)


def name_ts(filename: Column | str, lenient: bool = False) -> Column:
    """The observation time in the name as a UTC timestamp (strict by default)."""
    return stamp_ts(name_stamp(filename), lenient)


def name_time_text(filename: Column | str) -> Column:
    """The name time rendered by stamp length: ``yyyy-MM-dd HH``, ``... HH:mm``,
    ``... HH:mm:ss`` or ``... HH:mm:ss:SSS`` (colon before milliseconds); null when invalid."""
    s = name_stamp(filename)
    n = F.length(s)
    date = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    text = F.concat(date, F.lit(" "), F.substring(s, 9, 2))
    text = F.when(n >= 12, F.concat(text, F.lit(":"), F.substring(s, 11, 2))).otherwise(text)
    text = F.when(n >= 14, F.concat(text, F.lit(":"), F.substring(s, 13, 2))).otherwise(text)
    text = F.when(n == 17, F.concat(text, F.lit(":"), F.substring(s, 15, 3))).otherwise(text)
    return F.when(stamp_ts(s).isNotNull(), text)


def name_tokens(filename: Column | str) -> Column:
    """The name split on every ``_`` (trailing empty tokens kept; none of the rules
    below can tell them apart from missing ones)."""
    return F.split(_col(filename), "_", -1)


def station(filename: Column | str) -> Column:
    """Token 3 (zero-based) of the ``_``-split name, or ``''`` when missing."""
    return F.coalesce(F.get(name_tokens(filename), 3), F.lit(""))


def obs_time_text(filename: Column | str) -> Column:
    """First 14 characters of token 4 punctuated as ``cccc-cc-cc cc:cc:cc`` without
    checking they are digits; ``''`` when token 4 is missing or shorter."""
    tok = F.coalesce(F.get(name_tokens(filename), 4), F.lit(""))
    text = F.concat(F.substring(tok, 1, 4), F.lit("-"), F.substring(tok, 5, 2), F.lit("-"),
                    F.substring(tok, 7, 2), F.lit(" "), F.substring(tok, 9, 2), F.lit(":"),
                    F.substring(tok, 11, 2), F.lit(":"), F.substring(tok, 13, 2))
    return F.when(F.length(tok) >= 14, text).otherwise(F.lit(""))


def is_correction(filename: Column | str) -> Column:
    """A name holding ``-CC`` in any case is a correction."""
    return F.instr(F.upper(_col(filename)), "-CC") > 0


def correction_code(filename: Column | str) -> Column:
    """Up to three characters of the upper-cased name after the first ``-CC`` dash;
    ``''`` for non-corrections."""
    upper = F.upper(_col(filename))
    pos = F.instr(upper, "-CC")
    return F.when(pos > 0, upper.substr(pos + 1, F.lit(3))).otherwise(F.lit(""))


def type_tag(filename: Column | str) -> Column:
    """``'0'`` for corrections, ``'1'`` otherwise."""
    return F.when(is_correction(filename), F.lit("0")).otherwise(F.lit("1"))


def full_path(dir_col: Column | str = "absolute_path", name_col: Column | str = "filename") -> Column:
    """Identity of a landed file: its absolute directory followed by its name."""
    return F.concat(_col(dir_col), _col(name_col))
