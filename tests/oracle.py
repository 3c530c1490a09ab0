"""Helpers to compare a job's rows with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb

from filefeed.plans import (bundles, content, folders, landing_reports, ledger, notices,
                            outbound, remote, transfer)
from filefeed.streaming import jobs as streams
from filefeed.streaming import landing_poll

MODULES = [bundles, content, folders, landing_reports, ledger, notices, outbound, remote,
           transfer, streams, landing_poll]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df, cols):
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def multiset(rows):
    return sorted(rows, key=repr)
