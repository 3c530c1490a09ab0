"""Approximate reports against exact values computed by brute force."""

import math

import pytest

from pyspark.sql import functions as F

from filefeed.functions import names as N
from filefeed.plans.landing_reports import arrival_latency_quantiles, distinct_stations_approx
from filefeed.sources.tables import Tables


def exact_rank(values, q):
    """The element at rank ceil(q * n) (1-based) of the sorted values."""
    v = sorted(values)
    return v[max(1, math.ceil(q * len(v))) - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_latency_quantiles_within_tolerance(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r.feed: r for r in arrival_latency_quantiles(spark, tables).collect()}
    lf = Tables(spark, tables).landed_files
    files = (lf.groupBy("file_id", "feed", "filename").agg(F.min("landed_at").alias("landed"))
             .withColumn("ts", N.name_ts("filename")).where(F.col("ts").isNotNull())
             .select("feed", ((F.unix_micros("landed") - F.unix_micros("ts")) / 1e6).alias("d")).collect())
    by_feed = {}
    for r in files:
        by_feed.setdefault(r.feed, []).append(r.d)
    assert set(got) == set(by_feed)
    for feed, values in by_feed.items():
        row = got[feed]
        assert row.n == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = exact_rank(values, max(q - 0.01, 0)), exact_rank(values, min(q + 0.01, 1))
            assert lo - 1e-6 <= est <= hi + 1e-6, (feed, q, est, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_stations_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {(r.feed, r.obs_day): r.stations_est for r in distinct_stations_approx(spark, tables).collect()}
    lf = Tables(spark, tables).landed_files
    exact = (lf.select("feed", N.station("filename").alias("s"), F.to_date(N.name_ts("filename")).alias("d"))
             .where((F.col("s") != "") & F.col("d").isNotNull())
             .groupBy("feed", "d").agg(F.countDistinct("s").alias("n")).collect())
    assert set(got) == {(r.feed, r.d) for r in exact}
    for r in exact:
        assert abs(got[(r.feed, r.d)] - r.n) <= 0.05 * r.n
