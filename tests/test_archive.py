"""Rebuilding the archive tree, sending a backlog and polling a landing folder."""

import datetime as dt
import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from filefeed.plans.notices import send_structured_backlog
from filefeed.streaming.landing_poll import poll_landing_folder
from oracle import duck_rows, multiset, spark_rows
from filefeed.plans import sql

LATEST = """SELECT file_id, feed, filename, content, landed_at, permissions, modified_at FROM landed_files
            QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at DESC) = 1"""


def test_backlog_is_sent_once(spark, sf001, scratch):
    sent = {r.file_id: r for r in send_structured_backlog(spark, sf001, out_dir=scratch).collect()}
    _, expect = duck_rows(sf001, f"""SELECT l.file_id, md5(l.content), CASE WHEN contains(upper(l.filename), '-CC')
        THEN 'corrections' ELSE c.topic END FROM ({LATEST}) l JOIN feed_config c USING (feed) WHERE c.structured = '1'
        AND l.file_id NOT IN (SELECT file_id FROM transfer_events WHERE lower(event) = 'send' AND lower(outcome) = 'success'
                              AND file_id IS NOT NULL)""")
    assert {(i, r.md5, r.topic) for i, r in sent.items()} == set(expect)
    for r in sent.values():
        names = json.loads(r.key)
        assert len(names) == (15 if r.topic == "corrections" else 16) and not {"FileSize", "Lenth"} & set(names)
    assert send_structured_backlog(spark, sf001, out_dir=scratch).count() == 0


def test_polls_agree_over_several_batches_and_a_restart(spark, sf001, scratch):
    table = f"{scratch}/tables/landed_files.parquet"
    landed = spark.read.parquet(f"{sf001}/landed_files.parquet").orderBy("landed_at")
    middle = dt.datetime(2026, 3, 8)
    landed.where(F.col("landed_at") < F.lit(middle)).repartitionByRange(3, "landed_at").write.parquet(table)
    out = f"{scratch}/out"
    # A service settles only polls that no late arrival can change.
    poll_landing_folder(spark, f"{scratch}/tables", out, trigger={"availableNow": True})
    landed.where(F.col("landed_at") >= F.lit(middle)).repartitionByRange(2, "landed_at").write.mode("append").parquet(table)
    poll_landing_folder(spark, f"{scratch}/tables", out)
    got = poll_landing_folder(spark, f"{scratch}/tables", out)
    cols, expect = duck_rows(sf001, sql.statement("poll_landing_folder"))
    assert multiset(spark_rows(got, cols)) == multiset(expect)
    saved = spark.read.parquet(f"{out}/taken")
    assert saved.where(F.md5("content") != F.col("md5")).count() == 0
    assert saved.count() == len(expect)
