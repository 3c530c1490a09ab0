"""Delivery planning against a plain sequential loop over the same rules."""

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st

from filefeed.operators.planning import CONFLICT_ACTIONS, plan_deliveries


def sequential(rows, existing):
    out, admitted = {}, {}
    for row in sorted(rows, key=lambda x: x["file_id"]):
        d, name = row["dir"], row["filename"]
        have = existing.get(d)
        new = admitted.setdefault(d, set())
        if have is None and not row["create_dirs"]:
            out[row["file_id"]] = "failure"
            continue
        have = have or set()
        quota = row["quota"]
        if quota is not None and len(have) + len(new) >= quota:
            out[row["file_id"]] = "failure"
        elif name in have or name in new:
            out[row["file_id"]] = CONFLICT_ACTIONS.get(row["conflict"], "failure")
        else:
            new.add(name)
            out[row["file_id"]] = "write"
    return out


def run(spark, rows, existing):
    ex_rows = [(d, n) for d, names in existing.items() for n in names]
    rdf = spark.createDataFrame(rows, "file_id long, dir string, filename string, quota int, "
                                      "create_dirs boolean, conflict string")
    edf = spark.createDataFrame(ex_rows, "dir string, filename string")
    levels = sorted({r["quota"] for r in rows if r["quota"] is not None})
    got = plan_deliveries(rdf, edf, levels).select("file_id", "action").collect()
    return {r.file_id: r.action for r in got}


def test_documented_example(spark):
    # Directory holds a, quota 2, replace: rows a, b, c, a -> replace, write, failure, failure.
    rows = [dict(file_id=i, dir="/d/", filename=n, quota=2, create_dirs=False, conflict="replace")
            for i, n in enumerate("abca", 1)]
    assert run(spark, rows, {"/d/": {"a"}}) == {1: "replace", 2: "write", 3: "failure", 4: "failure"}


def test_existing_entries_alone_reach_a_quota(spark):
    row = dict(file_id=1, dir="/d/", filename="a", quota=1, create_dirs=False, conflict="replace")
    assert run(spark, [row], {"/d/": {"a"}}) == {1: "failure"}


row_st = st.fixed_dictionaries({
    "dir": st.sampled_from(["/a/", "/b/", "/c/"]),
    "filename": st.sampled_from(["x", "y", "z", "w", "v", "X"]),
    "quota": st.sampled_from([None, 0, 1, 2, 3, 5]),
    "create_dirs": st.booleans(),
    "conflict": st.sampled_from(["replace", "ignore", "fail"]),
})


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(row_st, min_size=1, max_size=14),
       existing=st.dictionaries(st.sampled_from(["/a/", "/b/"]),
                                st.sets(st.sampled_from(["x", "y", "q"]), min_size=1), max_size=2))
def test_matches_sequential_loop(spark, rows, existing):
    rows = [dict(r, file_id=i) for i, r in enumerate(rows, 1)]
    assert run(spark, rows, existing) == sequential(rows, existing)


def _existing(t):
    ex = {}
    for r in t.target_listing.collect():
        d = r.dir if r.dir.endswith("/") else r.dir + "/"
        ex.setdefault(d, set()).add(r.filename)
    return ex
