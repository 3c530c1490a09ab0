"""Remote-listing operators against brute force, including a key that spans many partitions."""

import random

import pytest

from filefeed.operators.listing import cap_per_directory, consecutive_pairs


def test_consecutive_pairs_with_a_hot_key(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rnd.randrange(50)}"
        rows.append(("h", "/d", key, rnd.randrange(100), i, rnd.randrange(3)))
    df = spark.createDataFrame(rows, "host string, dir string, name string, t long, entry_id long, size long")
    got = sorted((r.name, r.t, r.entry_id, r.prev_t, r.prev_entry_id, r.prev_size, r.size)
                 for r in consecutive_pairs(df.repartition(8), ["host", "dir", "name"], ["t", "entry_id"],
                                            ["size"]).collect())
    expect = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:3], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[3], r[4]))
        for a, b in zip(rs, rs[1:]):
            expect.append((key[2], b[3], b[4], a[3], a[4], a[5], b[5]))
    assert got == sorted(expect)


@pytest.mark.parametrize("cap", [3, 1500])
def test_cap_of_a_crowded_directory(spark, cap):
    names = [("h", "/crowded", f"n{i:05d}") for i in range(6000)] + [("h", f"/d{i % 7}", f"n{i}") for i in range(40)]
    random.Random(3).shuffle(names)
    found = cap_per_directory(spark.createDataFrame(names, "host string, dir string, name string"), cap).collect()
    want = []
    for folder in {n[1] for n in names}:
        want += [("h", folder, name, i + 1) for i, name in enumerate(sorted(n[2] for n in names if n[1] == folder)[:cap])]
    assert sorted(map(tuple, found)) == sorted(want)
