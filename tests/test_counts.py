"""Keyed counts, running totals and rankings against brute force."""

import random
from collections import Counter, defaultdict

from accesslens.operators import counts as C


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds most rows; NULL is a key of its own.
        os_ = "Android" if rnd.random() < 0.6 else rnd.choice(["iOS", None, "android", "iOS "])
        rows.append((f"f{rnd.randrange(5)}", i, rnd.randrange(50), os_, rnd.choice([0, 1, 2])))
    # exact copies of a few rows
    rows += rows[:20]
    return rows


def test_running_count_numbers_each_group_1_to_n(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "file_name string, line_no long, arrived long, os string, nu int")
    got = C.running_count(df, ["os", "nu"], ["arrived", "file_name", "line_no"], num_ranges=5)
    out = got.collect()
    assert len(out) == len(rows)
    expect = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        expect[(r[3], r[4])].append((r[0], r[1]))
    by_key = defaultdict(list)
    for r in out:
        by_key[(r["os"], r["nu"])].append((r["counts"], r["file_name"], r["line_no"]))
    for key, seq in expect.items():
        numbered = sorted(by_key[key])
        assert [c for c, _, _ in numbered] == list(range(1, len(seq) + 1))
        assert Counter((f, n) for _, f, n in numbered) == Counter(seq)
        # the order is respected up to exact copies
        assert [(f, n) for _, f, n in numbered] == seq


def test_expand_running_totals_chunks(spark):
    totals = spark.createDataFrame([("a", 1, 7), (None, 0, 1), ("b", 2, 0)],
                                   "k string, nu int, counts long")
    got = C.expand_running_totals(totals, ["k", "nu"], out_col="i", chunk=3).collect()
    assert Counter((r["k"], r["i"]) for r in got) == Counter(
        [("a", i) for i in range(1, 8)] + [(None, 1)])


def test_count_by_and_top_k(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,), ("z",), ("y",)], "v string")
    counts = {r["v"]: r["counts"] for r in C.count_by(df, "v").collect()}
    assert counts == {"x": 2, "y": 2, None: 1, "z": 1}
    top = C.top_k(C.count_by(df.where("v is not null"), "v"), 2, by="counts", tie_break="v")
    assert [(r["rank"], r["v"]) for r in top.collect()] == [(1, "x"), (2, "y")]
