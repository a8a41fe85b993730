"""Geolocation from replies and from IP ranges, against brute force."""

import random

from accesslens.functions.ipv4 import ipv4_to_bigint
from accesslens.operators import geo as G
from brute_force import ipv4_number


def test_reply_outcomes_and_enrichment(spark):
    # Recorded replies invented for the test: success, failure, object
    # without the keys, unknown address, and a newer failed retry.
    replies = spark.createDataFrame([
        (1, "10.0.0.1", 200, '{"province":"P1","city":"C1"}', "2026-10-01 00:00:00"),
        (2, "10.1.0.1", 200, ' {"province":"P2","city":"C2"} ', "2026-10-01 00:00:00"),
        (3, "10.2.0.1", 500, "error", "2026-10-01 00:00:00"),
        (4, "10.3.0.1", 200, '{"status":"0"}', "2026-10-01 00:00:00"),
        (5, "10.4.0.1", 200, '{"province":[],"city":[]}', "2026-10-01 00:00:00"),
        (6, "10.5.0.1", 200, '{"province":"old","city":"old"}', "2026-10-01 00:00:00"),
        (7, "10.5.0.1", 429, "", "2026-10-02 00:00:00"),
        (8, "10.6.0.1", 200, "<html>", "2026-10-01 00:00:00"),
        (9, "10.7.0.1", 200, '{"province":"x"} y', "2026-10-01 00:00:00"),
    ], "request_id long, ip string, status int, body string, fetched_at string").selectExpr(
        "request_id", "ip", "status", "body", "cast(fetched_at as timestamp) fetched_at")
    fields = {r["request_id"]: (r["ok"], r["province"], r["city"])
              for r in G.reply_fields(replies).collect()}
    assert fields[1] == (True, "P1", "C1") and fields[2] == (True, "P2", "C2")
    assert fields[3] == (False, None, None) and fields[4] == (True, None, None)
    assert fields[5] == (True, "[]", "[]") and fields[8] == (False, None, None)
    assert fields[9] == (False, None, None)
    events = spark.createDataFrame(
        [(i, ip, "L", "LC") for i, ip in enumerate(
            ["10.0.0.1", "10.2.0.1", "10.3.0.1", "10.5.0.1", "10.9.9.9", None, "10.0.0.1"])],
        "n int, ip string, province string, city string")
    got = {r["n"]: (r["province"], r["city"]) for r in
           G.enrich_from_replies(events, G.reply_lookup(replies)).collect()}
    assert got == {0: ("P1", "C1"), 1: ("L", "LC"), 2: (None, None), 3: ("L", "LC"),
                   4: ("L", "LC"), 5: ("L", "LC"), 6: ("P1", "C1")}


def _ranges(seed=3, n=60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lo = rnd.randrange(167772160, 167772160 + 400000)
        width = rnd.choice([0, 10, 255, 70000, 140000])
        hi = lo + width if rnd.random() > 0.05 else lo - 5   # a few inverted rows
        rows.append((i + 1, lo, hi, f"P{rnd.randrange(4)}", rnd.choice(["C", None])))
    return rows


def test_range_winner_matches_brute_force(spark):
    ranges = _ranges()
    rnd = random.Random(11)
    ips = [f"10.{rnd.randrange(7)}.{rnd.randrange(256)}.{rnd.randrange(256)}" for _ in range(400)]
    ips += ["", "unknown", "::1", "10.1.300.4", " 10.0.0.1", "10.0.0", None]
    events = spark.createDataFrame([(i, ip, "L", "LC") for i, ip in enumerate(ips)],
                                   "n int, ip string, province string, city string")
    rdf = spark.createDataFrame(ranges, "range_id long, ip_lo long, ip_hi long, "
                                        "province string, city string")
    got = {r["n"]: (r["range_id"], r["province"], r["city"])
           for r in G.enrich_from_ranges(events, rdf).collect()}
    assert len(got) == len(ips)
    for i, ip in enumerate(ips):
        num = ipv4_number(ip)
        cands = [r for r in ranges if num is not None and r[1] <= num <= r[2]]
        if cands:
            best = min(cands, key=lambda r: (r[2] - r[1], r[0]))
            assert got[i] == (best[0], best[3], best[4]), ip
        else:
            assert got[i] == (None, "L", "LC"), ip


def test_overlaps_and_coalesce_match_brute_force(spark):
    ranges = _ranges(5, 40)
    rdf = spark.createDataFrame(ranges, "range_id long, ip_lo long, ip_hi long, "
                                        "province string, city string")
    got = sorted(tuple(r) for r in G.range_overlaps(rdf).collect()
                 if r["problem"] == "overlap")
    valid = [r for r in ranges if r[1] <= r[2]]
    expect = sorted((a[0], b[0], max(a[1], b[1]), min(a[2], b[2]), "overlap")
                    for a in valid for b in valid
                    if a[0] < b[0] and max(a[1], b[1]) <= min(a[2], b[2]))
    assert got == expect
    inverted = sorted(r["range_id_a"] for r in G.range_overlaps(rdf).collect()
                      if r["problem"] == "inverted")
    assert inverted == sorted(r[0] for r in ranges if r[1] > r[2])
    merged = [tuple(r) for r in G.coalesce_ranges(rdf).select(
        "province", "city", "ip_lo", "ip_hi", "ranges").collect()]
    brute = []
    groups = {}
    for r in valid:
        groups.setdefault((r[3], r[4]), []).append(r)
    for (p, c), rs in groups.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        cur = None
        for r in rs:
            if cur and r[1] <= cur[1] + 1:
                cur = [cur[0], max(cur[1], r[2]), cur[2] + 1]
            else:
                if cur:
                    brute.append((p, c, cur[0], cur[1], cur[2]))
                cur = [r[1], r[2], 1]
        brute.append((p, c, cur[0], cur[1], cur[2]))
    assert sorted(merged, key=str) == sorted(brute, key=str)


def test_ipv4_numbers(spark):
    texts = ["0.0.0.0", "255.255.255.255", "10.1.2.3", "010.1.2.3", "256.1.1.1", "1.2.3",
             "1.2.3.4.5", " 1.2.3.4", "1.2.3.4\n", "a.b.c.d", "1.2.3.٤"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(ipv4_to_bigint(df["ip"])).collect()]
    assert got == [ipv4_number(t) for t in texts]


def test_backlog_lists_busiest_addresses_first(spark):
    events = spark.createDataFrame([("b", 1), ("a", 1), ("c", 5), ("c", 4), ("known", 1)], "ip string, time long")
    replies = spark.createDataFrame([("known",)], "ip string")
    got = [tuple(r) for r in G.addresses_without_reply(events, replies).collect()]
    assert got == [("c", 2, 4), ("a", 1, 1), ("b", 1, 1)]


def test_coalesce_across_many_slices(spark):
    ranges = _ranges(9, 80)
    rdf = spark.createDataFrame(ranges, "range_id long, ip_lo long, ip_hi long, "
                                        "province string, city string")
    few = sorted((tuple(r) for r in G.coalesce_ranges(rdf, num_slices=1).select(
        "province", "city", "ip_lo", "ip_hi", "ranges").collect()), key=str)
    many = sorted((tuple(r) for r in G.coalesce_ranges(rdf, num_slices=13).select(
        "province", "city", "ip_lo", "ip_hi", "ranges").collect()), key=str)
    assert few == many


def test_a_bucket_full_of_single_addresses(spark):
    from accesslens.operators import geo as G
    single = spark.range(1 << 16).selectExpr("id range_id", "id ip_lo", "id ip_hi", "'p' province", "'c' city")
    wide = spark.createDataFrame([(-1, 0, (1 << 17) - 1, "w", "c")], single.schema)
    segments = G.range_segments(single.union(wide))
    assert segments.where("province = 'p' and seg_lo = seg_hi and seg_lo = range_id").count() == 1 << 16
    assert [tuple(r) for r in segments.where("province = 'w'").select("seg_lo", "seg_hi").collect()] == [
        (1 << 16, (1 << 17) - 1)]
