"""Text, hash and SQL sinks: contents after writing and after a replay."""

import os
import tempfile

from accesslens.sinks import kv_hash as H
from accesslens.sinks import sql_table as Q
from accesslens.sinks import sqlite_store as L
from accesslens.sinks.text import read_lines_back, tuple_lines, write_lines


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_sql_upsert_matches_nulls_and_is_replay_safe(spark):
    store = L.local_store_path(_folder(), "t.sqlite")
    start = spark.createDataFrame(
        [(None, 1, 5), (None, 1, 6), ("a", 1, 1), ("A", 1, 9), ("b", 0, 3)],
        "province string, nu int, counts long")
    L.load_counts_table(start, store, "t")
    totals = spark.createDataFrame([(None, 1, 10), ("a", 1, 2), ("c", 2, 4)],
                                   "province string, nu int, counts long")
    for _ in range(2):
        Q.upsert(totals, L.SqliteConnect(store), "t", ["province", "nu"], ["counts"])
        got = sorted(L.read_counts_table(spark, store, "t").collect(), key=str)
        expect = sorted(Q.upserted(start, totals, ["province", "nu"], ["counts"]).collect(),
                        key=str)
        assert [tuple(r) for r in got] == [tuple(r) for r in expect]
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 1, 10), (None, 1, 10), ("a", 1, 2), ("A", 1, 9), ("b", 0, 3), ("c", 2, 4)],
        key=str)


def test_hash_write_replaces_fields_and_keeps_others(spark):
    store = L.local_store_path(_folder(), "h.sqlite")
    snapshot = spark.createDataFrame(
        [("HASH_NAME", "Android_1", "7"), ("HASH_NAME", "legacy", "x"),
         ("HASH_NAME", "Android_1 ", "3"), ("OTHER", "iOS_0", "1")],
        "hash_name string, field string, value string")
    L.load_hash(snapshot, store)
    totals = spark.createDataFrame([("Android", 1, 2), (None, 0, 4), ("iOS", 0, 5)],
                                   "os string, nu int, counts long")
    entries = H.kv_entries(totals, "os")
    for _ in range(2):
        H.write_hash(entries, L.SqliteHashFactory(store))
    got = sorted(tuple(r) for r in L.read_hash(spark, store).collect())
    assert got == sorted([("HASH_NAME", "Android_1", "2"), ("HASH_NAME", "legacy", "x"),
                          ("HASH_NAME", "Android_1 ", "3"), ("OTHER", "iOS_0", "1"),
                          ("HASH_NAME", "null_0", "4"), ("HASH_NAME", "iOS_0", "5")])
    assert got == sorted(tuple(r) for r in H.hash_after_write(snapshot, entries).collect())


def test_text_sink_replaces_folder(spark):
    out = os.path.join(_folder(), "out")
    df = spark.createDataFrame([("V1", 1, 3), (None, 0, 1), ("a,b", 2, 2), ("x\ny\r\\n\\", 1, 1)],
                               "version string, nu int, counts long")
    for _ in range(2):
        write_lines(tuple_lines(df, ["version", "nu", "counts"]), out)
    got = sorted(r["line"] for r in read_lines_back(spark, out).collect())
    assert got == ["(V1,1,3)", "(a,b,2,2)", "(null,0,1)", "(x\ny\r\\n\\,1,1)"]


def test_reconcile_lists_differences(spark):
    table = spark.createDataFrame([(None, 1, 5), (None, 1, 6), ("a", 1, 1), ("b", 0, 3)],
                                  "province string, nu int, counts long")
    fresh = spark.createDataFrame([(None, 1, 6), ("a", 1, 1), ("c", 0, 2)],
                                  "province string, nu int, counts long")
    got = sorted((tuple(r) for r in Q.reconcile(table, fresh, ["province", "nu"]).collect()),
                 key=str)
    assert got == sorted([(None, 1, 6, 2, 6), ("b", 0, 3, 1, None), ("c", 0, None, 0, 2)],
                         key=str)


def test_merge_statements_for_other_dialects():
    update, insert = Q.merge_statements("t", "new", ["province", "nu"], ["counts"], null_safe_eq="<=>")
    match = "t.province <=> s.province AND t.nu <=> s.nu"
    assert update == (f"UPDATE t SET counts = (SELECT MAX(s.counts) FROM new s WHERE {match})"
                      f" WHERE EXISTS (SELECT 1 FROM new s WHERE {match})")
    assert insert == ("INSERT INTO t (province, nu, counts) SELECT DISTINCT province, nu, counts FROM new s"
                      f" WHERE NOT EXISTS (SELECT 1 FROM t WHERE {match})")


def test_enriched_feed_text_matches_records(spark):
    from accesslens.plans import jobs as J
    work = _folder()
    os.makedirs(f"{work}/in")
    # made-up log lines, one deliberately broken
    with open(f"{work}/in/a.log", "w") as f:
        f.write('{"event":"startup","ip":"10.0.0.1","nu":1,"product":{}}\n'
                '{"event":"startup","os":"iOS"}\nnot json\n{"event":"browse"}\n')
    replies = spark.createDataFrame(
        [(1, "10.0.0.1", 200, '{"province":"P","city":"C"}')],
        "request_id long, ip string, status int, body string").selectExpr(
        "*", "current_timestamp() AS fetched_at")
    records = J.geo_enriched_feed(spark, J.LogInput(f"{work}/in", "text"), replies,
                                  f"{work}/out", f"{work}/bad")
    texts = sorted(r["text"] for r in records.collect())
    written = sorted(r["line"] for r in read_lines_back(spark, f"{work}/out").collect())
    assert texts == written and len(texts) == 2
    assert any("province='P', city='C', product=Product{category='null', name='null'}" in t
               for t in texts)
    assert any("os='iOS'" in t and "product=null}" in t for t in texts)
    bad = [r["value"] for r in spark.read.parquet(f"{work}/bad").collect()]
    assert bad == ["not json"]
