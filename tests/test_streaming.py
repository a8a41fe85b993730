"""Feed and log streams: per-batch emits, final totals, restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from collections import Counter

from pyspark.sql import types as T

from accesslens.schema import LOG_LINE_SCHEMA
from accesslens.sinks import sqlite_store as L
from accesslens.sources.text import stream_lines
from accesslens.streaming import feed as SF
from accesslens.streaming import log as SL
from accesslens.streaming.sinks import (
    epoch_table_writer, latest_totals, read_epoch_table, upsert_writer,
)

COUNTS = T.StructType([T.StructField("province", T.StringType()),
                       T.StructField("nu", T.IntegerType()),
                       T.StructField("counts", T.LongType())])


def _feed(folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(batches, start=start):
        path = os.path.join(folder, f"batch-{i:04d}.txt")
        with open(path, "w") as f:
            f.write("".join(line + "\n" for line in lines))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_keyed_and_running_counts_over_two_batches(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up feed lines, one deliberately bad
    _feed(f"{work}/in", [["a,1", "a,1", "b,0", "bad"], ["a,1"]])
    SF.start_keyed_count(stream_lines(spark, f"{work}/in", max_files_per_trigger=1),
                         f"{work}/ck1", epoch_table_writer(f"{work}/changes")).awaitTermination()
    changes = read_epoch_table(spark, f"{work}/changes", COUNTS)
    per_epoch = sorted((r["epoch"], r["province"], r["nu"], r["counts"])
                       for r in changes.collect())
    assert per_epoch == [(0, "a", 1, 2), (0, "b", 0, 1), (1, "a", 1, 3)]
    final = sorted(tuple(r) for r in latest_totals(changes, ["province", "nu"]).collect())
    assert final == [("a", 1, 3), ("b", 0, 1)]
    SF.start_running_totals(stream_lines(spark, f"{work}/in", max_files_per_trigger=1),
                            f"{work}/ck2", f"{work}/run").awaitTermination()
    run = Counter(tuple(r) for r in spark.read.schema(SF.RUNNING_SCHEMA)
                  .parquet(f"{work}/run").collect())
    assert run == Counter([("a", 1, 1), ("a", 1, 2), ("b", 0, 1), ("a", 1, 3)])


def test_restart_resumes_and_replay_leaves_table_unchanged(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = L.local_store_path(work, "t.sqlite")
    L.create_counts_table(store, "t")
    sink = upsert_writer(L.SqliteConnect(store), "t", ["province", "nu"], ["counts"])
    _feed(f"{work}/in", [["a,1", "a,1", "b,0"]])
    SF.start_keyed_count(stream_lines(spark, f"{work}/in", max_files_per_trigger=1),
                         f"{work}/ck", sink).awaitTermination()
    assert sorted(tuple(r) for r in L.read_counts_table(spark, store, "t").collect()) == [
        ("a", 1, 2), ("b", 0, 1)]
    _feed(f"{work}/in", [["a,1"]], start=1)
    SF.start_keyed_count(stream_lines(spark, f"{work}/in", max_files_per_trigger=1),
                         f"{work}/ck", sink).awaitTermination()
    batch = spark.createDataFrame([("a", 1, 3)], "province string, nu int, counts long")
    sink(batch, 1)
    assert sorted(tuple(r) for r in L.read_counts_table(spark, store, "t").collect()) == [
        ("a", 1, 3), ("b", 0, 1)]


def test_ingest_drops_redelivered_lines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up log lines, one deliberately broken
    rows = [("f1", 1, "2026-10-01 00:00:00", '{"nu":1}'),
            ("f1", 2, "2026-10-01 00:00:00", "not json"),
            ("f1", 3, "2026-10-01 00:00:00", ""),
            ("f1", 1, "2026-10-01 00:00:00", '{"nu":1}')]
    schema = "file_name string, line_no long, arrived_at string, value string"
    df = spark.createDataFrame(rows, schema).selectExpr(
        "file_name", "line_no", "cast(arrived_at as timestamp) arrived_at", "value")
    df.coalesce(1).write.parquet(f"{work}/in/a")
    # the same line delivered again in a later file
    df.limit(1).coalesce(1).write.parquet(f"{work}/in/b")
    folder = f"{work}/flat"
    os.makedirs(folder)
    for i, sub in enumerate(["a", "b"]):
        for name in sorted(os.listdir(f"{work}/in/{sub}")):
            if name.startswith("part-"):
                dst = f"{folder}/{i}-{name}"
                os.rename(f"{work}/in/{sub}/{name}", dst)
                os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    SL.start_ingest(SL.stream_log_files(spark, folder, max_files_per_trigger=1),
                    f"{work}/ck", f"{work}/lines").awaitTermination()
    events = SL.ingested_events(spark, f"{work}/lines").collect()
    assert [(r["file_name"], r["line_no"], r["nu"]) for r in events] == [("f1", 1, 1)]
    bad = SL.ingest_quarantine(spark, f"{work}/lines").collect()
    assert [(r["line_no"], r["value"]) for r in bad] == [(2, "not json")]


def test_ingest_keeps_old_lines_and_drops_late_copies(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/lines"
    write = SL.ingest_writer(path)

    def batch(*rows):
        # made-up log lines
        return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at string, value string").withColumn(
            "arrived_at", F.to_timestamp("arrived_at"))

    new = ("new", 1, "2026-10-09 00:00:00", '{"nu":1}')
    old = ("old", 1, "2026-10-01 00:00:00", '{"nu":2}')
    bad = ("old", 2, "2026-10-01 00:00:00", "not json")
    write(batch(new), 0)
    write(batch(old, bad), 1)
    write(batch(new, bad), 2)
    write(batch(old, bad), 1)
    assert sorted(r["file_name"] for r in SL.ingested_events(spark, path).collect()) == ["new", "old"]
    assert SL.ingest_quarantine(spark, path).count() == 1
    undated = ("undated", 1, None, '{"nu":3}')
    write(batch(undated, new), 3)
    write(batch(undated), 4)
    assert sorted(r["file_name"] for r in SL.ingested_events(spark, path).collect()) == ["new", "old", "undated"]


def test_live_province_job_fails_on_a_bad_line_by_default(spark):
    from accesslens.streaming import jobs as SJ
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(f"{work}/in", [["a,1", "a,x"]])
    store = f"{work}/t.sqlite"
    L.load_counts_table(spark.createDataFrame([], "province string, nu int, counts long"), store, "t")
    lines = stream_lines(spark, f"{work}/in")
    with pytest.raises(Exception, match="bad feed line: 'a,x'"):
        SJ.live_province_report_stream(lines, L.SqliteConnect(store), "t", f"{work}/fail")
    SJ.live_province_report_stream(lines, L.SqliteConnect(store), "t", f"{work}/drop", on_error="drop")
    assert [tuple(r) for r in L.read_counts_table(spark, store, "t").collect()] == [("a", 1, 1)]


def test_province_stream_and_enriched_feed_see_new_replies(spark):
    from accesslens.streaming import jobs as SJ
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "ip string, request_id long, status int, body string, fetched_at timestamp"
    recorded = []

    def replies():
        return spark.createDataFrame(recorded, schema)

    # made-up log lines and replies
    line = '{"event":"startup","ip":"1.1.1.1","nu":1,"province":"logged"}'
    store = f"{work}/t.sqlite"
    L.load_counts_table(spark.createDataFrame([], "province string, nu int, counts long"), store, "t")
    for step in range(2):
        _feed(f"{work}/in", [[line]], start=step)
        SJ.province_report_stream(spark, f"{work}/in", replies, L.SqliteConnect(store), "t", f"{work}/a")
        queries = SJ.enriched_feed_stream(spark, f"{work}/in", replies, f"{work}/out", f"{work}/b")
        assert not any(query.isActive for query in queries)
        recorded.append(("1.1.1.1", 1, 200, '{"province":"P","city":"C"}', None))
    assert sorted(tuple(r) for r in L.read_counts_table(spark, store, "t").collect()) == [("P", 1, 1), ("logged", 1, 1)]
    texts = sorted(r["value"] for r in spark.read.text(f"{work}/out").collect())
    assert len(texts) == 2 and all(text.startswith("Access{") for text in texts)


def test_events_are_located_by_what_was_known_when_they_arrived(spark):
    from accesslens.operators import geo as G
    # made-up events and replies
    events = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 9), (None, 9), ("a", None)], "ip string, at int").select(
        "ip", F.timestamp_seconds("at").alias("arrived_at"), F.lit("logged").alias("province"))
    replies = spark.createDataFrame(
        [("a", 1, 200, '{"province":"P1"}', 5), ("a", 2, 200, '{"province":"P2"}', 5), ("a", 3, 500, "", 7),
         ("a", 4, 200, '{"province":"late"}', 10), ("a", 5, 200, '{"province":"never"}', None)],
        "ip string, request_id long, status int, body string, at int").withColumn("fetched_at", F.timestamp_seconds("at"))
    located = G.enrich_from_replies(events, G.reply_lookup_at_arrival(events, replies), ("ip", "arrived_at"))
    assert Counter(r["province"] for r in located.collect()) == Counter(logged=5, P2=2)


def test_console_reports_print_every_total_once(spark):
    from accesslens.streaming import jobs as SJ
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up log lines, one deliberately broken
    first = ['{"event":"startup","nu":1,"version":"v"}', '{"event":"startup","nu":1}', "not json"]
    for step, lines in enumerate([first, ['{"event":"startup","nu":1}', '{"event":"browse"}']]):
        _feed(f"{work}/in", [lines], start=step)
        SJ.console_reports_stream(spark, f"{work}/in", f"{work}/out", f"{work}/state")
    printed = sorted((r["report"], r["value"]) for r in spark.read.text(f"{work}/out").collect())
    assert printed == [("nu", "(1,1)"), ("nu", "(1,2)"), ("nu", "(1,3)"), ("version", "(null,0,1)"),
                       ("version", "(null,1,1)"), ("version", "(null,1,2)"), ("version", "(v,1,1)")]
    again = spark.createDataFrame([(1,)], "nu int")
    write = SJ.running_lines_writer(f"{work}/again", f"{work}/totals", ["nu"])
    for epoch in (0, 1, 1):
        write(again, epoch)
    assert sorted(r["value"] for r in spark.read.text(f"{work}/again").collect()) == ["(1,1)", "(1,2)"]


def test_log_report_stream_resumes_and_matches_batch(spark):
    from accesslens.streaming import jobs as SJ
    from accesslens.plans import jobs as J
    from accesslens.sinks.text import read_lines_back

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up log lines, some deliberately broken
    first = ['{"event":"startup","nu":1}', '{"event":"startup","nu":0}', "not json", "",
             '{"event":"browse","nu":1}']
    second = ['{"event":"startup","nu":1}', '{"event":"startup","nu":"1"}', '{"nu":"x"}']
    _feed(f"{work}/in", [first])
    SJ.new_user_report_stream(spark, f"{work}/in", f"{work}/out", f"{work}/state")
    _feed(f"{work}/in", [second], start=1)
    SJ.new_user_report_stream(spark, f"{work}/in", f"{work}/out", f"{work}/state")
    lines = {r["line"] for r in read_lines_back(spark, f"{work}/out").collect()}
    assert {"(1,1)", "(0,1)", "(1,3)"} <= lines
    bad = sorted(r["value"] for r in SJ.quarantined(spark, f"{work}/state/parsed").collect())
    assert bad == sorted(['{"nu":"x"}', "not json"])
    batch = J.new_user_report(spark, J.LogInput(f"{work}/in", "text"), f"{work}/batch_out")
    assert sorted(tuple(r) for r in batch.collect()) == [(0, 1), (1, 3)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_located_stream_does_not_broadcast_its_lookup(spark):
    # One made-up event and reply: small, as Spark may also take a large lookup to be.
    lines = spark.createDataFrame([("f", 1, None, '{"event":"startup","ip":"10.0.0.1"}')], LOG_LINE_SCHEMA)
    lookup = spark.createDataFrame([("10.0.0.1", True, "P", "C")], "ip string, ok boolean, province string, city string")
    located = SL.geo_enriched_stream(lines, lookup)
    assert "Broadcast" not in _plan(located)
    assert [tuple(r) for r in located.collect()] == [("f", 1, "10.0.0.1", 0, "P", "C")]


def test_ingest_does_not_broadcast_stored_lines(spark):
    lines = spark.createDataFrame([("f", 1), ("f", 2)], "file_name string, line_no long")
    new = SL.not_stored(lines, lines.where("line_no = 1"))
    assert "Broadcast" not in _plan(new)
    assert [tuple(r) for r in new.collect()] == [("f", 2)]
