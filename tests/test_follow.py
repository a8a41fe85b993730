"""Growing log files, totals handed from a batch to a stream, replays and failed writes."""

import glob
import os

import pytest

from accesslens.operators.geo import enrich_from_ranges, range_overlaps
from accesslens.sinks import sql_table as Q
from accesslens.sinks import sqlite_store as L
from accesslens.streaming import handover as H
from accesslens.streaming import jobs as SJ


def _append(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as file:
        file.write(data)


def test_stream_goes_on_from_batch_totals(spark, tmp_path):
    schema = "os string, nu int"
    totals = spark.createDataFrame([("a", 1, 5), (None, 0, 7), ("b", 1, 2)], f"{schema}, counts long")
    for rows in ([("a", 1), ("a", 1), ("c", 0)], [(None, 0), ("a", 1)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/events")
        H.start_continued_totals(spark.readStream.schema(schema).parquet(f"{tmp_path}/events"), ["os", "nu"], totals,
                                 f"{tmp_path}/checkpoint", lambda batch, epoch: batch.collect()).awaitTermination()
    now = H.continued_totals(spark, f"{tmp_path}/checkpoint", ["os", "nu"])
    found = {tuple(row) for row in H.handed_over(totals, now, ["os", "nu"]).collect()}
    assert found == {("a", 1, 5, 8), (None, 0, 7, 8), ("b", 1, 2, 2), ("c", 0, 0, 1)}


def test_a_replayed_batch_keeps_where_its_events_were(spark, tmp_path):
    # made-up log line and reply
    _append(f"{tmp_path}/logs/1.log", b'{"event":"startup","ip":"1.1.1.1","nu":1,"province":"A"}\n')
    replies = []
    schema = "ip string, request_id long, status int, body string, fetched_at timestamp"
    L.create_counts_table(f"{tmp_path}/t.sqlite", "t")

    def run():
        SJ.province_report_stream(spark, f"{tmp_path}/logs", lambda: spark.createDataFrame(replies, schema),
                                  L.SqliteConnect(f"{tmp_path}/t.sqlite"), "t", f"{tmp_path}/work")
        return [tuple(row) for row in L.read_counts_table(spark, f"{tmp_path}/t.sqlite", "t").collect()]

    assert run() == [("A", 1, 1)]
    for path in glob.glob(f"{tmp_path}/work/checkpoint_province/commits/*0*") + glob.glob(f"{tmp_path}/work/checkpoint_province/commits/.*crc"):
        os.remove(path)
    replies.append(("1.1.1.1", 1, 200, '{"province":"B"}', None))
    assert run() == [("A", 1, 1)]


class _FailsForB(L.SqliteConnect):
    """Connections that fail when a row of province b is written."""

    def __call__(self):
        conn = super().__call__()
        conn.execute("CREATE TEMP TABLE seen (x)")
        conn.create_function("refuse", 1, lambda x: 1 / 0 if x == "b" else x)
        for name, in conn.execute("SELECT name FROM sqlite_master WHERE name LIKE 't_staged%'").fetchall():
            conn.execute(f"CREATE TEMP TRIGGER no_b BEFORE INSERT ON main.{name} BEGIN SELECT refuse(NEW.province); END")
        return conn


def test_a_failed_writer_leaves_the_table_as_it_was(spark, tmp_path):
    store = f"{tmp_path}/t.sqlite"
    schema = "province string, nu int, counts long"
    L.load_counts_table(spark.createDataFrame([("a", 1, 1), (None, 0, 2), (None, 0, 3)], schema), store, "t")
    new = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), (None, 0, 30), ("A", 1, 40)], schema)
    with pytest.raises(Exception):
        Q.upsert(new, _FailsForB(store), "t", ["province", "nu"], ["counts"])
    read = lambda: sorted(map(tuple, L.read_counts_table(spark, store, "t").collect()), key=str)
    assert read() == sorted([("a", 1, 1), (None, 0, 2), (None, 0, 3)], key=str)
    table = L.read_counts_table(spark, store, "t")
    repaired = H.repair_table(spark, new, table, L.SqliteConnect(store), "t", ["province", "nu"]).collect()
    assert {tuple(row) for row in repaired} == {("a", 1, 1, 1, 10), ("b", 1, 0, None, 20), (None, 0, 2, 3, 30), ("A", 1, 0, None, 40)}
    assert read() == sorted([("a", 1, 10), ("b", 1, 20), (None, 0, 30), (None, 0, 30), ("A", 1, 40)], key=str)
    assert H.repair_table(spark, new, L.read_counts_table(spark, store, "t"), L.SqliteConnect(store), "t", ["province", "nu"]).count() == 0


def test_a_bucket_full_of_single_addresses(spark):
    base = 10 << 24
    ranges = spark.range(1 << 16).selectExpr("id as range_id", f"id + {base} as ip_lo", f"id + {base} as ip_hi",
                                             "cast(id % 7 as string) as province", "cast(null as string) as city")
    wide = spark.createDataFrame([(-1, base - 5, base + 70_000, "wide", None), (-2, base + 9, base + 11, "three", None)], ranges.schema)
    events = spark.range(200_000).selectExpr("id", "concat('10.', id >> 16, '.', (id >> 8) & 255, '.', id & 255) as ip",
                                             "'x' as province", "'y' as city")
    found = enrich_from_ranges(events, ranges.union(wide))
    wrong = found.where("""not (range_id <=> case when id < 65536 then id when id <= 70000 then -1 end) or not (province <=>
                        case when id < 65536 then cast(id % 7 as string) when id <= 70000 then 'wide' else 'x' end)""")
    assert found.count() == 200_000 and wrong.count() == 0
    assert range_overlaps(ranges.union(wide)).count() == (1 << 16) + 3 + 1
