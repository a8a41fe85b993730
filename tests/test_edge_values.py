"""Values that the sample tables lack: odd times, line ends, driver habits."""

import sqlite3
import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.operators import anomalies, counts, feed, parse
from accesslens.plans import jobs
from accesslens.sinks import sql_table

HOUR = 3_600_000
NOON = 1_790_000_000_000 // (24 * HOUR) * 24 * HOUR + 12 * HOUR
ODD_TIMES = [1000, NOON * 1000, NOON * 1_000_000, 2 ** 63 - 1, -2 ** 63]


def test_any_time_survives_the_dated_table(spark):
    # made-up log lines
    lines = spark.createDataFrame(
        [("f", i, f'{{"event":"startup","time":{time}}}') for i, time in enumerate([NOON, *ODD_TIMES])],
        "file_name string, line_no long, value string")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = jobs.log_to_table(spark, lines, f"{work}/log")
    got = {r["time"]: r["event_date"] and str(r["event_date"]) for r in table.collect()}
    assert got == {NOON: "2026-09-21", 1000: "1970-01-01", **dict.fromkeys(ODD_TIMES[1:])}


def test_the_typed_log_is_written_once(spark, tmp_path):
    # made-up log lines, one deliberately broken
    values = ['{"event":"startup","time":5}', "not json", " ", '{"nu":1}', '{"nu":1}']
    lines = spark.createDataFrame([("f", i, value) for i, value in enumerate(values)], "file_name string, line_no long, value string")
    for _ in range(2):
        assert jobs.log_to_table(spark, lines, f"{tmp_path}/log").count() == 3
    assert [tuple(row) for row in jobs.log_quarantine(spark, f"{tmp_path}/log").collect()] == [("f", 1, "not json")]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 4
    assert [path.name for path in tmp_path.iterdir()] == ["log"]


def test_odd_times_leave_the_anomaly_report_unchanged(spark):
    steady = [("A", 1, NOON + hour * HOUR) for hour in range(24 * 10) for _ in range(20)]
    outage = [row for row in steady if row[2] != NOON + 100 * HOUR]

    def flagged(rows):
        events = spark.createDataFrame(rows, "os string, nu int, time long").withColumn(
            "arrived_at", F.timestamp_millis(F.lit(NOON + 240 * HOUR)))
        return [r["hour_start"] for r in anomalies.startup_volume_anomalies(events).collect()]

    assert flagged(steady + [("A", 1, time) for time in ODD_TIMES]) == []
    assert len(flagged(outage)) == 1
    assert flagged(outage + [("A", 1, time) for time in ODD_TIMES]) == flagged(outage)


def test_anomalies_of_a_long_log_are_all_reported(spark):
    # made-up startups over 200 days, at a higher level from day 100 on, with an early and a late outage
    hours = [hour for hour in range(24 * 200) if hour not in (24 * 20 + 5, 24 * 190 + 5)]
    rows = [("A", 1, NOON + hour * HOUR) for hour in hours for _ in range(20 if hour < 2400 else 26)]
    events = spark.createDataFrame(rows, "os string, nu int, time long").withColumn("arrived_at", F.timestamp_millis("time"))
    found = anomalies.startup_volume_anomalies(events).select(F.unix_millis("hour_start")).collect()
    days = {(row[0] - NOON) // (24 * HOUR) for row in found if (row[0] - NOON) // HOUR % 24 == 5}
    assert {20, 190} <= days


def test_line_ends_and_padded_null_are_bad(spark):
    texts = ['{"nu":"1"}', '{"nu":"1\\n"}', "null", " null ", "", "  "]
    lines = spark.createDataFrame([(text,) for text in texts], "value string")
    got = [r["status"] for r in parse.parse_access(lines, keep=("value",)).collect()]
    assert got == ["ok", "bad", "blank", "bad", "blank", "blank"]
    feed_lines = spark.createDataFrame([("a,1",), ("a,1\r",), ("a,1\n",)], "value string")
    assert feed.parse_delimited(feed_lines, on_error="drop").count() == 1


def test_fail_mode_fails_whatever_is_read(spark):
    lines = spark.createDataFrame([("a,1",), ("a,x",)], "value string")
    with pytest.raises(Exception, match="bad feed line: 'a,x'"):
        feed.parse_delimited(lines).count()
    with pytest.raises(Exception, match="bad feed line: 'a,x'"):
        feed.parse_delimited(lines).groupBy("province").count().collect()


def test_running_totals_come_from_many_tasks(spark):
    totals = spark.createDataFrame([("a", 30_000)], "k string, counts long")
    rows = counts.expand_running_totals(totals, ["k"], chunk=1000)
    tasks = rows.groupBy(F.spark_partition_id()).count().count()
    assert rows.count() == 30_000 and tasks > 3


def connect_factory(path):
    """Connections that take ``%s`` placeholders and, like some drivers, count
    rows that an update changes: none when the values stay the same."""
    def connect():
        import sqlite3

        class Cursor(sqlite3.Cursor):
            rowcount = 0

            def execute(self, statement, values=()):
                return super().execute(statement.replace("%s", "?"), values)

            def executemany(self, statement, rows):
                return super().executemany(statement.replace("%s", "?"), rows)

        class Connection(sqlite3.Connection):
            def cursor(self):
                return super().cursor(Cursor)

        return sqlite3.connect(path, timeout=60, factory=Connection)
    return connect


def test_upsert_again_adds_nothing_with_any_driver(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t.sqlite"
    with sqlite3.connect(path) as connection:
        connection.execute("CREATE TABLE t (province TEXT, nu INT, counts INT)")
    totals = spark.createDataFrame([("a", 1, 5), (None, 0, 2)], "province string, nu int, counts long")
    connect = connect_factory(path)
    for _ in range(2):
        sql_table.upsert(totals, connect, "t", ["province", "nu"], ["counts"], param="%s")
    with sqlite3.connect(path) as connection:
        assert sorted(connection.execute("SELECT * FROM t"), key=str) == [("a", 1, 5), (None, 0, 2)]
