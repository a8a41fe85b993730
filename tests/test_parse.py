"""Whole-line parsing of access-log lines."""

import pytest
from pyspark.sql import functions as F

from accesslens.operators import parse as P
from brute_force import parse_line

# A hand-written log; line 9 is empty. Values are invented for the test.
LOG = [
    '{"device":"d1","deviceType":"phone","os":"Android","event":"startup","net":"WiFi",'
    '"channel":"store","uid":"u1","nu":1,"nu2":0,"ip":"10.0.0.1","time":1704067200000,"version":"V1"}',
    '{"os":"Android","event":"startup","uid":"u1","nu":1,"ip":"10.0.0.1","version":"V1"}',
    '{"os":"iOS","event":"startup","uid":"u2","nu":0,"ip":"10.1.0.1","version":"V2","province":"Stale"}',
    '{"os":"iOS","event":"startup","uid":"u3","ip":"10.2.0.1","version":"V2","province":"Logged"}',
    '{"event":"startup","uid":"u4","nu":"1","ip":"10.3.0.1","version":"V1","province":"Logged"}',
    '{"os":"iOS","event":"browse","uid":"u2","nu":0,"version":"V2",'
    '"product":{"category":"book","name":"atlas"},"extra":1}',
    '{"os":"iOS","event":"Startup","uid":"u5","nu":1,"version":"V2"}',
    '{"os":"iOS","event":"startup","nu":1',
    '',
    '{}',
    '{"os":"iOS","event":"startup","nu":"x","version":"V2"}',
    '{"os":"iOS","event":"startup","nu":1,"version":"V2","product":5}',
]

# Edge lines and their expected status; made up for the test, including
# deliberately broken JSON.
EDGES = {
    '  {"nu":1}\t': "ok",
    "null": "blank",
    " \t ": "blank",
    '{"nu":1} x': "bad",
    '{"nu":1} {}': "bad",
    '{"nu":1}}': "bad",
    '{"a":{"b":[1,{"c":2}]}}': "ok",
    '{"a":{"b":[1,{"c":2}]}} ]': "bad",
    '{"s":"}{][", "nu":2}': "ok",
    '{"nu":3000000000}': "bad",
    '{"nu":"3000000000"}': "bad",
    '{"nu":"+7"}': "ok",
    '{"nu":" 7"}': "bad",
    '{"nu":""}': "ok",
    '{"nu":1.0}': "bad",
    '{"nu":true}': "bad",
    '{"nu":null,"time":null}': "ok",
    '{"time":9223372036854775807}': "ok",
    '{"time":9223372036854775808}': "bad",
    '{"time":"t1790"}': "bad",
    '{"os":5}': "bad",
    '{"os":null}': "ok",
    '{"NU":"x"}': "ok",
    '{"product":{}}': "ok",
    '{"product":{"name":1}}': "bad",
    '{"product":[]}': "bad",
    '[1,2,3]': "bad",
    '"text"': "bad",
    'GET /healthz 200': "bad",
    '{"a":1,}': "bad",
    '{"v":"\\u4e2d"}': "ok",
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i + 1, v) for i, v in enumerate(LOG)]
    lines = spark.createDataFrame(rows, "line_no long, value string")
    return {r["line_no"]: r for r in P.parse_access(lines).collect()}


def test_statuses(parsed):
    status = {n: r["status"] for n, r in parsed.items()}
    assert [n for n, s in status.items() if s == "ok"] == [1, 2, 3, 4, 5, 6, 7, 10]
    assert [n for n, s in status.items() if s == "bad"] == [8, 11, 12]
    assert status[9] == "blank"


def test_defaults_and_types(parsed):
    assert parsed[4]["nu"] == 0 and parsed[5]["nu"] == 1
    assert parsed[5]["os"] is None
    assert parsed[10]["nu"] == 0 and parsed[10]["time"] == 0 and parsed[10]["version"] is None
    assert parsed[6]["product_category"] == "book" and parsed[6]["product_name"] == "atlas"
    assert parsed[8]["os"] is None


@pytest.mark.parametrize("text,status", sorted(EDGES.items()))
def test_edge_lines(spark, text, status):
    df = spark.createDataFrame([(text,)], "value string")
    row = P.parse_access(df).collect()[0]
    assert row["status"] == status
    assert parse_line(text)[0] == status


# Made up for the test: plainly written events, and some that only look so.
PLAIN = ['{"os":"iOS","event":"startup","nu":1,"time":999999999999999999}', '{"os": "", "nu2": 0}',
         '{"product":{"category":"book","name":"atlas"},"os":"a","os":"b"}', '{"nu":7,"version":"V1"}']
NOT_PLAIN = ['{"os":"a\\tb"}', '{"nu":07}', '{"nu":2147483648}', '{"os":"a",}', '{"os":"a"} x', '{"nu":"1"}', '{"os":null}',
             '{"product":{"name":"a","name":"b"}}', '{"os":"a"}\n', '{"os":"' + "x" * 10_000 + '"}']


def test_plain_events_are_read_like_any_other(spark):
    lines = spark.createDataFrame([(i, text) for i, text in enumerate(PLAIN + NOT_PLAIN)], "line_no long, value string")
    assert [r[0] for r in lines.orderBy("line_no").select(lines["value"].rlike(P.PLAIN_EVENT)).collect()] == (
        [True] * len(PLAIN) + [False] * len(NOT_PLAIN))
    # An unknown key changes no field, but the line is no longer a plain one.
    other = lines.withColumn("value", F.regexp_replace("value", r"^\{", '{"extra":[],'))
    plain, general = (sorted(P.parse_access(x, with_product_flag=True).collect(), key=lambda r: r["line_no"]) for x in (lines, other))
    assert plain == general


def test_matches_brute_force_on_sample(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/app_log_lines.parquet")
    got = P.parse_access(lines, keep=("value",)).collect()
    for r in got:
        status, fields = parse_line(r["value"])
        assert r["status"] == status, r["value"]
        if status == "ok":
            assert all(r[k] == v for k, v in fields.items()), r["value"]


def test_startup_filter_is_exact(parsed, spark):
    rows = [(v,) for v in LOG]
    lines = spark.createDataFrame(rows, "value string")
    names = [r["event"] for r in P.startup_events(lines, keep=()).collect()]
    assert names == ["startup"] * 5


def test_event_date_is_utc(spark):
    df = spark.createDataFrame([(0,), (1790814082211,), (-1,)], "time long")
    got = [str(r[0]) for r in df.select(P.event_date(df["time"])).collect()]
    assert got == ["1970-01-01", "2026-10-01", "1969-12-31"]
