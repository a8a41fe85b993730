"""Live lookups through an injected fetcher, and anomaly scoring."""

from pyspark.sql import functions as F

from accesslens.operators import anomalies as A
from accesslens.operators import resolve as R


def _service():
    """A made-up service for the test: fails for one address, answers others.
    Built inside a function so that it is shipped to workers by value."""

    def factory():
        def fetch(url, timeout):
            if "10.0.0.2" in url:
                raise TimeoutError("no answer")
            if "10.0.0.3" in url:
                return 500, "error"
            return 200, '{"province":"P","city":"C"}'
        return fetch

    return factory


def test_live_lookup_one_reply_per_address(spark):
    events = spark.createDataFrame(
        [(i, ip, "L", "LC") for i, ip in enumerate(
            ["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3", None, "10.0.0.1"])],
        "n int, ip string, province string, city string")
    requests = events.where("ip is not null").select("ip").distinct().withColumn(
        "url", F.concat(F.lit("https://geo.example.invalid/ip?ip="), F.col("ip")))
    replies = R.fetch_replies(requests, _service(), tasks=2).collect()
    assert sorted((r["ip"], r["status"]) for r in replies) == [
        ("10.0.0.1", 200), ("10.0.0.2", 0), ("10.0.0.3", 500)]
    got = {r["n"]: (r["province"], r["city"]) for r in R.geo_lookup_live(
        events, "https://geo.example.invalid/ip", _service(), tasks=2).collect()}
    assert got == {0: ("P", "C"), 1: ("P", "C"), 2: ("L", "LC"), 3: ("L", "LC"),
                   4: ("L", "LC"), 5: ("P", "C")}


def test_new_ids_are_unique_and_above_stored(spark):
    rows = spark.createDataFrame([("a", 200, "{}"), ("b", 200, "{}"), ("c", 0, "x")],
                                 "ip string, status int, body string").withColumn(
        "fetched_at", F.current_timestamp()).repartition(3)
    ids = [r["request_id"] for r in R.number_replies(rows, 100).collect()]
    assert len(set(ids)) == 3 and min(ids) > 100


def test_spike_and_outage_hours_are_flagged(spark):
    hour = 3_600_000
    base = 1_790_000_000_000 // hour * hour
    rows = []
    for h in range(24 * 10):
        n = 20 if h != 24 * 5 + 3 else 400          # one spike
        if h == 24 * 7 + 9:
            n = 0                                    # one outage
        rows += [("Android", 0, base + h * hour + 1)] * n
    rows += [("iOS", 1, 0)]                          # no time: not counted
    events = spark.createDataFrame(rows, "os string, nu int, time long").withColumn(
        "arrived_at", F.timestamp_millis(F.lit(base + 240 * hour)))
    flagged = A.startup_volume_anomalies(events, ["os"]).collect()
    hours = sorted(int(r["hour_start"].timestamp() * 1000 - base) // hour for r in flagged)
    assert hours == [24 * 5 + 3, 24 * 7 + 9]


def test_backfill_appends_once_per_missing_address(spark):
    import tempfile
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/replies"
    stored = spark.createDataFrame([(7, "10.0.0.1", 500, "x")],
                                   "request_id long, ip string, status int, body string"
                                   ).withColumn("fetched_at", F.current_timestamp())
    stored.write.parquet(path)
    events = spark.createDataFrame([("10.0.0.1", 1), ("10.0.0.4", 2), ("10.0.0.4", 3),
                                    (None, 4)], "ip string, time long")
    requests = R.backfill_replies(events, spark.read.parquet(path), path,
                                  "https://geo.example.invalid/ip", _service(), tasks=2)
    assert [(r["ip"], r["events"]) for r in requests.collect()] == [("10.0.0.4", 2)]
    rows = sorted((r["request_id"], r["ip"], r["status"]) for r in spark.read.parquet(path).collect())
    assert rows[0] == (7, "10.0.0.1", 500) and rows[1][1:] == ("10.0.0.4", 200)
    assert rows[1][0] > 7 and len(rows) == 2


def test_form_encoding_matches_python(spark):
    from urllib.parse import quote_plus
    from accesslens.operators.geo import form_encode
    texts = ["10.0.0.1", " 10.0.0.1", "fe80::1", "a b*~", "中国", "x&y=z/%"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(form_encode(df["ip"])).collect()]
    assert got == [quote_plus(t) for t in texts]
