"""Daily totals merged one arrival day at a time."""

import datetime
import tempfile

from pyspark.sql import functions as F

from accesslens.plans import incremental as I


def test_a_day_without_startups_is_applied_and_replaces_its_counts(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = datetime.date(2026, 9, 22)
    # made-up log lines
    lines = spark.createDataFrame([('{"event":"startup","os":"A"}',)], "value string")
    assert I.merge_arrival_day(lines, day, store).count() == 1
    assert I.merge_arrival_day(lines.where("false"), day, store).count() == 0
    assert [tuple(r) for r in I.applied_days(spark, store).collect()] == [(day, 0)]


def test_rerunning_a_day_does_not_double_it(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day_ms = 86_400_000
    t0 = 1_790_000_000_000 // day_ms * day_ms
    # made-up log lines, one deliberately broken
    rows = [("2026-09-22 10:00:00", f'{{"event":"startup","os":"A","time":{t0 + 5}}}'),
            ("2026-09-22 11:00:00", f'{{"event":"startup","os":"A","time":{t0 + 6}}}'),
            # a late line: arrives two days later, counts on its own day
            ("2026-09-24 09:00:00", f'{{"event":"startup","os":"A","time":{t0 + 7}}}'),
            ("2026-09-24 09:00:00", f'{{"event":"startup","time":{t0 + 2 * day_ms}}}'),
            ("2026-09-24 09:00:00", "not json")]
    lines = spark.createDataFrame(rows, "arrived_at string, value string").select(
        F.to_timestamp("arrived_at").alias("arrived_at"), "value")
    days = [datetime.date(2026, 9, 22), datetime.date(2026, 9, 24)]
    for day in days + [days[0]]:
        I.apply_arrival_day(I.day_lines(lines, day), day, store)
    got = [(str(r["event_date"]), r["os"], r["nu"], r["counts"])
           for r in I.daily_totals(spark, store).collect()]
    d0 = str(datetime.datetime.fromtimestamp(t0 / 1000, datetime.timezone.utc).date())
    d2 = str(datetime.datetime.fromtimestamp((t0 + 2 * day_ms) / 1000,
                                             datetime.timezone.utc).date())
    assert sorted(got, key=str) == sorted([(d0, "A", 0, 3), (d2, None, 0, 1)], key=str)
    applied = sorted(str(r["arrival_date"]) for r in I.applied_days(spark, store).collect())
    assert applied == ["2026-09-22", "2026-09-24"]
