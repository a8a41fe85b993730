"""User reports against brute force over random and odd rows."""

import datetime
import random

import pytest

from accesslens.operators import geo, users

DAY = 86_400_000
SCHEMA = "file_name string, line_no long, uid string, event string, nu int, version string, time long"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    found = []
    for i in range(600):
        uid = draw.choice(["hot", "hot", "a", "b", "B", None])
        time = draw.choice([0, 2 ** 62]) if i % 50 == 0 else 1_790_000_000_000 + draw.randrange(40 * DAY) // 600_000 * 600_000
        found.append((f"f{i % 3}", i, uid, draw.choice(["startup", "browse", None]), draw.choice([0, 0, 1, 2]),
                      draw.choice(["1", "2", "v2", None]), time))
    return found + found[:40]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def day_of(time):
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=time // DAY)


def starts(rows):
    return {(r[2], day_of(r[6]), r[4] == 1) for r in rows if r[2] and r[3] == "startup" and 0 < r[6] < 2 ** 50}


def test_daily_reports(events, rows):
    startups = events.where("event = 'startup'")
    seen = starts(rows)
    days = {day for _, day, _ in seen}
    expected = {(d, *(len({u for u, day, _ in seen if 0 <= (d - day).days < n}) for n in (1, 7, 30))) for d in days}
    assert {tuple(r) for r in users.active_users(startups).collect()} == expected
    first = {u: min(day for v, day, _ in seen if v == u) for u, _, _ in seen}
    flagged = {(u, day) for u, day, new in seen if new}
    expected = {(d, sum(day == d for _, day in flagged), sum(day == d for day in first.values()),
                 sum(day == d and first[u] == d for u, day in flagged)) for d in days}
    assert {tuple(r) for r in users.new_user_flags(startups).collect()} == expected
    cohort = {u: min(day for v, day in flagged if v == u) for u, _ in flagged}
    pairs = {(cohort[u], (day - cohort[u]).days, u) for u, day, _ in seen if u in cohort and day >= cohort[u]}
    count = {(c, n): sum(p[:2] == (c, n) for p in pairs) for c, n, _ in pairs}
    assert {tuple(r) for r in users.retention(startups).collect()} == {
        (c, n, k, k / count[c, 0]) for (c, n), k in count.items()}


def ordered(rows, keep):
    by_user: dict = {}
    for row in sorted({r for r in rows if r[2] and r[6] and keep(r)}, key=lambda r: (r[6], r[0], r[1])):
        by_user.setdefault(row[2], []).append(row)
    return by_user


def test_version_changes(events, rows):
    moves = [(a[5], b[5], uid) for uid, own in ordered(rows, lambda r: r[5]).items()
             for a, b in zip(own, own[1:], strict=False) if a[5] != b[5]]
    expected = {(a, b, sum(m[:2] == (a, b) for m in moves), len({m for m in moves if m[:2] == (a, b)})) for a, b, _ in moves}
    assert {tuple(r) for r in users.version_changes(events).collect()} == expected


def test_launch_visits(events, rows):
    expected = []
    for own in ordered(rows, lambda r: True).values():
        visit = None
        for row in own:
            if row[3] == "startup":
                visit = [row[0], row[1], row[2], row[4], row[6], row[6], 0]
                expected.append(visit)
            if visit:
                visit[5:] = [row[6], visit[6] + 1]
    assert sorted(tuple(r) for r in users.launch_visits(events).collect()) == sorted(map(tuple, expected))


def test_lines_of_one_minute_keep_their_order(spark):
    start = 1_790_000_040_000  # a full minute
    times = [0, 1, 59_999, 60_000, 60_000, 119_999, 180_000]
    found = [("f", i, "u", "startup" if i in (1, 4) else "browse", 0, "ab"[i % 2], start + t) for i, t in enumerate(times)]
    events = spark.createDataFrame(found, SCHEMA)
    assert {tuple(r) for r in users.version_changes(events).collect()} == {("a", "b", 3, 1), ("b", "a", 3, 1)}
    visits = {(r.line_no, r.ended_at - start, r.events) for r in users.launch_visits(events).collect()}
    assert visits == {(1, 60_000, 3), (4, 180_000, 3)}


def test_range_table_from_replies(spark):
    # made-up replies
    replies = [("1.1.0.1", 200, '{"province":"P","city":"C"}'), ("1.1.0.9", 200, '{"province":"P","city":"C"}'),
               ("1.1.0.10", 200, '{"province":[],"city":[]}'), ("1.1.0.11", 200, '{"province":"P","city":"C"}'),
               ("1.1.0.12", 500, '{"province":"Q"}'), ("1.1.0.13", 200, '{"status":"0"}'),
               ("1.1.0.14", 200, '{"province":"P","city":"C"}'), ("1.2.0.0", 200, '{"province":"P","city":"C"}'),
               ("1.2.0.1", 200, '{"province":"P","city":[]}'), ("1.2.0.2", 200, '{"province":"P"}'),
               ("1.2.0.3", 200, '{"province":null}'), ("x", 200, '{"province":"P"}'), ("1.2.0.4", 200, "<html>")]
    data = spark.createDataFrame([(i, *r, datetime.datetime(2026, 1, 1)) for i, r in enumerate(replies)],
                                 "request_id long, ip string, status int, body string, fetched_at timestamp")
    base = (1 << 24) + (1 << 16)
    found = {(r.ip_lo - base, r.ip_hi - base, r.province, r.city, r.addresses)
             for r in geo.ranges_from_replies(data).collect()}
    assert found == {(1, 9, "P", "C", 2), (11, 14, "P", "C", 2), (65536, 65536, "P", "C", 1), (65537, 65538, "P", None, 2)}
