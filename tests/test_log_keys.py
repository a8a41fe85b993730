"""Keys and types in the log, pseudonyms, against plain restatements."""

import datetime
import hashlib
import hmac
import json
from collections import Counter

import pytest

from accesslens.plans.log_reports import log_key_changes, ok_rows
from accesslens.plans.user_reports import pseudonymised_log
from accesslens.sources.tables import read_log_lines


def plain(lines):
    def kind(value):
        return {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}.get(type(value), "number")

    def refuse(text):
        raise ValueError(text)

    found = Counter()
    for _, _, arrived, value in {(r.file_name, r.line_no, r.arrived_at, r.value) for r in lines}:
        try:
            read = json.loads(value.strip(" \t\r\n"), parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(read, dict):
            found.update((arrived.astimezone(datetime.timezone.utc).date(), key, kind(x)) for key, x in read.items())
    for (day, key, name), lines in found.items():
        first = min(d for d, k, _ in found if k == key)
        change = "new key" if day == first else "new type" if day == min(d for d, k, t in found if (k, t) == (key, name)) else None
        yield day, key, name, lines, change


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_key_changes_of_the_sample_log(spark, data_root, tmp_path, folder):
    lines = read_log_lines(spark, f"{data_root}/{folder}")
    found = log_key_changes(lines, f"{tmp_path}/objects", f"{tmp_path}/report").collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain(lines.collect()), key=str)


def test_repeated_keys_and_values_that_are_no_object(spark, tmp_path):
    # made-up log lines
    day = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    values = ['{"a":1,"b":"x","a":"two"}', ' {"a":{"x":1,"x":2},"c":[1]} ', '{"a":1} x', "[1]", "{}", "", "null", '{"a":1', '{"":null,"t":true,"n":-1.5e3}']
    rows = [("f", i, day + datetime.timedelta(days=i // 2), value) for i, value in enumerate(values)]
    lines = spark.createDataFrame([*rows, rows[0]], "file_name string, line_no long, arrived_at timestamp, value string")
    for _ in range(2):
        found = log_key_changes(lines, f"{tmp_path}/objects", f"{tmp_path}/report").collect()
        assert sorted(map(tuple, found), key=str) == sorted(plain(lines.collect()), key=str)


def test_pseudonyms(spark, data_root, tmp_path):
    events = ok_rows(spark, f"{data_root}/sf0.001")
    found = {(r.file_name, r.line_no): r for r in pseudonymised_log(events, b"key", f"{tmp_path}/a").collect()}
    lines = {(r.file_name, r.line_no): r for r in events.collect()}
    assert set(found) == set(lines)
    for at, row in found.items():
        uid, ip = lines[at].uid, lines[at].ip
        assert row.user_key == (None if uid is None else hmac.new(b"key", uid.encode(), hashlib.sha256).hexdigest())
        assert row.ip_net is None or row.ip_net == sum(int(x) << 8 * i for i, x in zip((3, 2, 1), ip.split("."), strict=False))
    assert not {"uid", "device", "ip"} & set(next(iter(found.values())).asDict())
