"""The province,nu feed parser."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from accesslens.operators import feed as D
from brute_force import split_feed_line

# Feed lines made up for the test; the bad ones are broken on purpose.
GOOD = {"a,1": ("a", 1), "a,1,extra": ("a", 1), ",1": ("", 1), "a,+1": ("a", 1),
        "a,-1": ("a", -1), "Ésvia ,0": ("Ésvia ", 0), "a,2147483647": ("a", 2147483647)}
BAD = ["a", "a,", "a,x", "a, 1", "a,3000000000", "", "a,,1", ",", "a,1 "]


def test_good_and_bad_lines(spark):
    rows = [(i, v) for i, v in enumerate(list(GOOD) + BAD)]
    lines = spark.createDataFrame(rows, "line_no int, value string")
    got = {r["line_no"]: (r["province"], r["nu"]) for r in
           D.parse_delimited(lines, on_error="drop").collect()}
    values = dict(rows)
    assert {values[k]: v for k, v in got.items()} == GOOD
    rejected = sorted(r["value"] for r in D.rejected_delimited_lines(lines).collect())
    assert rejected == sorted(BAD)
    for v in list(GOOD) + BAD:
        assert (split_feed_line(v) is not None) == (v in GOOD)


def test_fail_mode_stops_on_a_bad_line(spark):
    lines = spark.createDataFrame([("a,1",), ("a,x",)], "value string")
    with pytest.raises((PySparkException, Py4JJavaError), match="a,x"):
        D.parse_delimited(lines).collect()
