"""Compare a Spark result with the same report in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("app_log_lines", "province_lines", "geo_replies", "ip_ranges",
          "province_counts_table", "kv_hash_snapshot")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str):
    names, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    e, g = multiset(expected), multiset(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
