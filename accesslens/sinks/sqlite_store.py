"""SQLite-backed stand-ins for the SQL result table and the key-value hash.

For runs without a database or key-value server, for example tests and dry
runs, these give the sinks a real store to write to: a SQLite file in a
folder every worker can reach. Production jobs pass a factory for their own
database connection or key-value client instead; the sinks only rely on
DB-API connections and an ``hset``/``close`` client.
"""

from __future__ import annotations

import os
import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accesslens.schema import HASH_ENTRY_SCHEMA, PROVINCE_COUNTS_SCHEMA
from accesslens.sinks.sql_table import insert_rows, read_query

HASH_TABLE = "kv_hash"


def local_store_path(folder: str, name: str) -> str:
    """A SQLite file path in ``folder`` (created if missing). SQLite needs a
    file system path, so ``file:`` URIs are turned into paths."""
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
        while folder.startswith("//"):
            folder = folder[1:]
    if "://" in folder:
        raise ValueError(f"a SQLite store needs a mounted folder, not {folder!r}")
    os.makedirs(folder, exist_ok=True)
    return os.path.join(folder, name)


class SqliteConnect:
    """Picklable factory of connections to one SQLite file."""

    def __init__(self, path: str, timeout: float = 120.0):
        self.path = path
        self.timeout = timeout

    def __call__(self) -> sqlite3.Connection:
        return sqlite3.connect(self.path, timeout=self.timeout)


class SqliteHashClient:
    """A key-value hash kept in a SQLite table, with ``hset`` semantics:
    a write replaces the field's value, nothing is deleted."""

    def __init__(self, path: str, timeout: float = 120.0):
        self._conn = sqlite3.connect(path, timeout=timeout)

    def hset(self, name: str, mapping: dict[str, str]) -> int:
        cur = self._conn.cursor()
        cur.executemany(
            f"INSERT INTO {HASH_TABLE} (hash_name, field, value) VALUES (?, ?, ?) "
            "ON CONFLICT (hash_name, field) DO UPDATE SET value = excluded.value",
            [(name, f, v) for f, v in mapping.items()])
        self._conn.commit()
        return len(mapping)

    def close(self) -> None:
        self._conn.close()


class SqliteHashFactory:
    def __init__(self, path: str):
        self.path = path

    def __call__(self) -> SqliteHashClient:
        return SqliteHashClient(self.path)


def create_counts_table(path: str, table: str) -> None:
    """An empty result table ``(province, nu, counts)`` without a key
    constraint, so prior repeated rows can exist."""
    with sqlite3.connect(path) as conn:
        conn.execute(f"CREATE TABLE IF NOT EXISTS {table} "
                     "(province TEXT, nu INTEGER, counts INTEGER)")


def create_hash_table(path: str) -> None:
    with sqlite3.connect(path) as conn:
        conn.execute(f"CREATE TABLE IF NOT EXISTS {HASH_TABLE} "
                     "(hash_name TEXT NOT NULL, field TEXT NOT NULL, value TEXT, "
                     "PRIMARY KEY (hash_name, field))")


def _with_rowid(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("rid", T.LongType())])


def _rowid_slices(n: int) -> list[str]:
    return [f"rid % {n} = {i}" for i in range(n)]


def read_counts_table(spark: SparkSession, path: str, table: str, slices: int = 4) -> DataFrame:
    """The table's rows, read by ``slices`` parallel tasks."""
    query = f"SELECT province, nu, counts, rowid AS rid FROM {table}"
    df = read_query(spark, SqliteConnect(path), query,
                    _with_rowid(PROVINCE_COUNTS_SCHEMA), _rowid_slices(slices))
    return df.drop("rid")


def read_hash(spark: SparkSession, path: str, slices: int = 4) -> DataFrame:
    """All hash entries, read by ``slices`` parallel tasks."""
    query = f"SELECT hash_name, field, value, rowid AS rid FROM {HASH_TABLE}"
    schema = _with_rowid(HASH_ENTRY_SCHEMA)
    return read_query(spark, SqliteConnect(path), query, schema, _rowid_slices(slices)).drop("rid")


def load_counts_table(df: DataFrame, path: str, table: str) -> None:
    create_counts_table(path, table)
    insert_rows(df.select("province", "nu", "counts"), SqliteConnect(path), table)


def load_hash(df: DataFrame, path: str) -> None:
    create_hash_table(path)
    insert_rows(df.select("hash_name", "field", "value"), SqliteConnect(path), HASH_TABLE)
