"""Keyed upserts into a SQL result table, and checks against it.

The writer sets absolute totals: every written key updates the rows whose
key matches (NULL matching NULL, text compared exactly) or inserts one row
when none matches. Nothing is deleted. Because totals are absolute, writing
the same batch again changes nothing, which makes stream replays harmless.

A batch becomes visible as a whole or not at all. A few tasks first fill a
staging table, each through its own DB-API connection from a caller-supplied
factory; then one transaction carries the staged rows over. A writer that fails
leaves the result table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Null-safe equality as most SQL databases write it; MySQL uses ``<=>``.
NULL_SAFE_EQ = "IS NOT DISTINCT FROM"
# Result tables are small; more connections would only load the server.
WRITERS = 4
# Rows sent to the database at a time.
CHUNK = 1000


def merge_statements(table: str, staged: str, keys: list[str], values: list[str],
                     null_safe_eq: str = NULL_SAFE_EQ) -> tuple[str, str]:
    """The UPDATE and the INSERT that carry staged rows over into ``table``."""
    match = " AND ".join(f"{table}.{k} {null_safe_eq} s.{k}" for k in keys)
    # A task that ran twice may have staged its rows twice; they are equal then.
    sets = ", ".join(f"{v} = (SELECT MAX(s.{v}) FROM {staged} s WHERE {match})" for v in values)
    cols = ", ".join(keys + values)
    update = f"UPDATE {table} SET {sets} WHERE EXISTS (SELECT 1 FROM {staged} s WHERE {match})"
    insert = (f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staged} s"
              f" WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {match})")
    return update, insert


def run_statements(connect: Callable, *statements: str) -> None:
    """Run statements in one transaction."""
    conn = connect()
    try:
        cur = conn.cursor()
        for statement in statements:
            cur.execute(statement)
        conn.commit()
    finally:
        conn.close()


def stage_rows(df: DataFrame, connect: Callable, staged: str, param: str = "?", num_writers: int = WRITERS) -> None:
    """Insert every row of ``df`` into a staging table that also has a column
    ``writer``. A task that is repeated first removes what it staged before."""
    cols = df.columns
    insert = f"INSERT INTO {staged} ({', '.join([*cols, 'writer'])}) VALUES ({', '.join([param] * (len(cols) + 1))})"

    def write(rows: Iterator) -> None:
        writer = TaskContext.get().partitionId()
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(f"DELETE FROM {staged} WHERE writer = {param}", (writer,))
            chunk: list[tuple] = []
            for row in rows:
                chunk.append((*row, writer))
                if len(chunk) == CHUNK:
                    cur.executemany(insert, chunk)
                    chunk = []
            if chunk:
                cur.executemany(insert, chunk)
            conn.commit()
        finally:
            conn.close()

    df.repartition(num_writers).foreachPartition(write)


def upsert(df: DataFrame, connect: Callable, table: str, keys: list[str], values: list[str],
           null_safe_eq: str = NULL_SAFE_EQ, param: str = "?",
           num_writers: int = WRITERS) -> None:
    """Upsert every row of ``df`` into ``table`` through ``connect()``, all in one
    transaction. ``df`` must hold one row per key, as a keyed count does.

    The staging table is created beside ``table`` and dropped at the end, also
    after a failure."""
    staged = f"{table}_staged_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(keys + values)
    run_statements(connect, f"CREATE TABLE {staged} AS SELECT {cols}, 0 AS writer FROM {table} WHERE 1 = 0")
    try:
        stage_rows(df.select(*keys, *values), connect, staged, param, num_writers)
        run_statements(connect, *merge_statements(table, staged, keys, values, null_safe_eq))
    finally:
        run_statements(connect, f"DROP TABLE {staged}")


def insert_rows(df: DataFrame, connect: Callable, table: str, param: str = "?") -> None:
    """Plain inserts of every row (for loading a table's starting contents)."""
    cols = df.columns
    stmt = f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({', '.join([param] * len(cols))})"

    def write(rows: Iterator) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            for row in rows:
                cur.execute(stmt, [row[c] for c in cols])
            conn.commit()
        finally:
            conn.close()

    df.foreachPartition(write)


def read_query(spark: SparkSession, connect: Callable, query: str, schema: T.StructType,
               predicates: list[str]) -> DataFrame:
    """Read a query's rows in parallel, one task per predicate, like Spark's
    JDBC reader with ``predicates``: task i runs ``query WHERE predicates[i]``.
    The predicates must split the rows without overlap."""
    import pandas as pd

    ids = spark.range(len(predicates), numPartitions=len(predicates))
    names = [f.name for f in schema.fields]

    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            for i in batch["id"].tolist():
                conn = connect()
                try:
                    cur = conn.cursor()
                    cur.execute(f"SELECT * FROM ({query}) q WHERE {predicates[i]}")
                    rows = cur.fetchall()
                finally:
                    conn.close()
                yield pd.DataFrame.from_records(rows, columns=names)

    return ids.mapInPandas(read, schema)


def upserted(table: DataFrame, written: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """What a table holds after upserting ``written``, computed in Spark.

    Table rows whose key matches a written key (NULL-safe) take the written
    values; written keys that match no row are added; other rows stay,
    repeated rows included.
    """
    w = written.select(*[F.col(k).alias(f"_w_{k}") for k in keys],
                       *[F.col(v).alias(f"_w_{v}") for v in values])
    cond = [table[k].eqNullSafe(w[f"_w_{k}"]) for k in keys]
    updated = table.join(w, cond, "left").select(
        *[table[k] for k in keys],
        *[F.when(F.col(f"_w_{keys[0]}").isNotNull() | F.col(f"_w_{values[0]}").isNotNull(),
                 F.col(f"_w_{v}")).otherwise(table[v]).alias(v) for v in values])
    inserted = written.join(table.select(*keys), [written[k].eqNullSafe(table[k]) for k in keys],
                            "left_anti").select(*keys, *values)
    return updated.unionByName(inserted)


def _beside(table: DataFrame, totals: DataFrame, keys: list[str], value: str, how: str) -> DataFrame:
    """Stored rows and current totals side by side, per key on either side:
    ``table_rows``, ``table_counts`` (the largest), ``same`` (whether all stored
    values equal the total) and ``totals``."""
    stored = table.groupBy(*keys).agg(F.max(value).alias("table_counts"), F.min(value).alias("_least"),
                                      F.count(value).alias("_known"), F.count(F.lit(1)).alias("table_rows"))
    fresh = totals.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.col(value).alias("totals"))
    joined = stored.join(fresh, [stored[k].eqNullSafe(fresh[f"_f_{k}"]) for k in keys], how)
    in_table = F.col("table_rows").isNotNull()
    same = ((F.col("_least") == F.col("totals")) & (F.col("table_counts") == F.col("totals"))
            & (F.col("_known") == F.col("table_rows")))
    return joined.select(
        *[F.when(in_table, stored[k]).otherwise(F.col(f"_f_{k}")).alias(k) for k in keys],
        "table_counts", F.coalesce("table_rows", F.lit(0)).cast("long").alias("table_rows"),
        F.coalesce(same, F.lit(False)).alias("same"), "totals")


def reconcile(table: DataFrame, recomputed: DataFrame, keys: list[str],
              value: str = "counts") -> DataFrame:
    """Keys where a stored table and recomputed totals disagree.

    Per key on either side (NULL-safe): ``table_counts`` the largest stored
    value, ``table_rows`` the number of stored rows, ``feed_counts`` the
    recomputed value. A key differs when it has not exactly one stored row
    or the values differ.
    """
    both = _beside(table, recomputed, keys, value, "full").withColumnRenamed("totals", "feed_counts")
    return both.where((F.col("table_rows") != 1)
                      | ~F.col("table_counts").eqNullSafe(F.col("feed_counts"))).drop("same")


def outdated_rows(table: DataFrame, totals: DataFrame, keys: list[str], value: str = "counts") -> DataFrame:
    """Keys of ``totals`` that the table lacks or stores with another value in
    any row: the keys, ``table_rows``, ``table_counts`` (the largest stored) and
    the value that belongs there. Keys that only the table has are left alone."""
    both = _beside(table, totals, keys, value, "right")
    return both.where(~F.col("same")).select(*keys, "table_rows", "table_counts", F.col("totals").alias(value))
