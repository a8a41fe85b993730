"""End-to-end jobs: read the log or feed, count, publish.

Every job takes its input and its sink as parameters. A job parses each log
line once into a work table (narrowed to what the job needs, raw text only for
bad lines), from which the quarantine and the totals are read. The reports remove
that table when they are done. Totals are written as absolute values, so rerunning
a job or replaying a batch leaves every sink unchanged.

Streaming forms of the same jobs live in :mod:`accesslens.streaming.jobs`;
they reach the same final totals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.render import access_record
from accesslens.operators import counts as C
from accesslens.operators import feed as D
from accesslens.operators import geo as G
from accesslens.operators import parse as P
from accesslens.schema import EVENT_SCHEMA
from accesslens.session import new_work_dir, without_leftovers
from accesslens.sinks import kv_hash as H
from accesslens.sinks import sql_table as Q
from accesslens.sinks import sqlite_store as L
from accesslens.sinks.text import tuple_lines, write_lines
from accesslens.sources.tables import (
    read_geo_replies, read_hash_snapshot, read_ip_ranges,
    read_log_lines, read_province_counts, spread,
)
from accesslens.sources.text import read_lines

RESULT_TABLE = "province_counts"


@dataclass
class LogInput:
    """Where a job's log lines come from: a folder of text files (one line
    per record, read with the one-column text schema) or a Parquet table of
    lines with ``file_name``, ``line_no``, ``arrived_at`` and ``value``."""

    path: str
    format: str = "text"

    def lines(self, spark: SparkSession) -> DataFrame:
        if self.format == "text":
            return spread(read_lines(spark, self.path, with_file=True).select(
                F.col("source_file").alias("file_name"),
                F.lit(None).cast("long").alias("line_no"), "value"))
        if self.format == "table":
            return read_log_lines(spark, self.path, ("file_name", "line_no", "value"))
        raise ValueError(f"unknown log input format {self.format!r}")


def parse_once(lines: DataFrame, fields: tuple[str, ...],
               with_product_flag: bool = False) -> DataFrame:
    """Parse ``lines`` once into a table in the work folder that holds the
    status, ``fields`` and the raw text of bad lines, partitioned by status;
    both the quarantine and the totals read their own part of it."""
    spark = lines.sparkSession
    parsed = P.parse_access(lines, keep=("file_name", "line_no", "value"),
                            with_product_flag=with_product_flag)
    extra = ("has_product",) if with_product_flag else ()
    narrow = parsed.where(F.col("status") != P.STATUS_BLANK).select(
        "file_name", "line_no",
        F.when(F.col("status") == P.STATUS_BAD, F.col("value")).alias("value"),
        *fields, *extra, "status")
    path = new_work_dir(spark, "parsed")
    narrow.write.partitionBy("status").parquet(path)
    return spark.read.schema(narrow.schema).parquet(path)


def quarantine(parsed: DataFrame, path: str | None) -> None:
    """Write the bad lines (file_name, line_no, raw text) to ``path``."""
    if path:
        (parsed.where(F.col("status") == P.STATUS_BAD)
         .select("file_name", "line_no", "value")
         .write.mode("overwrite").parquet(path))


def _ok(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == P.STATUS_OK)


# ----------------------------------------------------------- text reports

@without_leftovers
def new_user_report(spark: SparkSession, source: LogInput, output_path: str,
                    quarantine_path: str | None = None) -> DataFrame:
    """Startup events per new-user flag, published as ``(nu,counts)`` lines."""
    parsed = parse_once(source.lines(spark), ("event", "nu"))
    quarantine(parsed, quarantine_path)
    totals = C.count_by(P.only_event(_ok(parsed)), "nu").checkpoint(eager=True)
    write_lines(tuple_lines(totals, ["nu", "counts"]), output_path)
    return totals


@without_leftovers
def version_report(spark: SparkSession, source: LogInput, output_path: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """All ok events per (version, nu), published as ``(version,nu,counts)``."""
    parsed = parse_once(source.lines(spark), ("version", "nu"))
    quarantine(parsed, quarantine_path)
    totals = C.count_by(_ok(parsed), "version", "nu").checkpoint(eager=True)
    write_lines(tuple_lines(totals, ["version", "nu", "counts"]), output_path)
    return totals


@without_leftovers
def os_report(spark: SparkSession, source: LogInput, client_factory,
              quarantine_path: str | None = None, hash_name: str = H.HASH_NAME) -> DataFrame:
    """Startup events per (os, nu), written into a key-value hash as
    ``<os>_<nu>`` fields. Returns the entries written."""
    parsed = parse_once(source.lines(spark), ("event", "os", "nu"))
    quarantine(parsed, quarantine_path)
    totals = C.count_by(P.only_event(_ok(parsed)), "os", "nu").checkpoint(eager=True)
    entries = H.kv_entries(totals, "os", hash_name)
    H.write_hash(entries, client_factory)
    return entries


@without_leftovers
def province_report(spark: SparkSession, source: LogInput, replies: DataFrame, connect,
                    table: str = RESULT_TABLE, quarantine_path: str | None = None,
                    null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?") -> DataFrame:
    """Startup events geolocated through recorded replies, counted per
    (province, nu) and upserted into a SQL table. Returns the totals."""
    parsed = parse_once(source.lines(spark), ("event", "ip", "nu", "province", "city"))
    quarantine(parsed, quarantine_path)
    events = G.enrich_from_replies(P.only_event(_ok(parsed)), G.reply_lookup(replies))
    totals = C.count_by(events, "province", "nu").checkpoint(eager=True)
    Q.upsert(totals, connect, table, ["province", "nu"], ["counts"], null_safe_eq, param)
    return totals


@without_leftovers
def province_report_from_ranges(spark: SparkSession, source: LogInput, ranges: DataFrame,
                                connect, table: str = RESULT_TABLE,
                                quarantine_path: str | None = None,
                                null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?") -> DataFrame:
    """Startup events located by IP range, counted per (province, nu) and
    upserted into a SQL table; no remote calls. Returns the totals."""
    parsed = parse_once(source.lines(spark), ("event", "ip", "nu", "province", "city"))
    quarantine(parsed, quarantine_path)
    events = G.enrich_from_ranges(P.only_event(_ok(parsed)), ranges)
    totals = C.count_by(events, "province", "nu").checkpoint(eager=True)
    Q.upsert(totals, connect, table, ["province", "nu"], ["counts"], null_safe_eq, param)
    return totals


def live_province_report(spark: SparkSession, feed: DataFrame, connect,
                         table: str = RESULT_TABLE, quarantine_path: str | None = None,
                         null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?") -> DataFrame:
    """Good feed lines per (province, nu), upserted into a SQL table; bad
    lines go to quarantine when a path is given, else they fail the job."""
    if quarantine_path:
        D.rejected_delimited_lines(feed).write.mode("overwrite").parquet(quarantine_path)
        rows = D.parse_delimited(feed, on_error="drop")
    else:
        rows = D.parse_delimited(feed, on_error="fail")
    totals = C.count_by(rows, "province", "nu").checkpoint(eager=True)
    Q.upsert(totals, connect, table, ["province", "nu"], ["counts"], null_safe_eq, param)
    return totals


def geo_enriched_feed(spark: SparkSession, source: LogInput, replies: DataFrame,
                      output_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Every ok startup event geolocated through recorded replies and
    published, unaggregated, as one ``Access{...}`` record line."""
    fields = tuple(P.EVENT_COLUMNS)
    parsed = parse_once(source.lines(spark), fields, with_product_flag=True)
    quarantine(parsed, quarantine_path)
    events = G.enrich_from_replies(P.only_event(_ok(parsed)), G.reply_lookup(replies))
    records = events.select("file_name", "line_no",
                            access_record(F.col("has_product")).alias("text"))
    write_lines(records, output_path, col="text")
    return records


# --------------------------------------------------------- typed log table

LOG_TABLE_COLUMNS = ("file_name", "line_no") + tuple(P.EVENT_COLUMNS) + ("event_date",)
_LOG_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("value", T.StringType())] + list(EVENT_SCHEMA.fields)
    + [T.StructField("status", T.StringType()), T.StructField("event_date", T.DateType())])


def log_to_table(spark: SparkSession, lines: DataFrame, table_path: str) -> DataFrame:
    """Parse the log once and write it once: typed events partitioned by
    ``event_date`` below ``table_path/status=ok``, and the bad lines with their
    text, the quarantine, below ``table_path/status=bad``. Rerunning replaces
    both, so the same input always gives the same table. Returns the events.

    Rows are rebalanced by date before the write: each date gets as many files
    as its size needs, a large one several, a small one a single file.
    """
    parsed = P.parse_access(lines, keep=("file_name", "line_no", "value")).where(F.col("status") != P.STATUS_BLANK)
    bad = F.col("status") == P.STATUS_BAD
    (parsed.withColumns({"value": F.when(bad, F.col("value")), "event_date": P.event_date(F.col("time"))})
     .select(*_LOG_TABLE_SCHEMA.names).hint("rebalance", "status", "event_date")
     .write.mode("overwrite").partitionBy("status", "event_date").parquet(table_path))
    return read_log_table(spark, table_path)


def read_log_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed events written by :func:`log_to_table`."""
    return _ok(spark.read.schema(_LOG_TABLE_SCHEMA).parquet(table_path)).select(*LOG_TABLE_COLUMNS)


def log_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The bad lines that :func:`log_to_table` set aside."""
    return spark.read.schema(_LOG_TABLE_SCHEMA).parquet(table_path).where(
        F.col("status") == P.STATUS_BAD).select("file_name", "line_no", "value")


def all_reports(events: DataFrame) -> DataFrame:
    """The new-user, OS and version reports from typed events, as grouping
    sets of one aggregation over one scan."""
    startups = F.count_if(F.col("event") == "startup")
    sets = events.groupingSets([["nu"], ["os", "nu"], ["version", "nu"]], "os", "version", "nu").agg(
        F.grouping("os").alias("_no_os"), F.grouping("version").alias("_no_version"),
        startups.alias("_startups"), F.count(F.lit(1)).alias("_all"))
    by_version = F.col("_no_version") == 0
    by_os = F.col("_no_os") == 0
    return sets.select(
        F.when(by_version, "version").when(by_os, "os").otherwise("nu").alias("report"),
        F.when(by_version, F.col("version")).when(by_os, F.col("os")).alias("dim"), "nu",
        F.when(by_version, F.col("_all")).otherwise(F.col("_startups")).alias("counts"),
    ).where(F.col("counts") > 0)


# ---------------------------------------------------------- registered runs

def _work(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def job_province_report_from_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "province_report_ranges")
    store = L.local_store_path(work, "result.sqlite")
    L.load_counts_table(read_province_counts(spark, data_dir), store, RESULT_TABLE)
    province_report_from_ranges(spark, LogInput(data_dir, "table"),
                                read_ip_ranges(spark, data_dir), L.SqliteConnect(store),
                                RESULT_TABLE, f"{work}/quarantine")
    return L.read_counts_table(spark, store, RESULT_TABLE)


def job_geo_enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "geo_enriched_feed")
    return geo_enriched_feed(spark, LogInput(data_dir, "table"),
                             read_geo_replies(spark, data_dir), f"{work}/out",
                             f"{work}/quarantine")


def job_log_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    work = _work(spark, "log_table")
    lines = read_log_lines(spark, data_dir, ("file_name", "line_no", "value"))
    return log_to_table(spark, lines, f"{work}/log")


def job_all_reports_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log once into the typed table, then read all three reports
    from it in one scan."""
    work = _work(spark, "all_reports")
    lines = read_log_lines(spark, data_dir, ("file_name", "line_no", "value"))
    events = log_to_table(spark, lines, f"{work}/log")
    return all_reports(events).checkpoint(eager=True)


# ------------------------------------------------------------------ sinks

def kv_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-OS startup totals as key-value hash entries."""
    from accesslens.plans.log_reports import count_by_os_nu
    return H.kv_entries(count_by_os_nu(spark, data_dir), "os")


def sink_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-OS startup totals written as ``(os,nu,counts)`` lines to a
    folder, then read back."""
    from accesslens.plans.log_reports import count_by_os_nu
    from accesslens.sinks.text import read_lines_back
    out = f"{_work(spark, 'sink_text')}/out"
    write_lines(tuple_lines(count_by_os_nu(spark, data_dir), ["os", "nu", "counts"]), out)
    return read_lines_back(spark, out)


def sink_kv_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-OS startup totals written through a hash client over the stored
    snapshot; returns the hash contents afterwards."""
    store = L.local_store_path(_work(spark, "sink_kv_hash"), "hash.sqlite")
    L.load_hash(read_hash_snapshot(spark, data_dir), store)
    entries = kv_entries(spark, data_dir).checkpoint(eager=True)
    H.write_hash(entries, L.SqliteHashFactory(store))
    return L.read_hash(spark, store)


def sink_sql_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-province feed totals upserted through a DB-API connection into
    the stored result table; returns the table afterwards."""
    from accesslens.plans.feed_reports import count_csv_by_province_nu
    store = L.local_store_path(_work(spark, "sink_sql_upsert"), "result.sqlite")
    L.load_counts_table(read_province_counts(spark, data_dir), store, RESULT_TABLE)
    totals = count_csv_by_province_nu(spark, data_dir).checkpoint(eager=True)
    Q.upsert(totals, L.SqliteConnect(store), RESULT_TABLE, ["province", "nu"], ["counts"])
    return L.read_counts_table(spark, store, RESULT_TABLE)


def kv_hash_stale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hash entries the current per-OS report no longer writes."""
    return H.stale_fields(read_hash_snapshot(spark, data_dir), kv_entries(spark, data_dir))
