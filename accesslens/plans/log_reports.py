"""Reports over the access log, one function per report.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame. Every report parses the log with the same
whole-line rule (see :mod:`accesslens.operators.parse`) and counts events,
not distinct users: every ok row adds one, repeated deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.render import access_record, tuple_line
from accesslens.operators import counts as C
from accesslens.operators import parse as P
from accesslens.operators import quality as Q
from accesslens.operators.log_keys import LOG_OBJECTS_SCHEMA, key_changes, log_objects
from accesslens.session import new_work_dir, settings
from accesslens.sources.tables import read_log_lines

EVENT_OUT = ("file_name", "line_no") + tuple(P.EVENT_COLUMNS)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its status and typed fields."""
    lines = read_log_lines(spark, data_dir, ("file_name", "line_no", "value"))
    return P.parse_access(lines, keep=("file_name", "line_no"))


def ok_rows(spark: SparkSession, data_dir: str,
            keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    lines = read_log_lines(spark, data_dir, keep + ("value",))
    return P.ok_events(lines, keep=keep)


def startup_rows(spark: SparkSession, data_dir: str,
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    return P.only_event(ok_rows(spark, data_dir, keep), "startup")


# ------------------------------------------------------------ line level

def parse_access_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line judged ok, blank or bad, with its typed fields."""
    return parsed_lines(spark, data_dir).select(
        "file_name", "line_no", "status", *P.EVENT_COLUMNS)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ok lines as typed events."""
    return P.drop_malformed(parsed_lines(spark, data_dir)).select(*EVENT_OUT)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad lines with their raw text, blank lines excluded, written to a
    quarantine table and read back."""
    lines = read_log_lines(spark, data_dir, ("file_name", "line_no", "value"))
    path = new_work_dir(spark, "rejected_lines")
    P.rejected_lines(P.parse_access_with_text(lines)).write.parquet(path)
    return spark.read.parquet(path)


def filter_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok events named exactly ``startup``."""
    return startup_rows(spark, data_dir).select(*EVENT_OUT)


def project_count_tuple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events as (os, nu, one), the input of the keyed counts."""
    return P.project_counts(startup_rows(spark, data_dir, ()), "os")


def format_access_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok event rendered as one ``Access{...}`` text record."""
    lines = read_log_lines(spark, data_dir, ("file_name", "line_no", "value"))
    events = P.drop_malformed(P.parse_access(lines, keep=("file_name", "line_no"),
                                             with_product_flag=True))
    return events.select("file_name", "line_no",
                         access_record(F.col("has_product")).alias("text"))


# ------------------------------------------------------------ keyed counts

def count_by_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per new-user flag."""
    return C.count_by(startup_rows(spark, data_dir, ()), "nu")


def count_by_os_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per operating system and new-user flag."""
    return C.count_by(startup_rows(spark, data_dir, ()), "os", "nu")


def count_by_version_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ok events, of any type, per app version and new-user flag."""
    return C.count_by(ok_rows(spark, data_dir, ()), "version", "nu")


def count_by_event_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok events per event name and new-user flag."""
    return C.count_by(ok_rows(spark, data_dir, ()), "event", "nu")


def count_by_channel_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per install channel and new-user flag."""
    return C.count_by(startup_rows(spark, data_dir, ()), "channel", "nu")


def count_by_os_nu_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per UTC event day, operating system and flag."""
    rows = startup_rows(spark, data_dir, ()).withColumn(
        "event_date", P.event_date(F.col("time")))
    return C.count_by(rows, "event_date", "os", "nu")


def new_user_share_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operating system: startups, those with nu = 1, and their share."""
    agg = startup_rows(spark, data_dir, ()).groupBy("os").agg(
        F.count(F.lit(1)).alias("startups"),
        F.count_if(F.col("nu") == 1).alias("new_startups"))
    return agg.withColumn("share", C.share(F.col("new_startups"), F.col("startups")))


def new_user_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: startups, those with nu = 1, and their share, the
    daily trend of the new-user report."""
    rows = startup_rows(spark, data_dir, ()).select(
        P.event_date(F.col("time")).alias("event_date"), "nu")
    agg = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("startups"),
        F.count_if(F.col("nu") == 1).alias("new_startups"))
    return agg.withColumn("share", C.share(F.col("new_startups"), F.col("startups")))


# ---------------------------------------------------------- running totals

def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every startup event with the running total of its (os, nu) group in
    arrival order (arrived_at, file_name, line_no)."""
    rows = startup_rows(spark, data_dir, ("file_name", "line_no", "arrived_at"))
    numbered = C.running_count(rows.select("file_name", "line_no", "arrived_at", "os", "nu"),
                               keys=["os", "nu"], order=["arrived_at", "file_name", "line_no"])
    return numbered.select("file_name", "line_no", "os", "nu", "counts")


def version_running_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed running totals of the version report: ``(version,nu,k)``
    for k = 1..n of each group, in no particular order."""
    totals = C.count_by(ok_rows(spark, data_dir, ()), "version", "nu")
    expanded = C.expand_running_totals(totals, ["version", "nu"], out_col="k")
    return expanded.select(tuple_line(F.col("version"), F.col("nu"), F.col("k")).alias("line"))


def new_user_running_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed running totals of the new-user report: ``(nu,k)``."""
    totals = C.count_by(startup_rows(spark, data_dir, ()), "nu")
    expanded = C.expand_running_totals(totals, ["nu"], out_col="k")
    return expanded.select(tuple_line(F.col("nu"), F.col("k")).alias("line"))


# ------------------------------------------------------------------ top-k

def top_uids_by_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most ok lines, with their share of all ok
    lines. One aggregation yields the per-user counts and the grand total
    (a rollup), so the log is parsed once."""
    agg = ok_rows(spark, data_dir, ()).rollup("uid").agg(
        F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("_total"))
    best = (agg.where((F.col("_total") == 1) | F.col("uid").isNotNull())
            .orderBy(F.col("_total").desc(), F.col("lines").desc(), F.col("uid").asc())
            .limit(k + 1))
    whole = Window.partitionBy(F.lit(0))
    ranked = best.select(
        "uid", "lines", "_total",
        F.max(F.when(F.col("_total") == 1, F.col("lines"))).over(whole).alias("_all"))
    users = ranked.where(F.col("_total") == 0)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("lines").desc(), F.col("uid").asc())
    return users.select(
        F.row_number().over(order).alias("rank"), "uid", "lines",
        C.share(F.col("lines"), F.col("_all")).alias("share"))


def top_versions_by_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` app versions with the most ok events (NULL version left out)."""
    per_version = C.count_by(
        ok_rows(spark, data_dir, ()).where(F.col("version").isNotNull()), "version",
        name="events")
    return C.top_k(per_version, k, by="events", tie_break="version").select(
        "rank", "version", "events")


# ---------------------------------------------------------------- quality

def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (file_name, line_no), repeated deliveries removed."""
    return Q.dedupe_lines(read_log_lines(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with the number of copies."""
    return Q.repeated_lines(read_log_lines(spark, data_dir, ("file_name", "line_no")))


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: ok, blank and bad lines, repeated copies, first arrival."""
    lines = read_log_lines(spark, data_dir)
    return Q.line_quality_by_file(P.parse_access(lines))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok events per (event_date, arrival_date) with the lag in days."""
    return Q.late_lines(ok_rows(spark, data_dir, ("arrived_at",)))


# ------------------------------------------------------------ approximate

def approx_distinct_users_by_os_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null users behind startup events per (os, nu):
    a HyperLogLog++ sketch per group, exact counts for small groups."""
    from accesslens.operators.sketches import distinct_estimates
    return distinct_estimates(startup_rows(spark, data_dir, ()), ["os", "nu"], "uid",
                              "users_est")


def startup_volume_anomalies(spark: SparkSession, data_dir: str,
                             threshold: float = 4.0) -> DataFrame:
    """Hours whose startup counts per (os, nu) stray from the usual level of
    that hour of day (robust score beyond ``threshold``)."""
    from accesslens.operators.anomalies import startup_volume_anomalies as flag
    return flag(startup_rows(spark, data_dir, ()), ["os"], threshold, read_log_lines(spark, data_dir, ("arrived_at",)))


# ------------------------------------------------------------- log keys

def log_key_changes(lines: DataFrame, objects_path: str, report_path: str) -> DataFrame:
    """Keep the log's objects with all their keys in a table, and publish per day
    which keys and value types occur and which are new. Both are replaced."""
    spark = lines.sparkSession
    # An object inside a value may repeat a key, too.
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        log_objects(lines).write.mode("overwrite").partitionBy("day").parquet(objects_path)
    report = key_changes(spark.read.schema(LOG_OBJECTS_SCHEMA).parquet(objects_path))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.schema(report.schema).parquet(report_path)


def job_log_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key report over the whole log."""
    work = new_work_dir(spark, "log_keys")
    return log_key_changes(read_log_lines(spark, data_dir), f"{work}/objects", f"{work}/report")
