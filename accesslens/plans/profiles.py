"""User profiles kept up to date as the log arrives.

One run per arrival day (UTC date of ``arrived_at``) reads only that day's lines
and merges them into a table with one row per user. The days applied so far are
recorded last, with the table's place, so a run that failed is simply repeated
and a day that was applied changes nothing."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import parse as P
from accesslens.operators import users as U
from accesslens.plans.incremental import day_lines
from accesslens.session import new_work_dir
from accesslens.sources.tables import read_log_lines
from accesslens.streaming.batches import KEPT, read_if_there


def applied_days(spark: SparkSession, store: str) -> list[datetime.date]:
    """The arrival days merged so far, in order of their merging."""
    days = read_if_there(spark, "day date, version long", f"{store}/applied")
    return [row["day"] for row in days.orderBy("version").collect()] if days is not None else []


def _version(store: str, version: int) -> str:
    return f"{store}/profiles/place={version % KEPT}"


def merge_day(lines: DataFrame, day: datetime.date, store: str) -> DataFrame:
    """Merge the lines of ``day`` into the profiles of ``store`` and return these.
    The last few versions of the table are kept."""
    spark = lines.sparkSession
    applied = applied_days(spark, store)
    if day not in applied:
        parts = U.profile_parts(P.ok_events(day_lines(lines, day), keep=("file_name", "line_no")))
        if applied:
            parts = parts.unionByName(spark.read.schema(parts.schema).parquet(_version(store, len(applied))))
        version = len(applied) + 1
        U.merged_profiles(parts).write.mode("overwrite").parquet(_version(store, version))
        (spark.createDataFrame([(day, version)], "day date, version long").coalesce(1)
         .write.mode("append").parquet(f"{store}/applied"))
        applied = [*applied, day]
    return U.profiles(spark.read.parquet(_version(store, len(applied))))


def job_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log one arrival day at a time, in date order, and return the
    profiles after the last day."""
    store = new_work_dir(spark, "user_profiles")
    lines = read_log_lines(spark, data_dir)
    days = [row["day"] for row in lines.select(P.utc_date(F.col("arrived_at")).alias("day")).distinct().orderBy("day").collect()]
    found = U.profiles(U.profile_parts(P.ok_events(lines.limit(0), keep=("file_name", "line_no"))))
    for day in days:
        found = merge_day(lines, day, store)
    return found
