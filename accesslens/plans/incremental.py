"""Daily startup totals kept up to date as log files arrive.

One run per arrival day (UTC date of ``arrived_at``) reads only that day's
lines and merges its counts into a table keyed by (event_date, os, nu);
late lines add to earlier event days. Each run's counts are stored as that
arrival day's contribution in a folder of its own, empty days included, so the
folders list the applied days and rerunning a day never doubles it. The totals
are the sum of all contributions, which are small, and are published anew after
every run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators import parse as P
from accesslens.operators.counts import count_by
from accesslens.session import new_work_dir
from accesslens.sources.tables import read_log_lines

COUNTS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("os", T.StringType()),
    T.StructField("nu", T.IntegerType()),
    T.StructField("counts", T.LongType()),
])
DAYS_SCHEMA = T.StructType([T.StructField("arrival_date", T.DateType())])


def day_lines(lines: DataFrame, day: datetime.date) -> DataFrame:
    """Lines that arrived on ``day`` (UTC); the bounds push down to the scan."""
    start = datetime.datetime.combine(day, datetime.time(), tzinfo=datetime.timezone.utc)
    end = start + datetime.timedelta(days=1)
    return lines.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))


def apply_arrival_day(lines_of_day: DataFrame, day: datetime.date, store: str) -> None:
    """Count the day's ok startup events per (event_date, os, nu), store them as
    the day's contribution in place of any earlier one, and note the day as
    applied. A day without startups is noted too."""
    spark = lines_of_day.sparkSession
    events = P.startup_events(lines_of_day, keep=())
    counts = count_by(events.withColumn("event_date", P.event_date(F.col("time"))),
                      "event_date", "os", "nu")
    counts.write.mode("overwrite").parquet(f"{store}/contributions/arrival_date={day}")
    (spark.createDataFrame([(day,)], DAYS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/applied/day={day}"))


def contributions(spark: SparkSession, store: str) -> DataFrame:
    """The counts that each applied arrival day added."""
    schema = T.StructType(COUNTS_SCHEMA.fields + DAYS_SCHEMA.fields)
    return spark.read.schema(schema).parquet(f"{store}/contributions")


def applied_days(spark: SparkSession, store: str) -> DataFrame:
    """The arrival days merged so far, with the events each contributed."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{store}/applied")
    added = contributions(spark, store).groupBy("arrival_date").agg(F.sum("counts").alias("events"))
    return days.join(added, "arrival_date", "left").select(
        "arrival_date", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """The table keyed by (event_date, os, nu): the sum of all contributions."""
    return contributions(spark, store).groupBy("event_date", "os", "nu").agg(
        F.sum("counts").cast("long").alias("counts"))


def publish(spark: SparkSession, store: str, version: str) -> DataFrame:
    """Write the current totals as a table version and return it."""
    path = f"{store}/totals/{version}"
    daily_totals(spark, store).write.mode("overwrite").parquet(path)
    return spark.read.schema(COUNTS_SCHEMA).parquet(path)


def merge_arrival_day(lines_of_day: DataFrame, day: datetime.date, store: str) -> DataFrame:
    """One run of the report: apply an arrival day and publish the new totals."""
    apply_arrival_day(lines_of_day, day, store)
    return publish(lines_of_day.sparkSession, store, f"after-{day}")


def job_daily_os_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log one arrival day at a time, in date order, and return
    the totals table after the last day."""
    store = new_work_dir(spark, "daily_os_report")
    lines = read_log_lines(spark, data_dir, ("arrived_at", "value"))
    days = [r["d"] for r in lines.select(P.utc_date(F.col("arrived_at")).alias("d"))
            .distinct().orderBy("d").collect()]
    totals = spark.createDataFrame([], COUNTS_SCHEMA)
    for day in days:
        totals = merge_arrival_day(day_lines(lines, day), day, store)
    return totals
