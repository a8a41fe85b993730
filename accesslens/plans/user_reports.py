"""Reports about users over time: activity, retention, visits, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import users as U
from accesslens.operators.pseudonyms import pseudonymised
from accesslens.plans.log_reports import ok_rows, startup_rows
from accesslens.session import new_work_dir


def _published(table: DataFrame, path: str) -> DataFrame:
    """Write a result table, in place of an earlier one, and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def active_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users who started the app on each day and in the 7 and 30 days
    up to it."""
    return U.active_users(startup_rows(spark, data_dir, ()))


def new_user_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged new-user flag against the day each user first appears."""
    return U.new_user_flags(startup_rows(spark, data_dir, ()))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How users move from one app version to another."""
    return U.version_changes(ok_rows(spark, data_dir, ("file_name", "line_no")))


def new_user_retention(startups: DataFrame, path: str) -> DataFrame:
    """Publish how many new users come back on each later day."""
    return _published(U.retention(startups), path)


def launch_visits(events: DataFrame, path: str) -> DataFrame:
    """Publish one row per app start with the events that follow it."""
    return _published(U.launch_visits(events), path)


def job_new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of new users over the whole log, as a table."""
    return new_user_retention(startup_rows(spark, data_dir, ()), new_work_dir(spark, "retention"))


def job_launch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of the whole log, as a table."""
    return launch_visits(ok_rows(spark, data_dir, ("file_name", "line_no")), new_work_dir(spark, "visits"))


def product_conversion(events: DataFrame, path: str) -> DataFrame:
    """Publish how many browse events lead to a purchase within a week."""
    return _published(U.product_conversion(events), path)


def job_product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per product category over the whole log, as a table."""
    return product_conversion(ok_rows(spark, data_dir), new_work_dir(spark, "conversion"))


def pseudonymised_log(events: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Publish the typed log with pseudonyms for its users and without addresses."""
    return _published(pseudonymised(events, secret), path)
