"""Reports over the live ``province,nu`` feed, read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import counts as C
from accesslens.operators import feed as D
from accesslens.session import new_work_dir
from accesslens.sinks.sql_table import reconcile
from accesslens.sources.tables import read_feed_lines, read_province_counts


def parse_delimited(spark: SparkSession, data_dir: str, on_error: str = "fail") -> DataFrame:
    """Typed feed rows. With the default ``on_error='fail'`` the first bad
    line ends the job with an error showing it; ``'drop'`` skips bad lines."""
    lines = read_feed_lines(spark, data_dir, ("batch_id", "line_no", "value"))
    return D.parse_delimited(lines, on_error=on_error)


def parse_delimited_dropping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows, bad lines skipped."""
    return parse_delimited(spark, data_dir, on_error="drop")


def rejected_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not good ``province,nu`` lines, with raw text, written
    to a quarantine table and read back."""
    lines = read_feed_lines(spark, data_dir, ("batch_id", "line_no", "value"))
    path = new_work_dir(spark, "rejected_feed_lines")
    D.rejected_delimited_lines(lines).write.parquet(path)
    return spark.read.parquet(path)


def count_csv_by_province_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed lines per stated province and new-user flag."""
    return C.count_by(parse_delimited(spark, data_dir, "drop"), "province", "nu")


def sink_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the stored SQL result table and totals recomputed from the
    feed disagree."""
    return reconcile(read_province_counts(spark, data_dir),
                     count_csv_by_province_nu(spark, data_dir), keys=["province", "nu"])


def sql_table_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored result-table rows whose (province, nu) the feed no longer
    produces (NULL matching NULL), so stale rows can be reviewed."""
    table = read_province_counts(spark, data_dir)
    keys = count_csv_by_province_nu(spark, data_dir).select(
        F.col("province").alias("_k_province"), F.col("nu").alias("_k_nu"))
    cond = [table["province"].eqNullSafe(keys["_k_province"]),
            table["nu"] == keys["_k_nu"]]
    return table.join(keys, cond, "left_anti").select("province", "nu", "counts")
