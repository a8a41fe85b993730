"""Readers for the Parquet tables the jobs start from.

Every reader applies a fixed schema (never inferred) and selects only the
columns the caller asks for, so the scan reads just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accesslens import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Session setting: how many tasks parse the log, where its files would give too few.
INPUT_PARTITIONS = "spark.accesslens.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the lines out to as many tasks as ``INPUT_PARTITIONS`` says.

    A small log is often one Parquet row group, which only one task can read,
    while parsing is the costly part of every log job. Unset, the default, the
    lines are read as their files are split and nothing is shuffled."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
          columns: tuple[str, ...] | None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    cols = columns or tuple(f.name for f in schema.fields)
    return df.select(*[df[c].cast(schema[c].dataType).alias(c) for c in cols])


def read_log_lines(spark: SparkSession, data_dir: str,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Raw access-log lines: file_name, line_no, arrived_at, value."""
    return spread(_read(spark, data_dir, "app_log_lines", S.LOG_LINE_SCHEMA, columns))


def read_feed_lines(spark: SparkSession, data_dir: str,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Lines of the live ``province,nu`` feed: batch_id, line_no, received_at, value."""
    return _read(spark, data_dir, "province_lines", S.FEED_LINE_SCHEMA, columns)


def read_geo_replies(spark: SparkSession, data_dir: str,
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, data_dir, "geo_replies", S.GEO_REPLY_SCHEMA, columns)


def read_ip_ranges(spark: SparkSession, data_dir: str,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    return _read(spark, data_dir, "ip_ranges", S.IP_RANGE_SCHEMA, columns)


def read_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior contents of the SQL result table."""
    return _read(spark, data_dir, "province_counts_table", S.PROVINCE_COUNTS_SCHEMA, None)


def read_hash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior contents of the key-value hash."""
    return _read(spark, data_dir, "kv_hash_snapshot", S.HASH_ENTRY_SCHEMA, None)


def read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of software projects: file_id, path, text."""
    return _read(spark, data_dir, "source_files", S.SOURCE_FILE_SCHEMA, None)
