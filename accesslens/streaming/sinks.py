"""Micro-batch writers for ``foreachBatch`` and readers of what they wrote.

A micro-batch may be delivered again after a failure. Every writer here is
idempotent per batch: a table writer replaces the batch's own partition,
and the hash and SQL writers store absolute totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.sinks import kv_hash as H
from accesslens.sinks import sql_table as Q


def apply_trigger(writer, available_now: bool, processing_time: str | None = None):
    """``availableNow`` (process what has arrived, then stop), a fixed
    processing-time interval, or Spark's default of back-to-back batches."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def epoch_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch to a Parquet table partitioned by ``epoch``;
    a replayed batch overwrites its own partition only."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))

    return write


def read_epoch_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written by :func:`epoch_table_writer`, with its ``epoch``."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_totals(changes: DataFrame, keys: list[str], value: str = "counts") -> DataFrame:
    """The last emitted value per key from a table of per-epoch changes."""
    return changes.groupBy(*keys).agg(F.max_by(value, "epoch").alias(value))


def hash_writer(client_factory: Callable, dim: str,
                hash_name: str = H.HASH_NAME) -> Callable[[DataFrame, int], None]:
    """Write the changed (dim, nu, counts) totals of each batch into a hash."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        H.write_hash(H.kv_entries(batch, dim, hash_name), client_factory)

    return write


def upsert_writer(connect: Callable, table: str, keys: list[str], values: list[str],
                  null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?") -> Callable[[DataFrame, int], None]:
    """Upsert the changed totals of each batch into a SQL table."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        Q.upsert(batch, connect, table, keys, values, null_safe_eq, param)

    return write
