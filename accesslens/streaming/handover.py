"""Keyed totals that pass between a batch report, a stream and a SQL table.

A stream can take over a finished batch report: its state starts from the
report's totals, so no old line is read again. And what a running stream has
counted can be read from its checkpoint, to mend a table that fell behind."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from accesslens.session import settings
from accesslens.sinks import sql_table as Q
from accesslens.streaming.sinks import apply_trigger

# Spark runs stateful processors in processes that may not find this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_NAME = "total"
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class RunningTotal(StatefulProcessor):
    """One total per key, which may start from an earlier one."""

    def __init__(self, keys: list[str]):
        self.keys = keys

    def init(self, handle) -> None:
        self.total = handle.getValueState(STATE_NAME, "counts long")

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.total.update((int(initialState["counts"].iloc[0]),))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = self.total.get()[0] if self.total.exists() else 0
        total = before + sum(int(part["n"].sum()) for part in rows)
        self.total.update((total,))
        yield pd.DataFrame({**{name: [value] for name, value in zip(self.keys, key, strict=True)}, "counts": [total]})

    def close(self) -> None:
        pass


def _partial_counts(keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows per key, counted for some thousand rows at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from counted.select([*keys, "count_all"]).rename_columns([*keys, "n"]).to_batches()

    return count


def start_continued_totals(events: DataFrame, keys: list[str], batch_totals: DataFrame, checkpoint: str,
                           on_changes: Callable[[DataFrame, int], None], available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Running totals per ``keys`` that start from ``batch_totals`` (the keys and
    ``counts``). Changed totals go to ``on_changes`` every micro-batch.

    Spark puts the batch totals into the stream's state with its first batch.
    From then on the checkpoint holds them, so a restart adds nothing twice,
    whatever ``batch_totals`` says by then. Each task counts its own rows per key
    first, so a key with most of the events sends few of them on. ``on_changes``
    has to read the batch it is given; the state is written with it."""
    spark = events.sparkSession
    fields = [events.schema[name] for name in keys]
    partial = events.select(*keys).mapInArrow(_partial_counts(keys), T.StructType([*fields, T.StructField("n", T.LongType())]))
    totals = partial.groupBy(*keys).transformWithStateInPandas(
        RunningTotal(keys), T.StructType([*fields, T.StructField("counts", T.LongType())]), "Update", "None",
        initialState=batch_totals.select(*keys, "counts").groupBy(*keys))
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_changes)
    # Only this store keeps state of this kind; a query takes it at its start.
    with settings(spark, STATE_STORE):
        return apply_trigger(writer, available_now, processing_time).start()


def continued_totals(spark: SparkSession, checkpoint: str, keys: list[str]) -> DataFrame:
    """All totals in the state of :func:`start_continued_totals`, changed or not."""
    state = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    return state.select(*[F.col(f"key.{name}").alias(name) for name in keys], F.col("value.counts").alias("counts"))


def handed_over(batch_totals: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """What the report says after the handover: the keys of either side with the
    ``batch_counts`` handed over, 0 if none, and the ``counts`` by now."""
    start, now = batch_totals.alias("start"), totals.alias("now")
    same = [F.col(f"start.{name}").eqNullSafe(F.col(f"now.{name}")) for name in keys]
    begun = F.col("start.counts").isNotNull()
    return start.join(now, same, "full").select(
        *[F.when(begun, F.col(f"start.{name}")).otherwise(F.col(f"now.{name}")).alias(name) for name in keys],
        F.coalesce("start.counts", F.lit(0)).cast("long").alias("batch_counts"),
        F.coalesce("now.counts", "start.counts").alias("counts"))


def counted_totals(spark: SparkSession, checkpoint: str, keys: list[str]) -> DataFrame:
    """All totals in the state of a streaming ``groupBy(*keys)`` count, as of its
    last finished batch. Nothing of the stream's input is read."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col("key").getField(name).alias(name) for name in keys],
                        F.col("value").getField("count").alias("counts"))


def repair_table(spark: SparkSession, totals: DataFrame, table: DataFrame, connect: Callable, name: str,
                 keys: list[str], null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?") -> DataFrame:
    """Set every total that a SQL table lacks or stores otherwise, all in one
    transaction. ``table`` holds the table's rows before the repair. Returns what
    was repaired (see :func:`accesslens.sinks.sql_table.outdated_rows`); a second
    run finds nothing. Rows whose key has no total stay as they are."""
    outdated = Q.outdated_rows(table, totals, keys).checkpoint(eager=True)
    Q.upsert(outdated.select(*keys, "counts"), connect, name, keys, ["counts"], null_safe_eq, param)
    return outdated
