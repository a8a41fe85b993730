"""Streaming jobs over the live ``province,nu`` feed.

The feed arrives as text files in a watched folder (or any replayable
streaming source). Totals never expire and no line is ever late: there is
no watermark, and state lives in the checkpoint, so a restarted query
resumes its totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from accesslens.operators import feed as D
from accesslens.operators.counts import DEFAULT_CHUNK
from accesslens.streaming.sinks import apply_trigger

KEY_SCHEMA = "province string, nu int"


def start_keyed_count(lines: DataFrame, checkpoint: str,
                      on_changes: Callable[[DataFrame, int], None],
                      available_now: bool = True, processing_time: str | None = None,
                      name: str | None = None, on_error: str = "drop") -> StreamingQuery:
    """Running total per (province, nu) of good feed lines; each micro-batch
    hands the keys it changed, with their totals so far, to ``on_changes``.
    With ``on_error='fail'`` a bad line ends the query.

    A streaming aggregation in update mode: partial counts before the
    shuffle, one long of state per key, checkpointed.
    """
    totals = D.parse_delimited(lines, on_error=on_error).groupBy("province", "nu").agg(
        F.count(F.lit(1)).alias("counts"))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(on_changes))
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, available_now, processing_time).start()


def start_quarantine(lines: DataFrame, checkpoint: str, path: str,
                     available_now: bool = True, processing_time: str | None = None
                     ) -> StreamingQuery:
    """Append the bad feed lines, raw text kept, to a Parquet table
    (exactly once, through the file sink's commit log)."""
    bad = D.rejected_delimited_lines(lines)
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return apply_trigger(writer, available_now, processing_time).start()


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows per (province, nu) within one task's share of a micro-batch,
    summed batch by batch so only the per-key counts are held."""
    total = None
    for batch in batches:
        if batch.empty:
            continue
        counted = batch.groupby(["province", "nu"], dropna=False, sort=False).size()
        total = counted if total is None else total.add(counted, fill_value=0)
    if total is None:
        return
    out = total.reset_index(name="n")
    out["nu"] = out["nu"].astype("int32")
    out["n"] = out["n"].astype("int64")
    yield out


def _advance(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the key's new rows after its total so far, as ranges."""
    before = state.get[0] if state.exists else 0
    added = int(sum(int(p["n"].sum()) for p in pdfs))
    state.update((before + added,))
    yield pd.DataFrame({"province": [key[0]], "nu": [key[1]],
                        "lo": [before + 1], "n": [added]})


def running_totals_stream(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every intermediate total 1, 2, ..., n per (province, nu), each once,
    whatever the batching: (province, nu, counts) rows to append.

    Each task first counts its rows per key; the per-key state then hands
    out the next range of numbers; ranges are cut into chunks and spread
    over tasks before being expanded, so no key is expanded in one task.
    """
    good = D.parse_delimited(lines, on_error="drop").select("province", "nu")
    partial = good.mapInPandas(_partial_counts, f"{KEY_SCHEMA}, n long")
    ranges = partial.groupBy("province", "nu").applyInPandasWithState(
        _advance,
        outputStructType=f"{KEY_SCHEMA}, lo long, n long",
        stateStructType="total long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    pieces = ranges.select(
        "province", "nu", "lo", "n",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("n") - 1) / F.lit(chunk)).cast("long"))).alias("piece"))
    pieces = pieces.repartition("province", "nu", "piece")
    first = F.col("lo") + F.col("piece") * F.lit(chunk)
    last = F.least(F.col("lo") + F.col("n") - 1, first + F.lit(chunk - 1))
    return pieces.select("province", "nu", F.explode(F.sequence(first, last)).alias("counts"))


def start_running_totals(lines: DataFrame, checkpoint: str, path: str,
                         available_now: bool = True, processing_time: str | None = None
                         ) -> StreamingQuery:
    """Append :func:`running_totals_stream` to a Parquet table, exactly once."""
    writer = (running_totals_stream(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return apply_trigger(writer, available_now, processing_time).start()


RUNNING_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("nu", T.IntegerType()),
    T.StructField("counts", T.LongType()),
])
