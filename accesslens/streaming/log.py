"""Streaming jobs over the arriving access log.

The log arrives as files in a watched folder: plain text (one record per
line) or Parquet files of lines that carry ``file_name``, ``line_no`` and
``arrived_at``. The file source lists each file once and remembers it in
the checkpoint, so a restart neither skips nor rereads a file. Nothing has a
watermark: no event or line is dropped as late, however old it is.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import geo as G
from accesslens.operators import parse as P
from accesslens.schema import EVENT_SCHEMA, LOG_LINE_SCHEMA
from accesslens.streaming.sinks import apply_trigger


def stream_log_files(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of log lines from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_keyed_totals(events: DataFrame, dims: list[str], checkpoint: str,
                       on_changes: Callable[[DataFrame, int], None],
                       available_now: bool = True, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Running event count per ``dims``; each micro-batch hands its changed
    totals to ``on_changes``. Update mode, no watermark, checkpointed."""
    totals = events.groupBy(*dims).agg(F.count(F.lit(1)).alias("counts"))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(on_changes))
    return apply_trigger(writer, available_now, processing_time).start()


def version_totals(lines: DataFrame) -> DataFrame:
    """Ok events of a line stream, ready for per-(version, nu) totals."""
    return P.ok_events(lines, keep=()).select("version", "nu")


def startup_totals_input(lines: DataFrame, dims: list[str]) -> DataFrame:
    return P.startup_events(lines, keep=()).select(*dims, "nu")


def geo_enriched_stream(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Startup events of a line stream with province and city from the
    recorded replies, a stream-static join: the lookup is a static table
    keyed by address, so the stream keeps no state about addresses. Every
    micro-batch joins the lookup anew, so it is shuffled between the tasks and
    never collected to be broadcast."""
    events = P.startup_events(lines, keep=("file_name", "line_no"))
    return G.enrich_from_replies(events, lookup.hint("merge")).select(
        "file_name", "line_no", "ip", "nu", "province", "city")


def start_append(df: DataFrame, checkpoint: str, path: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once (file sink log)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return apply_trigger(writer, available_now, processing_time).start()


INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("value", T.StringType())] + list(EVENT_SCHEMA.fields)
    + [T.StructField("arrival_date", T.DateType()), T.StructField("status", T.StringType()),
       T.StructField("epoch", T.LongType())])


def _ingested(spark: SparkSession, path: str, days: list[datetime.date | None]) -> DataFrame | None:
    """What is stored below ``path`` for these arrival days, or None if nothing
    is. The files of other days are not even listed."""
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if day is None else str(day) for day in days)
    try:
        return (spark.read.schema(INGESTED_SCHEMA).option("basePath", path)
                .parquet(f"{path}/arrival_date={{{names}}}"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def not_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``lines`` that ``stored`` lacks. Its size in files says little about
    that of its two key columns, so it is not left to Spark to broadcast them."""
    keys = ["file_name", "line_no"]
    return lines.join(stored.select(*keys).hint("merge"), keys, "left_anti")


def ingest_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that stores each log line once.

    Lines are known by (file_name, line_no). Copies of a line share its
    arrival time, so the table is partitioned by arrival day and a batch is
    compared only with what is stored for its own days, however late it comes.
    Ok and bad lines lie in partitions of their own; bad ones keep their text.
    A replayed batch ignores what it stored before and replaces it."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = (batch.dropDuplicates(["file_name", "line_no"])
                 .withColumn("arrival_date", P.utc_date(F.col("arrived_at"))))
        days = [row[0] for row in batch.select(P.utc_date(F.col("arrived_at"))).distinct().collect()]
        stored = _ingested(spark, path, days)
        if stored is not None:
            lines = not_stored(lines, stored.where(F.col("epoch") != epoch_id))
        parsed = P.parse_access(lines, keep=("file_name", "line_no", "value", "arrival_date"))
        (parsed.where(F.col("status") != P.STATUS_BLANK)
         .withColumn("value", F.when(F.col("status") == P.STATUS_BAD, F.col("value")))
         .withColumn("epoch", F.lit(epoch_id).cast("long")).select(*INGESTED_SCHEMA.names)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("arrival_date", "status", "epoch").parquet(path))

    return write


def start_ingest(lines: DataFrame, checkpoint: str, path: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Ingest a line stream exactly once per line: redelivered copies dropped,
    each line parsed once, bad lines set aside."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(ingest_writer(path)))
    return apply_trigger(writer, available_now, processing_time).start()


def ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """The typed ok events that :func:`start_ingest` stored."""
    return (spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("status") == P.STATUS_OK)
            .select("file_name", "line_no", *P.EVENT_COLUMNS))


def ingest_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The bad lines, with their text, that :func:`start_ingest` set aside."""
    return (spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("status") == P.STATUS_BAD)
            .select("file_name", "line_no", "value"))
