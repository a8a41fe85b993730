"""Streaming forms of the report jobs.

Log reports run as two chained queries, so that every line is parsed exactly
once:

1. the parse stage reads arriving log files and appends each parsed line to
   a Parquet table partitioned by status, through the file sink's commit
   log (exactly once); the ``status=bad`` part, raw text kept, is the
   quarantine;
2. the report stage streams that table's committed files, keeps a running
   total per key for ok lines (no watermark: nothing is ever late) and hands
   each micro-batch's changed totals to a sink.

With ``available_now`` the stages process what has arrived and stop, which is
the one-shot batch form with equal totals; otherwise they run on, every
``processing_time`` if that is given. Both resume from their checkpoints when
started again. Every job returns its query handles, to wait for or to stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.render import access_record
from accesslens.operators import counts as C
from accesslens.operators import geo as G
from accesslens.operators import parse as P
from accesslens.schema import EVENT_SCHEMA, LOG_LINE_SCHEMA
from accesslens.sinks import kv_hash as H
from accesslens.sinks import sql_table as Q
from accesslens.sinks.text import tuple_lines, write_lines
from accesslens.sources.text import stream_lines
from accesslens.streaming import feed as D
from accesslens.streaming.batches import accumulate, stored_once
from accesslens.streaming.sinks import apply_trigger, hash_writer, upsert_writer

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("arrived_at", T.TimestampType()), T.StructField("value", T.StringType())]
    + list(EVENT_SCHEMA.fields)
    + [T.StructField("has_product", T.BooleanType()), T.StructField("status", T.StringType())])


def log_stream(spark: SparkSession, folder: str, fmt: str = "text",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving log files as (file_name, line_no, arrived_at, value): text files
    give their path and time and no line number; Parquet files carry all."""
    if fmt == "text":
        lines = stream_lines(spark, folder, max_files_per_trigger, with_file=True)
        return lines.select(F.col("source_file").alias("file_name"),
                            F.lit(None).cast("long").alias("line_no"), "arrived_at", "value")
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select("file_name", "line_no", "arrived_at", "value")


def start_parse_stage(lines: DataFrame, checkpoint: str, parsed_path: str,
                      available_now: bool = True, processing_time: str | None = None
                      ) -> StreamingQuery:
    """Parse each line once and append it, by status, to ``parsed_path``.
    Blank lines are dropped; bad lines keep their raw text."""
    parsed = P.parse_access(lines, keep=("file_name", "line_no", "arrived_at", "value"), with_product_flag=True)
    kept = parsed.where(F.col("status") != P.STATUS_BLANK).withColumn(
        "value", F.when(F.col("status") == P.STATUS_BAD, F.col("value"))).select(*PARSED_SCHEMA.names)
    writer = (kept.writeStream.format("parquet").outputMode("append")
              .partitionBy("status")
              .option("checkpointLocation", checkpoint).option("path", parsed_path))
    return apply_trigger(writer, available_now, processing_time).start()


def parsed_events(spark: SparkSession, parsed_path: str) -> DataFrame:
    """Stream of the ok events committed by the parse stage."""
    return (spark.readStream.schema(PARSED_SCHEMA).parquet(parsed_path)
            .where(F.col("status") == P.STATUS_OK))


def quarantined(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The bad lines set aside by the parse stage (batch read)."""
    return (spark.read.schema(PARSED_SCHEMA).parquet(parsed_path)
            .where(F.col("status") == P.STATUS_BAD).select("file_name", "line_no", "value"))


def start_report_stage(events: DataFrame, dims: list[str], checkpoint: str,
                       on_changes: Callable[[DataFrame, int], None],
                       startup_only: bool = True, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Running event totals per ``dims`` + ``nu`` (startup events only, or
    all ok events); changed totals go to ``on_changes`` every micro-batch."""
    rows = P.only_event(events) if startup_only else events
    totals = rows.groupBy(*dims, "nu").agg(F.count(F.lit(1)).alias("counts"))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(on_changes))
    return apply_trigger(writer, available_now, processing_time).start()


def text_lines_writer(path: str, cols: list[str]) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's changed totals as ``(a,b,c)`` lines under
    ``path/epoch=N``; a replayed batch rewrites its own folder. Read back
    after the last batch, the lines hold every key's final total."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_lines(tuple_lines(batch, cols), f"{path}/epoch={epoch_id}")

    return write


def running_lines_writer(path: str, totals_path: str, cols: list[str]) -> Callable[[DataFrame, int], None]:
    """Write every intermediate total of each key as ``(a,b,k)`` lines under
    ``path/epoch=N``: a batch goes on counting where the one before it ended,
    and a replayed batch rewrites its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        added = accumulate(C.count_by(batch, *cols), totals_path, epoch_id)
        lines = C.expand_running_totals(added, cols, "added", start_col="before")
        write_lines(tuple_lines(lines, [*cols, "counts"]), f"{path}/epoch={epoch_id}")

    return write


def _run_parse(spark: SparkSession, input_folder: str, work: str, input_format: str,
               max_files_per_trigger: int | None, available_now: bool,
               processing_time: str | None) -> StreamingQuery:
    query = start_parse_stage(
        log_stream(spark, input_folder, input_format, max_files_per_trigger),
        f"{work}/checkpoint_parse", f"{work}/parsed", available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def run_log_report(spark: SparkSession, input_folder: str, work: str, dims: list[str],
                   on_changes: Callable[[DataFrame, int], None], startup_only: bool = True,
                   input_format: str = "text", available_now: bool = True,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None
                   ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the parse and report stages of one report under ``work``
    (checkpoints and the parsed table live there). With ``available_now``
    the stages run one after the other to completion."""
    parse_q = _run_parse(spark, input_folder, work, input_format, max_files_per_trigger,
                         available_now, processing_time)
    report_q = start_report_stage(parsed_events(spark, f"{work}/parsed"), dims,
                                  f"{work}/checkpoint_{'_'.join(dims) or 'nu'}", on_changes,
                                  startup_only, available_now, processing_time)
    if available_now:
        report_q.awaitTermination()
    return parse_q, report_q


def new_user_report_stream(spark: SparkSession, input_folder: str, output_path: str,
                           work: str, **kw) -> tuple[StreamingQuery, StreamingQuery]:
    """Startup events per nu, as ``(nu,counts)`` text lines."""
    return run_log_report(spark, input_folder, work, [],
                          text_lines_writer(output_path, ["nu", "counts"]), startup_only=True, **kw)


def version_report_stream(spark: SparkSession, input_folder: str, output_path: str,
                          work: str, **kw) -> tuple[StreamingQuery, StreamingQuery]:
    """All ok events per (version, nu), as ``(version,nu,counts)`` lines."""
    return run_log_report(spark, input_folder, work, ["version"],
                          text_lines_writer(output_path, ["version", "nu", "counts"]),
                          startup_only=False, **kw)


def os_report_stream(spark: SparkSession, input_folder: str, client_factory: Callable,
                     work: str, hash_name: str = H.HASH_NAME, **kw) -> tuple[StreamingQuery, StreamingQuery]:
    """Startup events per (os, nu), kept in a key-value hash."""
    return run_log_report(spark, input_folder, work, ["os"],
                          hash_writer(client_factory, "os", hash_name), startup_only=True, **kw)


def current_replies(replies: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    """The reply lookup as of now. A function is called for every batch, so a
    long-running job sees replies that were recorded after it started."""
    return G.reply_lookup(replies() if callable(replies) else replies)


def province_report_stream(spark: SparkSession, input_folder: str,
                           replies: DataFrame | Callable[[], DataFrame], connect: Callable,
                           table: str, work: str, null_safe_eq: str = Q.NULL_SAFE_EQ, param: str = "?",
                           input_format: str = "text", available_now: bool = True,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None,
                           at_arrival: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Startup events geolocated through recorded replies, per (province, nu),
    upserted into a SQL table.

    Each batch is located by the replies recorded when it runs (see
    :func:`current_replies`). With ``at_arrival`` each event is located by the
    newest reply fetched before its own file arrived, so the result does not
    depend on when the job runs. Later replies move no event in either case: the
    located counts of a batch are stored before they are published, and a batch
    that runs again after a failure publishes those."""
    parse_q = _run_parse(spark, input_folder, work, input_format, max_files_per_trigger,
                         available_now, processing_time)
    upsert = upsert_writer(connect, table, ["province", "nu"], ["counts"], null_safe_eq, param)
    on = ("ip", "arrived_at") if at_arrival else ("ip",)

    def located(batch: DataFrame) -> DataFrame:
        alike = C.count_by(batch, *on, "province", "nu")
        if at_arrival:
            lookup = G.reply_lookup_at_arrival(alike, replies() if callable(replies) else replies)
        else:
            lookup = current_replies(replies)
        return G.enrich_from_replies(alike, lookup, on).groupBy("province", "nu").agg(F.sum("counts").alias("counts"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        counts = stored_once(spark, lambda: located(batch), f"{work}/located_counts", epoch_id)
        changed = accumulate(counts, f"{work}/province_counts", epoch_id)
        upsert(changed.select("province", "nu", (F.col("before") + F.col("added")).alias("counts")), epoch_id)

    events = P.only_event(parsed_events(spark, f"{work}/parsed"))
    writer = events.writeStream.option("checkpointLocation", f"{work}/checkpoint_province").foreachBatch(write)
    query = apply_trigger(writer, available_now, processing_time).start()
    if available_now:
        query.awaitTermination()
    return parse_q, query


def console_reports_stream(spark: SparkSession, input_folder: str, output_path: str, work: str,
                           input_format: str = "text", available_now: bool = True,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None
                           ) -> list[StreamingQuery]:
    """Every intermediate total of the new-user and version reports as text
    lines, below ``output_path/report=nu`` and ``output_path/report=version``.

    Both reports read the lines that one parse stage stored; bad lines stay in
    its quarantine. After a restart the totals go on from where they were."""
    queries = [_run_parse(spark, input_folder, work, input_format, max_files_per_trigger,
                          available_now, processing_time)]
    events = parsed_events(spark, f"{work}/parsed")
    for report, rows, cols in (("nu", P.only_event(events), ["nu"]), ("version", events, ["version", "nu"])):
        write = running_lines_writer(f"{output_path}/report={report}", f"{work}/totals_{report}", cols)
        writer = rows.writeStream.option("checkpointLocation", f"{work}/checkpoint_{report}").foreachBatch(write)
        queries.append(apply_trigger(writer, available_now, processing_time).start())
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


def enriched_feed_stream(spark: SparkSession, input_folder: str,
                         replies: DataFrame | Callable[[], DataFrame], output_path: str, work: str,
                         input_format: str = "text", available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Every ok startup event, located by the replies recorded when its batch
    runs, as one ``Access{...}`` text line under ``output_path/epoch=N``. A
    replayed batch rewrites its own folder."""
    parse_q = _run_parse(spark, input_folder, work, input_format, max_files_per_trigger,
                         available_now, processing_time)

    def write(batch: DataFrame, epoch_id: int) -> None:
        located = G.enrich_from_replies(batch, current_replies(replies))
        write_lines(located.select(access_record(F.col("has_product")).alias("value")), f"{output_path}/epoch={epoch_id}")

    events = P.only_event(parsed_events(spark, f"{work}/parsed"))
    writer = events.writeStream.option("checkpointLocation", f"{work}/checkpoint_feed").foreachBatch(write)
    query = apply_trigger(writer, available_now, processing_time).start()
    if available_now:
        query.awaitTermination()
    return parse_q, query


def live_province_report_stream(lines: DataFrame, connect: Callable, table: str, work: str,
                                on_error: str = "fail", null_safe_eq: str = Q.NULL_SAFE_EQ,
                                param: str = "?", available_now: bool = True,
                                processing_time: str | None = None) -> list[StreamingQuery]:
    """The live ``province,nu`` feed counted per (province, nu) and upserted into
    a SQL table. By default a bad line ends the job with an error that shows it;
    with ``on_error='drop'`` bad lines are set aside under ``work/quarantine``."""
    queries = []
    if on_error == "drop":
        queries.append(D.start_quarantine(lines, f"{work}/checkpoint_bad", f"{work}/quarantine",
                                          available_now, processing_time))
    sink = upsert_writer(connect, table, ["province", "nu"], ["counts"], null_safe_eq, param)
    queries.append(D.start_keyed_count(lines, f"{work}/checkpoint", sink, available_now,
                                       processing_time, on_error=on_error))
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries
