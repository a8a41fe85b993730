"""Input-quality reports over raw log lines: copies, status mix, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.parse import STATUS_BAD, STATUS_BLANK, STATUS_OK, event_date, utc_date


def dedupe_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per distinct ``keys``; rows sharing the keys are exact copies,
    so any one is kept. Copies are merged before the shuffle."""
    return lines.dropDuplicates(list(keys))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no) delivered two or more times, with the copies."""
    return (lines.groupBy("file_name", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def line_quality_by_file(parsed: DataFrame) -> DataFrame:
    """Per file: rows, ok, blank, bad, copies (rows minus distinct line
    numbers) and the earliest arrival. ``parsed`` is the output of
    ``parse_access`` keeping file_name, line_no and arrived_at.

    Two aggregation levels, per line then per file, so no file's rows are
    ever collected together.
    """
    per_line = parsed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok"),
        F.count_if(F.col("status") == STATUS_BLANK).alias("blank"),
        F.count_if(F.col("status") == STATUS_BAD).alias("bad"),
        F.min("arrived_at").alias("arrived_at"),
    )
    per_file = per_line.groupBy("file_name").agg(
        F.sum("n").alias("rows"), F.sum("ok").alias("ok"), F.sum("blank").alias("blank"),
        F.sum("bad").alias("bad"), (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return per_file.select(
        "file_name", *[F.col(c).cast("long").alias(c) for c in ("rows", "ok", "blank", "bad", "copies")],
        "arrived_at")


def late_lines(events: DataFrame) -> DataFrame:
    """Events per (event_date, arrival_date) with the lag in days; ``events``
    are ok events keeping ``arrived_at``."""
    dated = events.select(event_date(F.col("time")).alias("event_date"),
                          utc_date(F.col("arrived_at")).alias("arrival_date"))
    return (dated.groupBy("event_date", "arrival_date")
            .agg(F.count(F.lit(1)).alias("events"))
            .withColumn("lag_days", F.datediff("arrival_date", "event_date")))
