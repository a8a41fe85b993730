"""Plain-text line sources, batch and streaming.

Lines are read with the one-column text schema, never inferred. The value
is the line exactly as written, without its terminator: no trimming, empty
lines kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import TEXT_SCHEMA


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of every file below ``path``, each file read once.

    With ``with_file`` the source file path is added as ``source_file``.
    """
    df = (spark.read.schema(TEXT_SCHEMA)
          .option("recursiveFileLookup", "true")
          .text(path))
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("source_file"))
    return df


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 with_file: bool = False, **options: str) -> DataFrame:
    """A stream of the lines of files arriving in ``path``.

    The file source records every file it has read in the query's
    checkpoint, so after a restart each file is still read exactly once and
    a failed micro-batch is replayed from the same files. With ``with_file``
    the file's path and time are added as ``source_file`` and ``arrived_at``.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.file_modification_time").alias("arrived_at"))
    return df


def stream_source(spark: SparkSession, fmt: str, schema=None, **options: str) -> DataFrame:
    """A stream from any Spark streaming source (``text``, ``parquet``,
    ``kafka``, ``socket``...). Replayable sources (files, Kafka) give
    exactly-once results after a failure; ``socket`` cannot replay."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
