"""Reports over the source files of projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators.file_licenses import file_licenses
from accesslens.sources.tables import read_source_files


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every source file and the file that names it."""
    return file_licenses(read_source_files(spark, data_dir))
