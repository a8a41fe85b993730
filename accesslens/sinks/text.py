"""Text output of rows, the print form of the console jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.render import from_one_line, one_line, tuple_line


def tuple_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``(a,b,c)`` line per row."""
    return df.select(tuple_line(*[F.col(c) for c in cols]).alias("value"))


def write_lines(lines: DataFrame, path: str, col: str = "value") -> None:
    """Write one text line per row into ``path``, replacing its content. Line
    breaks and backslashes within a value are escaped, see
    :func:`accesslens.functions.render.one_line`."""
    lines.select(one_line(F.col(col)).alias("value")).write.mode("overwrite").text(path)


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """The values that :func:`write_lines` wrote, one row each, as ``line``, with
    the columns of partition folders below ``path``, if any."""
    lines = spark.read.text(path)
    return lines.select(from_one_line(F.col("value")).alias("line"), *[c for c in lines.columns if c != "value"])
