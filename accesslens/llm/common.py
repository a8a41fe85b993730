"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.session import new_work_dir

BATCH_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few whole texts
    as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared work folder and read back.

    Later steps then neither recompute it nor depend on any one executor."""
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_offset(df: DataFrame, size: Column, order: Sequence[Column], bucket: str,
                   group: Sequence[str] = (), name: str = "offset") -> DataFrame:
    """Add the sum of ``size`` over all rows that come before each row.

    Rows of a group are ordered by ``bucket``, then by ``order``. Sums run
    within one bucket of one group, and a table with one row per bucket
    carries the totals across buckets, so a group of any size is spread over
    many tasks. ``bucket`` and ``group`` columns must not be null; ``df`` is
    read twice."""
    keys = [*group, bucket]
    earlier = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(size).alias("_total"))
    before = totals.select(*keys, F.coalesce(F.sum("_total").over(
        Window.partitionBy(*group).orderBy(bucket).rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum(size).over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)), F.lit(0))
    return (df.withColumn("_within", within).join(before, keys)
            .withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_before", "_within"))
