"""Distinct counts with bounded error and small state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 kept hashes: exact up to that many values, about 0.8% off beyond.
LOG_ENTRIES = 14


def distinct_estimates(df: DataFrame, keys: list[str], col: str, out: str,
                       log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Per ``keys``: the number of distinct non-null ``col`` values.

    Each group has one theta sketch, merged across tasks in a single pass over
    the rows, so a group of any size costs each task a few kilobytes."""
    # Hashed first, since the sketch itself passes over empty strings.
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    sketch = F.theta_sketch_agg(value, log_entries)
    return df.groupBy(*keys).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))
