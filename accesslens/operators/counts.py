"""Keyed counts: final totals, running totals and top-k rankings.

All totals are event counts: every row adds one. Grouping compares values
exactly and a NULL value forms its own group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of running totals one output task expands from a group.
DEFAULT_CHUNK = 1_000_000


def count_by(df: DataFrame, *dims: str, name: str = "counts") -> DataFrame:
    """One row per distinct ``dims`` with the number of rows as ``name``.

    Planned as a partial aggregate before the shuffle and a final one after
    it, so a hot key costs one partial row per input partition.
    """
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def expand_running_totals(totals: DataFrame, keys: list[str], count_col: str = "counts",
                          out_col: str = "counts", chunk: int = DEFAULT_CHUNK,
                          start_col: str | None = None) -> DataFrame:
    """For each group with total n, the rows ``keys + [k]`` for k = 1..n.

    The output of a running sum, without caring which row got which number.
    A group of n rows is split into ranges of at most ``chunk`` numbers and
    the ranges are spread over tasks before expansion, so a hot group never
    expands in a single task. With ``start_col``, numbers start after that
    column's value instead of at 1 (for continuing totals).
    """
    start = F.col(start_col) if start_col else F.lit(0)
    n = F.col(count_col)
    pieces = totals.select(
        *keys, start.cast("long").alias("_start"), n.cast("long").alias("_n"),
        F.explode(F.sequence(
            F.lit(0).cast("long"),
            F.floor((n.cast("long") - 1) / F.lit(chunk)).cast("long"),
        )).alias("_piece"),
    ).where(F.col("_n") > 0)
    # With a stated number, adaptive execution does not merge these few small
    # rows into one task that would then produce everything.
    tasks = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartition(tasks, F.col("_piece"), *keys)
    lo = F.col("_start") + F.col("_piece") * F.lit(chunk) + 1
    hi = F.least(F.col("_start") + F.col("_n"), lo + F.lit(chunk - 1))
    return pieces.select(*keys, F.explode(F.sequence(lo, hi)).alias(out_col))


def running_count(df: DataFrame, keys: list[str], order: list[str],
                  out_col: str = "counts", num_ranges: int | None = None) -> DataFrame:
    """Every row with the number of rows of its group up to and including it.

    ``order`` must sort the rows totally, up to rows that are exact copies
    (copies get consecutive numbers in either order). A window over the
    group alone would send a whole group, possibly a third of the data, to
    one task. Instead the rows are range-partitioned on ``order`` into
    ``num_ranges`` slices; each slice numbers its own rows per group, and a
    small table of per-slice group sizes (slices x groups rows) gives each
    slice its offset. Only that small table is ever grouped by key alone.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Finding the ranges reads the rows once more: save them first, so that
    # what produced them (a parse of the log, say) runs once.
    saved = df.checkpoint(eager=True)
    sliced = (saved.repartitionByRange(num_ranges, *order)
              .withColumn("_slice", F.spark_partition_id()))
    local = Window.partitionBy("_slice", *keys).orderBy(*order)
    # Saved once (a reliable checkpoint in the cluster's checkpoint folder):
    # both the slice sizes and the final rows read the same numbering, and a
    # lost executor recomputes nothing upstream of it.
    numbered = sliced.withColumn("_local", F.row_number().over(local)).checkpoint(eager=True)
    sizes = numbered.groupBy("_slice", *keys).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_slice") == F.col("_o_slice")] + [
        F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    joined = numbered.join(offsets, on=cond, how="inner")
    return joined.select(
        *df.columns, (F.col("_local") + F.col("_offset")).alias(out_col))


def top_k(grouped: DataFrame, k: int, by: str, tie_break: str,
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties by ``tie_break`` ascending,
    with their rank 1..k. Planned as a per-partition top-k and a merge of
    those, never a full sort."""
    best = grouped.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col(tie_break).asc())
    return best.withColumn(rank_col, F.row_number().over(w))


def share(part: Column, whole: Column) -> Column:
    return part.cast("double") / whole.cast("double")
