"""Stable assignment of records to weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import running_offset, written

BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins ``key``: each shard draws ``-ln(u) / weight`` from a
    hash of the key and its own number, and the least draw wins.

    A shard wins its weight's share of keys. Adding a shard moves only keys
    that the new one wins; the rest keep their shard. All null keys share one
    shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1.0,) * 8,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every record a shard and a gapless place in it.

    Returns one row per input row: the key, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard``, ``slot`` (from 0 in each shard) and
    ``grown_shard``, the shard after one more of weight 1 is added. The key
    alone decides the shard, so repeated keys stay together; a null text has
    no bytes; an empty table gives no rows. Other columns are ignored.

    Slots are numbered in ``BLOCKS`` blocks per shard, so no task holds a
    whole shard, and rows with one common key are spread by input partition."""
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    narrow = docs.select(
        F.col(key).alias("key"), (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, 1.0]).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.spark_partition_id()), F.lit(BLOCKS)).cast("int").alias("block"))
    placed = running_offset(written(spark, narrow, "shards"), F.lit(1), [F.col("key"), F.col("text_crc32")],
                            "block", ["shard"], "slot")
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")
