"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import slices, written
from accesslens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PARTS = 6
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Bits of every byte value, least first, and where each byte's counts begin.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACE = np.arange(8) * 256
_LOW_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text: a bit is set if it is set
    in over half of the XXH64 hashes of all word shingles, repeats included.
    A text of fewer words is one shingle; without words the fingerprint is 0."""
    words = _WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1:] or [len(line)]
    counts = np.zeros(8 * 256, np.int64)
    for at in range(0, len(last), 1 << 16):
        spans = zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=8 * 256)
    ones = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, key: str = "doc_id", text: str = "text",
              shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed long, of every row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([simhash(x, shingle_words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        sketch, f"key {kind}, bits long")


def _signed(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value)


def segment_counts(bits: Column) -> Column:
    """The number of set bits in each of 32 segments of two bits, side by side
    in one long. Fingerprints ``d`` bits apart have counts whose differences
    add up to ``d`` at most."""
    high, low = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOW_BITS)), bits.bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def linked_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at most ``max_bits`` apart.

    The segment counts span a grid under Manhattan distance, which never
    exceeds the number of differing bits. Counts within ``max_bits`` of each
    other differ in no more than that many of ``parts`` groups of segments, so
    the pair agrees on some choice of the other groups. Each choice is one
    grid; pairs that share a cell are compared bit by bit. No pair is missed,
    and each comes from the first grid where it meets."""
    edge = [round(32 * i / parts) * 2 for i in range(parts + 1)]
    group = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(parts)]
    masks = [_signed(sum(chosen)) for chosen in combinations(group, parts - max_bits)]
    cells = bits.select("bits", segment_counts(F.col("bits")).alias("counts")).select(
        "bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(m) for m in masks])).alias("grid", "cell"))
    a, b = cells.alias("a"), cells.alias("b")
    differ = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.bits") < F.col("b.bits"))
                  & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
                  & (first == F.col("a.grid"))).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per input row: the key, ``fingerprint`` (16 hex digits) and
    ``component_id``, the least key in its group, itself included. Null, empty
    and blank texts share fingerprint zero. A group's id is null only if all
    its keys are. An empty table gives no rows; other columns are ignored.

    Only distinct fingerprints are compared, so copies cost nothing there."""
    sketches = written(spark, simhashes(docs, key, text, shingle_words), "simhash")
    groups = written(spark, sketches.groupBy("bits").agg(F.min("key").alias("first")), "simhash_groups")
    roots = connected_components(spark, linked_fingerprints(groups, max_bits)).withColumnRenamed("node", "bits")
    rooted = groups.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    # Only groups that some link touches have another root or are one.
    least = (rooted.join(roots.select("root").distinct(), "root", "left_semi")
             .groupBy("root").agg(F.min("first").alias("component")))
    named = rooted.join(least, "root", "left").select(
        "bits", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(named, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the first row of every group of near-duplicates, all columns kept
    whatever their names. Rows are told apart by their place in the table, so
    null and repeated ids do no harm."""
    rows = written(spark, docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                                      F.monotonically_increasing_id().alias("place")), "numbered")
    groups = near_duplicates(spark, rows, "place", "text", shingle_words, max_bits)
    return rows.join(groups.filter("place = component_id"), "place", "left_semi").select("row.*")
