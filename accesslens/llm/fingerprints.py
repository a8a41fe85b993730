"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the ``SKETCH_SIZE`` least distinct hashes of a text's shingles.
Fingerprints of parts merge into that of the whole. From two of them follow
the resemblance and containment of the texts, from one the number of distinct
shingles. As a column it is a string, the base64 of 6-byte hashes in order."""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import slices

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48
# Merging by group: tasks that share a group, and groups that a task holds at once.
MERGE_PARTS = 256
MERGE_GROUPS = 100_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of every run of ``words`` words; a shorter text is one shingle,
    a text without words has none."""
    found = text.split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    total = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        total = (total ^ each[i:i + len(total)]) * _MULTIPLIER
        total ^= total >> np.uint64(32)
    return total >> np.uint64(64 - HASH_BITS)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> np.ndarray:
    """The least ``size`` distinct shingle hashes, ascending. A null text has
    the empty fingerprint, like an empty one."""
    return np.unique(shingle_hashes(text or "", words))[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of all distinct shingles that both texts have; 1 for two
    texts without any."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, True), union, True).sum() / len(union))


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles, exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0 ** HASH_BITS / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's distinct shingles that the second has."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def to_string(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_string(value: str) -> np.ndarray:
    parts = np.frombuffer(base64.b64decode(value), np.uint8).reshape(-1, 6)
    return np.pad(parts, ((0, 0), (2, 0))).view(">u8").reshape(-1).astype(np.uint64)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``fingerprint`` of every whole text, one row per input row.
    Other columns are ignored."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [to_string(fingerprint(x)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(sketch, f"key {kind}, fingerprint string").withColumnRenamed("key", key))


def merge_fingerprints(parts: DataFrame, group: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint for all rows of each ``group``, null being a group too.

    Each task first merges what it holds of a group, then ``MERGE_PARTS`` tasks
    merge those results, and one task the at most so many fingerprints left of
    each group. So a group may hold most of the rows."""
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        types = None
        for batch in batches:
            types = batch.schema.types[0]
            for name, value in zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True):
                merged[name] = merge(merged.get(name, np.empty(0, np.uint64)), from_string(value or ""))
            if len(merged) > MERGE_GROUPS:
                yield _merged_batch(merged, types)
                merged = {}
        if merged:
            yield _merged_batch(merged, types)

    kind = parts.schema[group].dataType.simpleString()
    schema = f"name {kind}, part string"
    by_task = parts.select(F.col(group).alias("name"), F.col(column).alias("part")).mapInArrow(least, schema)
    by_share = (by_task.withColumn("share", F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS)))
                .repartition("name", "share").sortWithinPartitions("name").mapInArrow(least, schema))
    return (by_share.groupBy("name").applyInArrow(
        lambda table: pa.Table.from_batches(list(least(table.combine_chunks().to_batches()))), schema)
        .select(F.col("name").alias(group), F.col("part").alias(column)))


def _merged_batch(merged: dict, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(merged), kind), pa.array([to_string(x) for x in merged.values()], pa.string())], ["name", "part"])


def _order(key, tie) -> tuple:
    return key is not None, key, tie


def compare_with_edits(spark: SparkSession, docs: DataFrame, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Measure fingerprints against edits of known size.

    A text's edited form has its last half replaced by the start of the next
    document's text, in ascending key order (nulls first, equal keys by text;
    the first follows the last). Returns per row the key, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the resemblance to the edited and to the next text. An
    empty table gives no rows; other columns are ignored.

    Texts are shuffled once, in key ranges; the first row of each range also
    goes to the range before it, so neighbours always meet in one task."""
    kind = docs.schema[key].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))
    firsts = (rows.select("key", "tie").repartitionByRange(4 * parts, "key", "tie")
              .groupBy(F.spark_partition_id())
              .agg(F.min(F.struct(F.col("key").isNotNull().alias("known"), "key", "tie")).alias("first")))
    starts = sorted(_order(row.first_key, row.first_tie) for row in firsts.select(
        F.col("first.key").alias("first_key"), F.col("first.tie").alias("first_tie")).collect())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {start: i for i, start in enumerate(starts)}
        for batch in batches:
            places = [_order(*x) for x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            own = [(i, bisect_right(starts, place) - 1, False) for i, place in enumerate(places)]
            copies = [(i, (first[place] - 1) % len(starts), True)
                      for i, place in enumerate(places) if place in first]
            take, part, copy = zip(*own, *copies, strict=True) if own else ((), (), ())
            dealt = batch.take(pa.array(take, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(copy, pa.bool_()), *dealt.columns],
                ["part", "copy", "key", "tie", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            out = []
            for part, copy, name, value in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True):
                value = value or ""
                now = part, copy, name, value, fingerprint(value)
                if held and held[0] == part and not held[1]:
                    _, _, name, old, sketch = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + value[:half]
                    changed = fingerprint(edited)
                    out.append((name, len(old), hashlib.sha256(edited.encode()).hexdigest(), to_string(sketch),
                                to_string(changed), resemblance(sketch, changed), resemblance(sketch, now[4])))
                held = now
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), [
                        batch.schema.types[2], pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2], strict=True)],
                    ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (rows.mapInArrow(deal, f"part int, copy boolean, key {kind}, tie long, text string")
            .repartition(parts, "part").sortWithinPartitions("part", "copy", "key", "tie")
            .mapInArrow(compare, f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                        "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("key", key))
