"""Token ids on disk: frequency ranks in whole bytes, lengths kept apart.

A token table holds one row per document, in key order or in a given one. Ids are replaced by
their frequency rank in the corpus, so common tokens need one byte. Each rank
is stored in 1 to 4 little-endian bytes (``data``); the byte counts, two bits
each, are packed four to a byte (``control``). With the lengths apart from the
data, numpy decodes a whole document by table lookup, without a loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import running_offset, slices, written
from accesslens.llm.tokenizer import Vocabulary, id_bytes
from accesslens.session import new_work_dir

# The four lengths that each control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
# The bits that numbers of 0 to 4 bytes use.
USED = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    longer = []
    for i in (1, 2, 3):
        if len(more := np.flatnonzero(ranks >> np.uint32(8 * i))):
            codes[more] = i
            longer.append((i, more))
    ends = np.cumsum(codes[:len(ranks)], dtype=np.int64) + np.arange(1, len(ranks) + 1)
    starts = ends - codes[:len(ranks)] - 1
    data = np.empty(ends[-1] if len(ranks) else 0, np.uint8)
    data[starts] = ranks.astype(np.uint8)
    for i, more in longer:
        data[starts[more] + i] = (ranks[more] >> np.uint32(8 * i)).astype(np.uint8)
    quads = codes.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` was given: lengths by table lookup,
    then four bytes from each start, of which the length says how many count."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    at_each_byte = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return at_each_byte[starts] & USED[lengths]


def _token_ids(docs: DataFrame, vocabulary, place: Column, key: str, text: str, end_id: int, kind: str) -> DataFrame:
    """``key``, ``ids``, as plain numbers of the numpy type ``kind``, and ``place``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        ids_of, end = words.piece_ids.__getitem__, id_bytes([end_id])
        for batch in slices(batches):
            ids = []
            for value in batch.column(1).to_pylist():
                pieces = words.split(value or "")
                found = id_bytes(words.encode(value or "")) if pieces is None else b"".join(map(ids_of, pieces))
                ids.append(np.frombuffer(found + end, "<u4").astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)],
                                             ["key", "ids", "place"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), place.alias("place"))
    kinds = {name: narrow.schema[name].dataType.simpleString() for name in ("key", "place")}
    return narrow.mapInArrow(encode, f"key {kinds['key']}, ids binary, place {kinds['place']}")


def _count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs: one partial count per task and id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for batch in slices(batches):
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            found = np.bincount(ids, minlength=len(totals))
            found[:len(totals)] += totals
            totals = found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "n"])

    return (tokens.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, path: str,
                      key: str = "doc_id", text: str = "text", end_id: int = 0, order: Column | None = None) -> None:
    """Encode every whole text and write the token table below ``path``.

    ``end_id`` closes each document. ``path/documents`` has ``shard``, ``row``,
    ``place``, ``key``, ``n_tokens``, ``control`` and ``data``. Documents lie in
    ascending order of ``order``, a column of ``docs`` kept as ``place``, or else
    of their keys, nulls first. ``path/ranks`` lists the id of every rank. A null text counts
    as an empty one and has the end id alone; repeated keys stay separate; an
    empty table gives an empty one. Other columns are ignored."""
    words = Vocabulary(tokenizer_path)
    kind = "<u2" if max(words.size, end_id + 1) <= 1 << 16 else "<u4"
    vocabulary = spark.sparkContext.broadcast(words)
    place = F.lit(0) if order is None else order
    tokens = _token_ids(docs, vocabulary, place, key, text, end_id, kind).withColumn("row", F.monotonically_increasing_id())
    tokens = written(spark, tokens, "token_ids")

    # At most one row per vocabulary entry, so the ranks fit every worker.
    by_rank = [row.id for row in _count_ids(tokens, kind).orderBy(F.desc("n"), "id").select("id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = spark.sparkContext.broadcast(rank_of)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [np.frombuffer(value, kind) for value in batch.column(1).to_pylist()]
            packed = [encode_ranks(ranks.value[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), batch.column(2), batch.column(0), pa.array(list(map(len, ids)), pa.int64()),
                 pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                ["row", "place", "key", "n_tokens", "control", "data"])

    kinds = {name: tokens.schema[name].dataType.simpleString() for name in ("key", "place")}
    # The sort key is read from the table alone: sampling it for the ranges
    # must not run the encoding twice.
    (tokens.repartitionByRange("place", "key", "row").sortWithinPartitions("place", "key", "row")
     .mapInArrow(rank, f"row long, place {kinds['place']}, key {kinds['key']}, n_tokens long, control binary, data binary")
     .select(F.spark_partition_id().alias("shard"), "row", "place", "key", "n_tokens", "control", "data")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: ``shard``, ``row``, ``place``, ``key``,
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    table = spark.read.parquet(f"{path}/documents")
    by_rank = spark.sparkContext.broadcast(np.array(
        [row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = zip(*(batch.column(i).to_pylist() for i in (4, 5, 6)), strict=True)
            ids = [by_rank.value[decode_ranks(c, d, n)].tobytes() for n, c, d in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(ids, pa.binary())],
                                             [*batch.schema.names[:5], "ids"])

    kinds = {name: table.schema[name].dataType.simpleString() for name in ("key", "place")}
    return table.select("shard", "row", "place", "key", "n_tokens", "control", "data").mapInArrow(
        decode, f"shard int, row long, place {kinds['place']}, key {kinds['key']}, n_tokens long, ids binary")


def token_digest(spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                 text: str = "text", end_id: int = 0, order: Column | None = None) -> DataFrame:
    """Write a token table in the work folder, read it back and return per
    document the key, ``start``, ``n_tokens`` and ``ids_crc32``, the unsigned
    crc32 of its ids."""
    path = new_work_dir(spark, "token_files", keep=True)
    write_token_files(spark, docs, tokenizer_path, path, key, text, end_id, order)
    digest = written(spark, read_token_files(spark, path).select(
        "shard", "row", "place", "key", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token_digest")
    placed = running_offset(digest, F.col("n_tokens"), [F.col("place"), F.col("key"), F.col("row")], "shard", name="start")
    return placed.select(F.col("key").alias(key), "start", "n_tokens", "ids_crc32")
