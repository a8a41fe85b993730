"""Exact token counts per document, by two lookups on the map side."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import slices, written
from accesslens.llm.tokenizer import LONGEST_PIECE, PreTokenCache, Vocabulary

TOKEN_LIMIT = 1024
# A pre-token is frequent if it is at least this part of all: one in so many.
FREQUENT_PIECES = 200_000
# Pre-tokens that a task counts at once; beyond it the rarest are sent on early.
COUNTED_PIECES = 500_000


def frequent_lengths(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                     limit: int = FREQUENT_PIECES) -> dict[str, int]:
    """Token counts of the commonest pre-tokens of all texts: of those that make up
    one in ``limit`` of all or more, so there are ``limit`` at most.

    Every task counts the pre-tokens of its own texts and sends on one row for
    each that occurs again. Longer ones than a cache keeps are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(pieces: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array([seen.pop(x) for x in pieces], pa.int64())],
                                              ["piece", "n"])

        seen: Counter = Counter()
        for batch in slices(batches):
            for value in batch.column(0).to_pylist():
                seen.update(shared.value.split(value or "") or ())
            if len(seen) > COUNTED_PIECES:
                yield sent([piece for piece, n in seen.items() if n == 1 and len(piece) <= LONGEST_PIECE])
        yield sent([piece for piece, n in seen.items() if n > 1 and len(piece) <= LONGEST_PIECE])

    spark = docs.sparkSession
    counts = written(spark, docs.select(F.col(text).alias("text")).mapInArrow(count, "piece string, n long")
                     .groupBy("piece").agg(F.sum("n").alias("n")), "piece_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * limit >= total).select("piece").collect()
    return {row["piece"]: vocabulary.piece_lengths[row["piece"]] for row in found}


class FrequentLengths(dict):
    """The broadcast table; what it lacks comes from the worker's own cache."""

    rare: PreTokenCache

    def __missing__(self, piece: str) -> int:
        return self.rare[piece]


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, key: str = "doc_id",
                 text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    Pre-token lengths come from a small table of frequent ones, broadcast to
    all workers, then from each worker's own cache. The texts' own pre-tokens are
    never shuffled.

    Returns one row per input row: the key, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit``. A null text counts as an empty one (0, 0, false), a
    null key stays null, repeated rows each get their row, and an empty table
    gives none. Other columns are ignored."""
    vocabulary = Vocabulary(tokenizer_path)
    shared = spark.sparkContext.broadcast((vocabulary, FrequentLengths(frequent_lengths(docs, vocabulary, text))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, frequent = shared.value
        frequent.rare = vocabulary.piece_lengths
        length = frequent.__getitem__
        for batch in slices(batches):
            n_bytes, n_tokens = [], []
            for value in batch.column(1).to_pylist():
                value = value or ""
                pieces = vocabulary.split(value)
                n_bytes.append(len(value.encode()))
                n_tokens.append(len(vocabulary.encode(value)) if pieces is None else sum(map(length, pieces)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
