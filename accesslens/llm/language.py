"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to ``MAX_ORDER`` bytes long, holds
how often each byte followed. The code length of a word is what an arithmetic
coder would need with these frozen counts: a byte not seen in a context costs an
escape and is tried in the next shorter one. The language with the shortest
code for a whole text wins. Contexts start anew at each word, so a word's code
lengths are computed once per worker and looked up after that."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import slices

MAX_ORDER = 3
DOCS_PER_LANGUAGE = 500
CACHED_WORDS = 300_000
# A code that is longer than the text itself explains nothing.
MAX_BITS = 8.0
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


def _framed(word: str) -> bytes:
    """A word's bytes between spaces: its first byte has a space as context."""
    return b" " + word.encode() + b" "


def count_contexts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``gram`` and ``n``: how often a byte followed a context of up to
    ``MAX_ORDER`` bytes, the gram being context and byte together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words: dict[str, Counter] = {}
            for name, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words.setdefault(name, Counter()).update(_WORD.findall(value.lower()))
            for name, seen in words.items():
                grams: Counter = Counter()
                for word, n in seen.items():
                    framed = _framed(word)
                    for end in range(2, len(framed) + 1):
                        for start in range(max(0, end - MAX_ORDER - 1), end):
                            grams[framed[start:end]] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(list(grams), pa.binary()),
                     pa.array(list(grams.values()), pa.int64())], ["lang", "gram", "n"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return (rows.mapInArrow(count, "lang string, gram binary, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Frozen context trees of all languages, side by side in arrays."""

    def __init__(self, counts: list[tuple[str, bytes, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        grams: dict[bytes, np.ndarray] = {}
        total: dict[bytes, np.ndarray] = {}
        kinds: dict[bytes, np.ndarray] = {}
        for lang, gram, n in counts:
            for table, entry, add in ((grams, gram, n), (total, gram[:-1], n), (kinds, gram[:-1], 1)):
                if entry not in table:
                    table[entry] = np.zeros(len(self.languages))
                table[entry][column[lang]] += add
        # Bits for "not in this context"; none where a language lacks the context.
        self.escape = {context: np.where(total[context] > 0, np.log2(
            (total[context] + kinds[context]).clip(1) / kinds[context].clip(1)), 0.0) for context in total}
        self.bits: dict[bytes, np.ndarray] = {b"": np.full(len(self.languages), 8.0)}
        for gram in sorted(grams, key=len):
            context, n = gram[:-1], grams[gram]
            coded = np.log2((total[context] + kinds[context]).clip(1) / n.clip(0.5))
            self.bits[gram] = np.where(n > 0, coded, self.escape[context] + self.cost(gram[1:]))

    def cost(self, gram: bytes) -> np.ndarray:
        """Bits for the last byte of ``gram`` after the ones before it, per language."""
        bits = 0.0
        while gram not in self.bits:
            bits = bits + self.escape.get(gram[:-1], 0.0)
            gram = gram[1:]
        return bits + self.bits[gram]

    def word_cost(self, word: str) -> np.ndarray:
        framed = _framed(word)
        return sum(self.cost(framed[max(0, end - MAX_ORDER - 1):end]) for end in range(2, len(framed) + 1))


class _WordCosts(dict):
    """Word to its row in ``rows``, the code lengths per language."""

    def __init__(self, trees: ContextTrees):
        super().__init__()
        self.trees, self.rows = trees, np.zeros((1024, len(trees.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[len(self)] = self.trees.word_cost(word)
        self[word] = at = len(self)
        return at


class Identifier:
    """Gives a text its language, the score and the bits per byte of the code.

    The score is the language's share of the likelihood of all, from 0 to 1.
    Texts that are null or without letters, and all texts if no language was
    learned, are ``und`` with score 0 and no bits."""

    def __init__(self, trees: ContextTrees):
        self.trees, self.costs = trees, _WordCosts(trees)

    def __call__(self, text: str | None) -> tuple[str, float, float | None]:
        words = _WORD.findall((text or "").lower())
        # Words may hold number signs such as ½, which are no letters.
        if not self.trees.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0, None
        if len(self.costs) > CACHED_WORDS:
            self.costs = _WordCosts(self.trees)
        at = np.fromiter(map(self.costs.__getitem__, words), np.int64, len(words))
        bits = self.costs.rows[at].sum(axis=0, dtype=np.float64)
        best = int(bits.argmin())
        score = 1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum()
        n_bytes = len(" ".join(words).encode()) + 1
        return self.trees.languages[best], float(score), float(bits[best] / n_bytes)


def identify(spark: SparkSession, docs: DataFrame, trees: ContextTrees, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Per row the key, ``lang_pred``, ``score`` and ``bits_per_byte``, as
    ``Identifier`` gives them. Other columns are ignored."""
    shared = spark.sparkContext.broadcast(Identifier(trees))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = shared.value  # keeps its word costs for the tasks to come
        for batch in slices(batches):
            found = list(map(identifier, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[i] for x in found], t)
                                    for i, t in enumerate((pa.string(), pa.float64(), pa.float64())))],
                ["key", "lang_pred", "score", "bits_per_byte"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(predict, f"key {kind}, lang_pred string, score double, bits_per_byte double")
            .withColumnRenamed("key", key))


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Train on about ``per_language`` documents of every language in ``lang``,
    picked by a hash of the key. Rows without text or language teach nothing."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    shares = {row.lang: per_language / row["count"] for row in rows.groupBy("lang").count().collect()}
    if not shares:
        return ContextTrees([])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1e6 < share)
    return ContextTrees([tuple(row) for row in count_contexts(sample).collect()])


def predict_languages(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                      lang: str = "lang") -> DataFrame:
    """Learn from two thirds of the labelled documents and predict all.

    A document is held out if the crc32 of its key, as text, leaves 1 when
    divided by 3. Returns per row the key, ``held_out``, ``lang_pred``, ``score``
    and ``bits_per_byte``; a null key is not held out."""
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))
    trees = learn_languages(docs.filter(~held_out), key, text, lang)
    return identify(spark, docs, trees, key, text).select(
        key, held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def keep_identified(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang",
                    max_bits: float = MAX_BITS) -> DataFrame:
    """Drop the documents that no learned language explains: those without text
    or letters, and those whose best code needs more than ``max_bits`` bits a
    byte. The languages are learned from the documents themselves; if none has
    a label, all are kept. Every column is kept, whatever its name."""
    trees = learn_languages(docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"),
                                        F.col(lang).alias("lang")), "key")
    if not trees.languages:
        return docs
    shared = spark.sparkContext.broadcast(Identifier(trees))
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = shared.value  # keeps its word costs for the tasks to come
        for batch in slices(batches):
            rates = [identifier(value)[2] for value in batch.column(at).to_pylist()]
            yield batch.filter(pa.array([rate is not None and rate <= max_bits for rate in rates], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
