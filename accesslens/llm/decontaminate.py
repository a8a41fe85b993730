"""Benchmark decontamination with a suffix automaton of the test items.

The automaton accepts every run of words that occurs in a test item. A text
is streamed through it once; at each word it knows the longest run of item
words that ends there."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accesslens.llm.common import slices, written

WINDOW_WORDS = 13
# A text is contaminated from one hit word in so many.
MIN_SHARE = 20
MAX_WORDS_PER_PASS = 2_000_000
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_IN_TEXT = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def normal_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond
    ASCII, with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


class ItemAutomaton:
    """Generalised suffix automaton over the words of all items.

    State ``s`` stands for the runs of ``length[link[s]] + 1`` to ``length[s]``
    words that end at the same places; ``link`` leads to the next shorter
    ones."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole: dict[int, list[tuple[int, str]]] = {}
        ends = []
        for item, words in items:
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            ends.append((item, path))
        self.items: dict[int, set[str]] = {}
        for item, path in ends:
            if 0 < len(path) < window:
                # Splits made for later items can move a short item's state.
                self.whole.setdefault(self._class_of(path[-1], len(path)), []).append((len(path), item))
            for state in path[window - 1:]:
                self.items.setdefault(self._class_of(state, window), set()).add(item)

    def _new(self, length: int, link: int = 0, edges: dict[bytes, int] | None = None) -> int:
        self.next.append(edges or {})
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        new = -1
        if word not in self.next[last]:
            new = self._new(self.length[last] + 1)
        state = last
        while new >= 0 and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        after = self.next[state][word]
        if self.length[after] != self.length[state] + 1:
            # The longer runs of this state end in fewer places: split it.
            whole, after = after, self._new(self.length[state] + 1, self.link[after], dict(self.next[after]))
            self.link[whole] = after
            while state >= 0 and self.next[state].get(word) == whole:
                self.next[state][word] = after
                state = self.link[state]
        if new < 0:
            return after
        self.link[new] = after
        return new

    def _class_of(self, state: int, words: int) -> int:
        """The state of the last ``words`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= words:
            state = self.link[state]
        return state

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of ``words`` (start, end) inside occurrences of a whole window
        or a whole shorter item, merged, and the items they come from."""
        edges, link, length, window = self.next, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            after = edges[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = edges[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            longest = 0
            if matched >= window:
                longest = window
                found |= self.items[self._class_of(state, window)]
            if self.whole:
                above = state
                while above:
                    for n, item in self.whole.get(above, ()):
                        if n <= matched:
                            longest = max(longest, n)
                            found.add(item)
                    above = link[above]
            if longest:
                start = at - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


def _passes(items: DataFrame, item_id: str, item_text: str, max_words: int) -> Iterator[list]:
    """The items in lists of about ``max_words`` words."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator():
        words = normal_words(row[1])
        if words:
            block.append((row[0] or "", words))
            size += len(words)
        if size >= max_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW_WORDS, max_words: int = MAX_WORDS_PER_PASS) -> DataFrame:
    """Find the words of every text that lie in a run of ``window`` words of a
    test item, or in a whole item if it is shorter.

    Returns one row per input row: the key, ``n_words``, ``spans`` (merged runs
    of hit words, as start and end word) and ``items`` (ids as strings, sorted).
    Null and empty texts and items have no words and match nothing. Items with
    one id count as one. Other columns are ignored.

    Each worker holds an automaton of about ``max_words`` item words; a larger
    set of items takes one more pass over the texts for every so many words."""
    state = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    schema = StructType([*state.schema.fields])

    def scan(block: list, keep_text: bool, before: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in slices(batches):
                counts, spans, found = [], [], []
                for value, old, had in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4)), strict=True):
                    words = normal_words(value)
                    new, names = automaton.overlaps(words)
                    counts.append(len(words))
                    spans.append(merge_spans([*new, *((x["start"], x["end"]) for x in old)]))
                    found.append(sorted(names.union(had)))
                texts = batch.column(1) if keep_text else pa.nulls(batch.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), texts, pa.array(counts, pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], pa.list_(
                         pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(found, pa.list_(pa.string()))], batch.schema.names)
        return before.mapInArrow(match, schema)

    held = None
    for block in _passes(items, item_id, item_text, max_words):
        if held is not None:
            state = written(spark, scan(held, True, state), "overlaps")
        held = block
    return scan(held or [], False, state).select(F.col("key").alias(key), "n_words", "spans", "items")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the given runs of words and what stands between them."""
    if not spans:
        return text
    places = [m.span() for m in _WORD_IN_TEXT.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def _hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _contaminated() -> Column:
    return (_hit_words() > 0) & (_hit_words() * MIN_SHARE >= F.col("n_words"))


def contamination_report(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id",
                         **options) -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    comma-joined item ids) and ``contaminated``: at least one hit word in
    ``MIN_SHARE``. Options and odd rows are those of ``find_overlaps``."""
    return find_overlaps(spark, docs, items, key, **options).select(
        key, "n_words", _hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"))


def decontaminate(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str = "text",
                  cut: bool = False, **options) -> DataFrame:
    """Keep the documents that hold no more of the test items than allowed.

    A document with one hit word in ``MIN_SHARE`` or more goes whole. Shorter
    quotes in long documents stay, or are cut out of the text with ``cut``.
    All columns are kept, whatever their names; null texts stay. Options are
    those of ``find_overlaps``, which also takes any number of items."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    kept = find_overlaps(spark, rows, items, "row", **options).filter(~_contaminated())
    if not cut:
        return kept.select("row.*")
    names = docs.columns
    at = names.index(text)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = batch.column(0).flatten()
            spans = ([(x["start"], x["end"]) for x in found] for found in batch.column(1).to_pylist())
            texts = map(remove_spans, columns[at].to_pylist(), spans)
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return kept.select("row", "spans").mapInArrow(shorten, docs.schema)
