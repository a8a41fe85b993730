"""Secrets in texts: fixed patterns, and character models for what they miss.

Two Markov models, of random strings and of ordinary identifiers, give each
long token the logarithm of its likelihood ratio. Keys and passwords of no
known form look random to them; long names and paths do not."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import slices

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
SAMPLE_ROWS = 2_000
SAMPLE_STRINGS = 20_000
# A span is reported if random is this many times as likely as ordinary.
MIN_ODDS = 1e6


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """Matches of the fixed patterns as (start, kind, end): assigned values of
    8 or more characters, access keys of 16, hexadecimal numbers of 32."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[1])))


def character_model(samples: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of character pairs, each character given the one before."""
    pairs, firsts = Counter(), Counter()
    for sample in samples:
        pairs.update(map("".join, zip(sample, sample[1:], strict=False)))
        firsts.update(sample[:-1])
    alphabet = string.ascii_letters + string.digits + "+/_-"
    return {a + b: math.log((pairs[a + b] + 0.5) / (firsts[a] + 0.5 * len(alphabet)))
            for a in alphabet for b in alphabet}


def random_ratio(samples: Iterable[tuple[str, bool]]) -> dict[str, float]:
    """Per pair of characters, how much it speaks for a random string. Samples
    are labelled: true for random ones, false for ordinary identifiers."""
    samples = list(samples)
    chance = character_model(text for text, is_random in samples if is_random)
    ordinary = character_model(text for text, is_random in samples if not is_random)
    return {pair: chance[pair] - ordinary[pair] for pair in chance}


def labelled_strings(docs: DataFrame, text: str = "text", seed: int = 7) -> list[tuple[str, bool]]:
    """At most ``SAMPLE_STRINGS`` of each kind to train on.

    Random ones are drawn from the alphabets that keys use. Ordinary ones are
    words of a bounded number of texts (``SAMPLE_ROWS``), alone and joined as
    names, slugs and paths are."""
    draw = random.Random(seed)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits + "_-", "0123456789abcdef"]
    samples = [("".join(draw.choices(draw.choice(alphabets), k=32)), True) for _ in range(SAMPLE_STRINGS)]
    words = docs.select(F.explode(F.slice(F.regexp_extract_all(text, F.lit("[A-Za-z]{3,}"), F.lit(0)), 1, 50)))
    words = [row[0] for row in words.take(50 * SAMPLE_ROWS)] or ["name"]
    for _ in range(SAMPLE_STRINGS):
        parts = draw.choices(words, k=draw.randint(1, 4))
        if draw.random() < 0.3:
            parts.append(str(draw.randint(0, 2030)))
        joint = draw.choice(["_", "-", "/", ""])
        name = joint.join(part.capitalize() if not joint else part for part in parts)
        samples.append((name.upper() if draw.random() < 0.1 else name, False))
    return samples


def random_spans(text: str, ratio: dict[str, float], known: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Long tokens that look random and touch no known span. Tokens and known
    spans are both walked through once, in order."""
    found, covered = [], iter(sorted((a, b) for a, _, b in known))
    ahead, reached = next(covered, None), 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        # How far the known spans reach that begin before this token ends.
        while ahead and ahead[0] < end:
            reached = max(reached, ahead[1])
            ahead = next(covered, None)
        score = sum(ratio[a + b] for a, b in zip(match[0], match[0][1:], strict=False))
        if score >= math.log(MIN_ODDS) and reached <= start:
            found.append((start, "random", end))
    return found


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                 samples: list[tuple[str, bool]] | None = None) -> DataFrame:
    """Scan every whole text for secrets.

    Returns one row per input row: the key, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the known spans) and ``spans``: all spans,
    random-looking ones included, as ``kind:start:end`` in characters, by start.
    Null and empty texts have none. An empty table gives no rows; other columns
    are ignored. ``samples`` are labelled strings to train on; by default they
    come from ``labelled_strings``."""
    ratio = spark.sparkContext.broadcast(random_ratio(samples or labelled_strings(docs, text)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, digests, spans = [], [], []
            for value in batch.column(1).to_pylist():
                known = known_spans(value or "")
                counts.append([sum(kind == name for _, name, _ in known) for kind in KINDS[:3]])
                digests.append(hashlib.sha256(_joined(known).encode()).hexdigest())
                found = known + random_spans(value or "", ratio.value, known)
                spans.append(_joined(sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([n[i] for n in counts], pa.int64()) for i in range(3)),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["key", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
            .withColumnRenamed("key", key))


def mask_secrets(text: str, spans: str, mask: Callable[[str], str] = "<{}>".format) -> str:
    """``text`` with every span of ``find_secrets`` replaced by its kind."""
    at, parts = 0, []
    for kind, start, end in (span.split(":") for span in spans.split(",") if span):
        if int(end) > at:
            parts += [text[at:max(at, int(start))], mask(kind)]
            at = int(end)
    return "".join([*parts, text[at:]])
