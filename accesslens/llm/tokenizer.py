"""Exact token ids of whole texts, with a cache of pre-tokens per worker.

A byte-level BPE tokenizer first splits a text into pre-tokens (roughly: a
word with the space before it) and encodes each one on its own. Most of a
corpus repeats the same pre-tokens, so their ids are looked up, and the
tokenizers library is asked only for those not seen before."""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

CACHE_ENTRIES = 500_000
# Characters of the longest pre-tokens that are kept.
LONGEST_PIECE = 64


def _pre_token(letter: str) -> re.Pattern:
    """The split rule of byte-level BPE for texts with these letters.

    At most one of the alternatives before the last two can match at any place, so
    letters, the most common, come first, and none of them ever has to step back."""
    number, space = "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
    return re.compile(rf" ?+[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?+[{number}]++| ?+[^{space}{letter}{number}]++"
                      rf"|[{space}]+(?![^{space}])|[{space}]++")


# Most texts stay within Latin-1, for which matching is faster. Texts beyond
# U+024F and general punctuation are split by the library, since Unicode versions
# class some of those characters differently.
LATIN_PRE_TOKEN = _pre_token("A-Za-zªµºÀ-ÖØ-öø-ÿ")
PRE_TOKEN = _pre_token("A-Za-zªµºÀ-ÖØ-öø-ɏ")
OTHER_CHARACTER = re.compile("[^\x00-ɏ‐-‧‰-⁞]")


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Vocabulary:
    """A tokenizer file, read once by the caller and sent to the workers.

    ``.json`` files are read with tokenizers, ``.model`` files with
    sentencepiece. Special tokens are not added around a text; their strings
    inside a text are handled as each library does by default. Broadcast it: a
    worker then keeps one copy, with its caches, for all its tasks."""

    def __init__(self, path: str):
        self.blob = Path(path).read_bytes()
        self.kind = Path(path).suffix

    def __getstate__(self) -> dict:
        return {"blob": self.blob, "kind": self.kind}

    @cached_property
    def _tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self.blob.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def encode(self) -> Callable[[str], list[int]]:
        """The library's own text-to-ids function."""
        if self.kind == ".model":
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=self.blob)
            return lambda text: model.encode(text, num_threads=1)
        return lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids

    @property
    def size(self) -> int:
        """Number of ids, special ones included."""
        if self.kind == ".model":
            import sentencepiece
            return sentencepiece.SentencePieceProcessor(model_proto=self.blob).get_piece_size()
        return max(self._tokenizer.get_vocab(with_added_tokens=True).values(), default=0) + 1

    @cached_property
    def _tokenize(self) -> Callable[[str], list]:
        return self._tokenizer.model.tokenize

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token, from the library's model alone."""
        return [token.id for token in self._tokenize(codecs.charmap_decode(piece.encode(), "strict", _BYTE_CHARACTERS)[0])]

    @cached_property
    def split(self) -> Callable[[str], list[str] | None]:
        """A function that gives a text's pre-tokens, or None where the text
        has to be encoded whole."""
        config = json.loads(self.blob) if self.kind == ".json" else {}
        rule = config.get("pre_tokenizer") or {}
        if (rule.get("type") != "ByteLevel" or rule.get("add_prefix_space")
                or not rule.get("use_regex", True) or config.get("normalizer")):
            return lambda text: None
        special = [token["content"] for token in config.get("added_tokens") or []]

        def split(text: str) -> list[str] | None:
            if any(s in text for s in special):
                return None
            if _is_latin(text):
                return LATIN_PRE_TOKEN.findall(text)
            if OTHER_CHARACTER.search(text):
                found = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
                return [text[start:end] for _, (start, end) in found]
            return PRE_TOKEN.findall(text)
        return split

    @cached_property
    def piece_lengths(self) -> PreTokenCache:
        """Token counts of pre-tokens."""
        return PreTokenCache(lambda piece: len(self._encode_piece(piece)))

    @cached_property
    def piece_ids(self) -> PreTokenCache:
        """Ids of pre-tokens, as little-endian unsigned 32-bit integers."""
        return PreTokenCache(lambda piece: id_bytes(self._encode_piece(piece)))


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_characters() -> str:
    """How byte-level BPE writes each byte: printable characters of Latin-1 stand
    for themselves, the others follow from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(0x100) if byte not in printable]
    return "".join(chr(byte if byte in printable else 0x100 + others.index(byte)) for byte in range(0x100))


_BYTE_CHARACTERS = _byte_characters()


class PreTokenCache(dict):
    """Pre-token to what ``find`` gives for it.

    When full it starts afresh but still looks into what it held before, so its
    memory is bounded and common pre-tokens stay."""

    def __init__(self, find: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.find, self.entries, self.before = find, entries, {}

    def __missing__(self, piece: str):
        found = self.before.get(piece)
        if found is None:
            found = self.find(piece)
        if len(self) >= self.entries:
            self.before = dict(self)
            self.clear()
        if len(piece) <= LONGEST_PIECE:
            self[piece] = found
        return found
