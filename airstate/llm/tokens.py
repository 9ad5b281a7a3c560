"""Exact token ids of whole texts under a byte-level BPE vocabulary file.

``tokenizers`` reads the file and defines the ids.  Its merge loop is the
slow part on text with many rare words, so the same vocabulary is handed to
``tiktoken``, which gives equal ids several times as fast.  Texts with
characters on which the two might differ go to ``tokenizers`` itself, which
is loaded with the first of them, as it takes much memory in every worker.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from functools import cache, cached_property
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# How byte-level vocabularies cut text into pre-tokens unless their file says otherwise.
_BYTE_LEVEL_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_WORD_END = "</w>"


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _letter_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a letter: printable bytes as
    themselves, the rest, in order, as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _other_numbers() -> str:
    """Number characters that aren't decimal digits, for use in a character class."""
    return "".join(
        c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")
    )


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@cache
def sentence_closers(path: str) -> np.ndarray:
    """For each token id of a vocabulary file, whether its text ends a sentence or a line."""
    parts = _read(path)
    tokens = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    closes = np.zeros(max(tokens.values()) + 1, bool)
    for token, i in tokens.items():
        # Byte-level vocabularies write a line break as this letter.
        closes[i] = token.removesuffix(_WORD_END)[-1:] in (".", "!", "?", "Ċ")
    return closes


class TextEncoder:
    """``encode(text)`` equals ``Tokenizer.encode(text, add_special_tokens=False).ids``,
    including the default handling of special strings inside texts."""

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        parts = _read(path)
        special = {t["content"] for t in parts["added_tokens"]}
        letters = _letter_bytes()
        self._ends = parts["model"].get("end_of_word_suffix") == _WORD_END
        ranks = {}
        for token, rank in parts["model"]["vocab"].items():
            if token not in special:
                end = self._ends and token.endswith(_WORD_END)
                body = token[: -len(_WORD_END)] if end else token
                ranks[bytes(letters[c] for c in body) + b" " * end] = rank
        if self._ends:
            # Every pre-token is written with one space after it, which stands
            # for the end of the word.
            pattern = r"\S+ "
            numbers = _other_numbers()
            self._cut = re.compile(
                rf"'(?:s|t|re|ve|m|ll|d)|[\d{numbers}]|(?:[^\w\s]|_)+"
            ).sub
            # The same where a text has none of the characters in ``_rare``.
            self._cut_plain = re.compile(r"[^\w\s]+|\d").sub
            self._rare = ["'", "_", *(c for c in numbers if c < "\u0250")]
            self._beyond_latin = re.compile("[\u0250-\U0010ffff]").search
        else:
            pattern = _BYTE_LEVEL_PATTERN
        # White space to one library but not to the other, and letters whose
        # lower case depends on their place.
        self._odd = [*special, *"\x1c\x1d\x1e\x1f\x85\u180e", *("\u0130\u03a3" * self._ends)]
        # The space as a byte of its own, which a vocabulary with word ends lacks.
        ranks.setdefault(b" ", max(ranks.values()) + len(special) + 1)
        self._merge = tiktoken.Encoding(
            os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    @cached_property
    def _library(self) -> Tokenizer:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(self._path)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; none for null and empty text."""
        if not text:
            return np.empty(0, np.uint32)
        if any(x in text for x in self._odd):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
        if self._ends:
            plain = text.isascii() or not self._beyond_latin(text)
            plain = plain and not any(c in text for c in self._rare)
            text = unicodedata.normalize("NFC", text).lower()
            text = (self._cut_plain if plain else self._cut)(r" \g<0> ", text)
            text = " ".join(text.split()) + " "
            if text == " ":
                return np.empty(0, np.uint32)
        return np.array(self._merge(text), np.uint32)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, made at first use."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
