"""Encoding whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

END_ID = 1
# Distinct words whose ids a worker keeps before it starts afresh.
CACHED_WORDS = 400_000

# The normaliser and split of a lower-casing word vocabulary, for which words
# can be encoded one by one.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Below this code point every character is already in normal form C, and its
# class and lower case are the same in all Unicode versions.
_LATIN_END = 0x250


class _WordIds(dict):
    """Word -> its ids as little-endian 32-bit integers, filled on demand."""

    def __init__(self, model):
        super().__init__()
        self._model = model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in set(printable))
        self._letters = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        piece = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self._letters)
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()
        return ids


class TextEncoder:
    """Text -> ids as little-endian 32-bit integers, without special tokens added.

    The ids are those of ``Tokenizer.encode``. Words recur, so where the
    vocabulary treats each word by itself, a Latin text is split here and the
    library encodes every distinct word once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._by_word = self._splits_words(spec)
        letters, numbers = (
            "".join(re.escape(chr(c)) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == kind)
            for kind in "LN"
        )
        space = r"\t-\r \x85\xa0"
        self._split = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{space}{letters}{numbers}]+").findall
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self._other = re.compile("|".join([f"[^\\0-{chr(_LATIN_END - 1)}]", *special])).search
        self._ids = _WordIds(self._tokenizer.model)

    @staticmethod
    def _splits_words(spec: dict) -> bool:
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        return (
            [s["type"] for s in steps] == _NORMALIZERS
            and splits[0].get("pattern") == {"Regex": _SPLIT}
            and [s["type"] for s in splits[1:]] == ["ByteLevel"]
            and spec.get("post_processor") is None
        )

    def __call__(self, text: str) -> bytes:
        if self._by_word and not self._other(text):
            ids = self._ids
            return b"".join([ids[w] for w in self._split(text.lower())])
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per worker process."""
    return TextEncoder(path)
