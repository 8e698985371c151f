"""Word shingles of a text as 64-bit hashes, and their minwise signatures."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of ``text``.

    Words are runs between ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle; a text without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        out *= _BASE
        out += h[k : k + len(out)]
    out ^= out >> np.uint64(32)
    out *= _MIX
    out ^= out >> np.uint64(32)
    return np.unique(out)


def hash_family(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``n`` universal hash functions x -> a * x + b on 32-bit values."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    return a, rng.integers(0, 2**32, n, np.uint32)


def signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray], block: int = 2048) -> np.ndarray:
    """The least value of every hash function over a non-empty shingle set."""
    a, b = family
    x = shingles.astype(np.uint32)
    least = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), block):
        np.minimum(least, (a[:, None] * x[None, i : i + block] + b[:, None]).min(axis=1), out=least)
    return least
