"""Sets of word shingles as hashes, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: One random number per byte value, and the powers that place a byte in its word.
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP, _BACK = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(text: str) -> np.ndarray:
    """A hash per word of the text, A-Z lower-cased; words end at space, tab, LF, VT, FF and CR.

    The hash of a word is a polynomial in its bytes; sums over the whole text give all words at once.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    terms = _BYTES[data] * _powers(_STEP, len(data))
    sums = np.add.reduceat(terms, edges if edges[-1] < len(data) else edges[:-1])[::2]
    return _scramble(sums * _powers(_BACK, len(data))[edges[::2]])


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's runs of ``size`` words.

    A text with fewer words is one shingle; without words the set is empty.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + words[i: len(words) - width + 1 + i]
    return np.unique(_scramble(total))
