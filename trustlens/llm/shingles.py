"""Hashed sets of word shingles of whole texts.

Upper-case A-Z counts as lower case; words end at ASCII white space. A shingle
is ``n`` consecutive words; a text with fewer words has its whole sequence as
its only one, and a text without words has none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE, _STEP, _MIX = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))
_CODES = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = ~_WHITE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    offset = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = _powers(max(64, 1 << int(sizes.max()).bit_length()))
    return mix(np.add.reduceat(_CODES[raw[inside]] * powers[offset], first))


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = min(n, len(words))
    joined = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        joined = joined * _STEP + words[k:len(words) - n + 1 + k]
    return np.unique(mix(joined))
