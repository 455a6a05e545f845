"""Words and word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Words are separated by blanks and the control characters from tab to carriage return.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _JOIN = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.ones((2, size + 1), dtype=np.uint64)
    factors[:, 1:] = [[_BASE], [pow(_BASE, -1, 2**64)]]
    return tuple(np.cumprod(factors, axis=1))


def words(text: bytes, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (byte offsets) of each word; A-Z counts as a-z.

    ``apart`` tells for each byte value whether it separates words.
    """
    data = np.frombuffer(text.translate(_LOWER), dtype=np.uint8)
    inside = np.concatenate([[False], ~apart[data], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    powers, inverses = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_CODES[data] * powers[:len(data)])])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words are one run, no words none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = out * _JOIN + hashes[i:len(hashes) - size + 1 + i]
    return mix(out)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(words(text)[0], size)) if text else np.zeros(0, dtype=np.uint64)
