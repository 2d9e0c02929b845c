"""Word shingles of texts as 64-bit hashes, computed on whole numpy arrays."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
# One random odd-spread number per byte, lower-cased, so that words hash by content only.
_BYTE = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word. Words are runs of anything but ASCII white space; A-Z equal a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~_SPACE[data]
    if not inside.any():
        return np.empty(0, dtype=np.uint64)
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = _BYTE[data[inside]] + place.astype(np.uint64) * _STEP
    return _mix(np.add.reduceat(_mix(letters), first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted hashes. A text with fewer words has one
    shingle, its whole sequence; a text without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = _mix(total + words[i:len(words) - size + 1 + i] + _STEP)
    return np.unique(total + np.uint64(size))
