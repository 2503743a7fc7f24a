"""64-bit hashes of the words of a text and of runs of words, computed over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240917)
_LETTER = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = [np.cumprod(np.full(256, _STEP))]

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _places(length: int) -> np.ndarray:
    if len(_PLACES[0]) < length:
        _PLACES[0] = np.cumprod(np.full(2 * length, _STEP))
    return _PLACES[0]


def word_hashes(text: str | None, between: np.ndarray = BLANK) -> np.ndarray:
    """One hash for each word, in order. A to Z count as lower case; ``between`` marks the bytes outside words."""
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    inside = np.concatenate(([False], ~between[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = _LETTER[raw[inside[1:-1]]] * _places(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, first))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring hashes; none if there are fewer."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    h = np.full(count, np.uint64(size))
    for k in range(size):
        h = mix(h * _STEP + words[k:k + count])
    return h
