"""Hashes of words and word runs, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aerolake.llm.flat import text_slices

_random = np.random.default_rng(20240229)
#: A random number for each byte; capitals A-Z share theirs with lower case.
BYTE = _random.integers(0, 2**64, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = int(_random.integers(0, 2**62)) * 4 + 1
PLACES = _random.integers(0, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all the others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.ones(max(1, n), np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, 2**64))
        have += more
    return out[:n]


_POWERS: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = powers(base, n)
    return _POWERS[base][:n]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (run of bytes other than white space), and where each text's words end."""
    inside = np.concatenate([~SPACE[data], [False]])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    stops = inside[:-1] & ~inside[1:]
    last = ends[1:][ends[1:] > 0] - 1
    stops[last] |= inside[last]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * _cached_powers(BASE, len(data)), out=total[1:])
    words = (total[stop] - total[begin]) * _cached_powers(pow(BASE, -1, 2**64), len(data) + 1)[begin]
    return mixed(words), np.searchsorted(begin, ends)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct runs of `size` words, as sorted hashes.

    A text of fewer words is one run; one without words has none.
    """
    for _, data, ends in text_slices(texts):
        words, at = word_hashes(data, ends)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size if len(runs) else 0):
            runs += words[k : k + len(runs)] * PLACES[k]
        runs = mixed(runs)
        for a, b in zip(at, at[1:], strict=False):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield mixed((words[a:b] * PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else runs[:0]
