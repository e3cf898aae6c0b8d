"""Hashes of all substrings of many texts at once, with NumPy.

The bytes of the texts lie in one array. A running sum of byte values times powers
of an odd base, modulo 2**64, gives the hash of any stretch from two of its
entries; equal stretches get equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"of": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first ``n`` powers and their inverses modulo 2**64, kept between calls."""
    if len(_powers["of"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("of", BASE), ("inverse", pow(BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["of"][:n], _powers["inverse"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all bits, as its low bits alone are weak."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Bytes:
    """The bytes of several texts in one array, each text from ``starts[i]`` to ``starts[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        self.raw = b"".join(texts)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))]).astype(np.int64)
        up, self.down = powers(len(self.data) + 1)
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(VALUES[self.data] * up[:-1], out=self.sums[1:])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.down[begin])


#: Bytes of lower-case words: a to z, and all of characters outside ASCII.
LETTER = np.zeros(256, bool)
LETTER[ord("a") : ord("z") + 1] = LETTER[128:] = True


def runs(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(part, prepend=False, append=False))
    return edge[::2], edge[1::2]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def chunks(texts: list[bytes], size: int = 1 << 19) -> list[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, so that their arrays stay small; a longer text stands alone."""
    ranges, first, total = [], 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            ranges.append((first, i))
            first, total = i, 0
        total += len(text)
    return ranges + [(first, len(texts))] if texts else []


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that begins at each word but the last few."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = (total ^ words[i : i + n]) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return total


def split_by(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by part, and where each part begins in it (with the end)."""
    order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")
    return order, np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
