"""Hashes of every window of a sequence at once, and the anchor each window is known by.

A sequence is hashed by prefix sums of ``value * base**position`` modulo 2**64;
the hash of a window is the difference of two prefix sums, moved to position
zero by the inverse power.  Equal windows have equal hashes wherever they lie.
"""

from __future__ import annotations

import numpy as np

ANCHOR_BITS = np.uint64(32)
LOW_HALF = np.uint64(0xFFFFFFFF)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class WindowHash:
    """A hash function over byte windows and windows of already hashed items, chosen by ``seed``."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.bytes = random.integers(0, 2**64, 256, dtype=np.uint64)
        self.base = int(random.integers(0, 2**61, dtype=np.uint64)) * 8 + 5
        self.up = self.down = np.ones(1, np.uint64)

    def powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of hashed items, one more than there are items."""
        self.powers(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end)."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hash of the window of ``length`` items from every position; none if there are fewer items."""
        n = len(sums) - length
        return mix((sums[length:] - sums[:-length]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` hashes the position of its smallest one, the first of equals.

    Equal runs choose the same place within them, so whatever is known of an
    anchor holds for all occurrences of a window.  Positions never decrease.
    """
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least = ((hashes >> ANCHOR_BITS) << ANCHOR_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width:])
    return (least & LOW_HALF).astype(np.int64)


def changes(values: np.ndarray) -> np.ndarray:
    """Positions where a value differs from the one before it, the first position included."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
