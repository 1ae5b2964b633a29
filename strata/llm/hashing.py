"""Hashes of all words or word sequences of a text at once."""

from __future__ import annotations

import numpy as np

_BYTE = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes that make up words when punctuation and digits don't count: a-z, A-Z in lower case, and all beyond ASCII.
LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


class SequenceHasher:
    """Takes hashes of byte ranges from running sums, so that each costs the same whatever its length."""

    def __init__(self, words: int = 1):
        self.words = words
        self.up = self.down = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self.up) <= size:
            size = 2 * size + 1024
            self.up = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE, np.uint64)))
            self.down = np.cumprod(np.append(np.uint64(1), np.full(size, pow(_BASE, -1, 2**64), np.uint64)))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """64-bit hashes of each run of ``self.words`` words; fewer words than that make one run, none make none."""
        if not words:
            return np.zeros(0, np.uint64)
        raw = np.frombuffer(b" ".join(words), np.uint8)
        self._reach(len(raw))
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[raw] * self.up[:len(raw)]))
        gaps = np.flatnonzero(raw == 32)
        n = max(1, len(words) - self.words + 1)
        starts, ends = np.append(0, gaps + 1)[:n], np.append(gaps, len(raw))[-n:]
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        hashes = (hashes ^ hashes >> np.uint64(32)) * MIX
        return hashes ^ hashes >> np.uint64(29)
