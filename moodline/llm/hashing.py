"""Vectorised 64-bit hash functions that are deterministic across machines and runs."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values + BASE
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHasher:
    """Computes position-independent polynomial hashes for any number of spans of a sequence in one pass."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        if len(symbols) >= len(self._powers):
            capacity = len(symbols) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(capacity, BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(capacity, _INVERSE_BASE, np.uint64)
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
