"""Vectorised 64-bit hash functions. They are deterministic across machines and not cryptographic."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_UINT64_MODULUS = 1 << 64


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. Each seed gives a different permutation."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * GOLDEN_RATIO_64 % _UINT64_MODULUS)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def uniform(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each integer to a uniformly distributed float in [0, 1)."""
    return (mix64(values, seed) >> 11) / (1 << 53)


def ngram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram by repeatedly doubling the window. ``ngram_size`` must be a power of two."""
    hashes, window_size = symbols.astype(np.uint64), 1
    while window_size < ngram_size:
        hashes = (
            hashes[:-window_size] * pow(GOLDEN_RATIO_64, window_size, _UINT64_MODULUS)
            + hashes[window_size:]
        )
        window_size *= 2
    return mix64(hashes)


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(symbols) + 1, GOLDEN_RATIO_64, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * symbols, out=self._sums[1:])
        self._unscale = pow(GOLDEN_RATIO_64, -len(symbols), _UINT64_MODULUS)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[stops] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unscale
        )
