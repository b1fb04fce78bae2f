"""SetSketch registers over sets of 64-bit hashes.

A register holds the truncated exponent of the smallest of many exponentially distributed
values, one per element: ``floor(1 - log_b(min))``. Sketches of unions are the register-wise
maximum, and equal registers are as likely as the sets are similar.
"""

from __future__ import annotations

import numpy as np

from tabvec.llm.hashing import mix

REGISTERS = 128
ROWS_PER_BAND = 4
B, RATE, TOP = 1.001, 20.0, 65534

_SEED = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTOR = (_SEED[:REGISTERS] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFT = (_SEED[REGISTERS:] >> np.uint64(32)).astype(np.uint32)[:, None]


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of one non-empty set: REGISTERS values of 16 bits."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(short), 2048):
        np.minimum(low, (short[None, lo : lo + 2048] * _FACTOR + _SHIFT).min(axis=1), out=low)
    value = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(B)), 0, TOP + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS_PER_BAND registers; sketches stand in rows."""
    bands = sketches.reshape(len(sketches), -1, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS_PER_BAND):
        keys = mix(keys + bands[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
    return keys


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity by maximum likelihood from the registers and sizes of paired sets.

    The counts of registers that are larger in ``a``, larger in ``b`` and equal have a joint
    likelihood in the similarity; it is concave, so halving the interval of its slope finds the top.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    scale = (B - 1) / B

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * scale) / np.log(B)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    lo, hi = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        third = (hi - lo) / 3
        left = likelihood(lo + third) < likelihood(hi - third)
        lo, hi = np.where(left, lo + third, lo), np.where(left, hi, hi - third)
    return (lo + hi) / 2
