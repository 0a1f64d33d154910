"""64-bit polynomial hashes of byte ranges, for all positions at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit ``values`` over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """Hashes of any ranges of ``data``; equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray):
        spread = mix(np.arange(1, 257, dtype=np.uint64))[data]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread * _powers(_BASE, len(data))[:-1])))
        self.back = _powers(_INVERSE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))
