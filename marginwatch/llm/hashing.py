"""64-bit hashes of many array segments at once."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
_FORWARD = [np.ones(1, np.uint64)]
_BACKWARD = [np.ones(1, np.uint64)]
_INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(kept: list[np.ndarray], factor: np.uint64, n: int) -> np.ndarray:
    if len(kept[0]) < n:
        out = np.full(max(n, 1 << 16), factor, np.uint64)
        out[0] = 1
        kept[0] = np.multiply.accumulate(out)
    return kept[0][:n]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each segment; equal segments get equal
    hashes wherever they stand. ``values`` are well-spread 64-bit numbers."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_FORWARD, STEP, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_BACKWARD, _INVERSE, len(values) + 1)[starts])
