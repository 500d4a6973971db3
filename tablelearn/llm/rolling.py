"""Polynomial hashes of all windows of a sequence, and minima over sliding windows, with numpy."""

from __future__ import annotations

import numpy as np

# An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LARGEST = np.uint64((1 << 64) - 1)
# The low 24 bits, which hold positions while minima are searched.
PLACE = np.uint64((1 << 24) - 1)
LONGEST = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Powers:
    """Powers of the multiplier and its inverse, grown on demand and reused over texts."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def grow(self, n: int) -> Powers:
        if len(self.up) < n:
            self.up, self.down = _powers(BASE, 2 * n), _powers(INVERSE, 2 * n)
        return self


def prefix_hashes(values: np.ndarray, powers: Powers) -> np.ndarray:
    """Running polynomial sums, from which ``between`` reads the hash of any stretch."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers.grow(len(values) + 1).up[:len(values)], out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray, stop: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the stretches ``[start, stop)``, equal for equal content wherever it stands."""
    return mix((sums[stop] - sums[start]) * powers.down[start])


def window_hashes(values: np.ndarray, size: int, powers: Powers) -> np.ndarray:
    """Hashes of all windows of ``size`` elements."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    sums = prefix_hashes(values, powers)
    return mix((sums[size:] - sums[:-size]) * powers.down[:len(values) - size + 1])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the position of its leftmost minimum by their first 40 bits.

    The position takes the place of the other bits, so plain minima find it.
    Each window is a suffix of one block and a prefix of the next: running
    minima within blocks of ``width`` answer all windows in a few passes.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    if n > LONGEST and n > 2 * width:
        half = n // 2
        return np.concatenate([sliding_argmin(values[:half + width - 1], width), sliding_argmin(values[half:], width) + half])
    blocks = np.full(-(-n // width) * width, LARGEST)
    np.bitwise_or(values & ~PLACE, np.arange(n, dtype=np.uint64), out=blocks[:n])
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & PLACE).astype(np.int64)
