"""Vectorised hashes of byte ranges, shared by the operators that compare lines, words or passages.

A buffer of bytes gets one running sum ``S[i] = sum(T[b_j] * P**j, j < i)``
modulo 2**64, with a random value ``T`` per byte. Any range ``[a, b)`` then has
the position-free hash ``(S[b] - S[a]) * P**-a``, so all words, lines or
windows of a whole Arrow batch are hashed in a few array operations.
"""

from __future__ import annotations

import numpy as np

_P = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_P_INVERSE = pow(_P, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 1 << 12
_BLOCK = 1 << 20


def _table(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_near = {base: _table(base, _STEP) for base in (_P, _P_INVERSE)}


def _powers(base: int, start: int, n: int) -> np.ndarray:
    """``base**start .. base**(start+n-1)`` modulo 2**64."""
    far = _table(pow(base, _STEP, 1 << 64), n // _STEP + 1) * np.uint64(pow(base, start, 1 << 64))
    return (far[:, None] * _near[base][None, :]).reshape(-1)[:n]


def _powers_at(base: int, places: np.ndarray) -> np.ndarray:
    """``base**place`` modulo 2**64 for each place."""
    far = _table(pow(base, _STEP, 1 << 64), int(places.max(initial=0)) // _STEP + 1)
    return far[places // _STEP] * _near[base][places % _STEP]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and remainders look random."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RangeHasher:
    """Hashes of any byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.empty(len(data) + 1, np.uint64)
        self.sums[0] = 0
        for at in range(0, len(data), _BLOCK):
            part = data[at : at + _BLOCK]
            terms = _BYTE_VALUES[part] * _powers(_P, at, len(part))
            terms[0] += self.sums[at]
            np.cumsum(terms, out=self.sums[at + 1 : at + 1 + len(part)])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each range ``[start, end)``; equal bytes give equal hashes wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers_at(_P_INVERSE, starts))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * _powers(_P_INVERSE, 0, n)) if n else np.empty(0, np.uint64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values, by start (``len - width + 1`` of them)."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def chosen_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Marks the values that are the smallest of some window of ``width`` values (winnowing).

    Equal values in one window are all marked. Fewer than ``width`` values have no window.
    """
    minima = window_minima(values, width)
    if not len(minima):
        return np.zeros(len(values), bool)
    # A value is chosen if the largest of the minima of the windows that hold it is the value itself.
    edge = np.zeros(width - 1, values.dtype)
    top = np.iinfo(values.dtype).max
    around = np.concatenate([edge, minima, edge])
    return top - window_minima(top - around, width) == values
