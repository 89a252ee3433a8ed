"""Sorting many suffixes by hash comparisons.

``PrefixHashes`` keeps one polynomial hash per prefix of a byte array, so the
hash of any stretch costs two lookups.  The common extension of two suffixes is
then found by binary search over its length, and a mergesort that compares
suffixes this way needs a logarithmic number of lookups per comparison, however
long the equal part is.  All comparisons of one merge step run as array
operations.
"""

from __future__ import annotations

import numpy as np

from labelflow.llm.flat import mix

_BASE = 0x5851F42D4C957F2D
_ONE = np.ones(1, np.uint64)
_powers: dict[str, np.ndarray] = {"up": _ONE, "down": _ONE}


def _power(way: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the base, or of its inverse, modulo 2**64."""
    if len(_powers[way]) < n:
        factor = _BASE if way == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 16), factor, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


class PrefixHashes:
    """Polynomial hashes of every prefix of ``data``; equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 0x2545F4914F6CDD1D))
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * _power("up", len(data)), dtype=np.uint64, out=self.sums[1:])
        self.shift = _power("down", len(data) + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of each stretch."""
        return mix((self.sums[start + length] - self.sums[start]) * self.shift[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the stretch of one length at every position."""
        n = max(len(self.data) - length + 1, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n]) if n else np.zeros(0, np.uint64)

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension of the suffixes at a and b, up to ``most`` bytes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most, np.int64)
        for _ in range(int(most).bit_length()):
            middle = (low + high + 1) >> 1
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, most: int, ties: np.ndarray) -> np.ndarray:
        """Whether the suffix at a sorts before that at b by its first ``most`` bytes; ``ties`` decides for equal ones."""
        n = self.common(a, b, most)
        at = np.minimum(n, most - 1)
        return np.where(n == most, ties, self.data[a + at] < self.data[b + at])


def merge_sort(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """Order that sorts suffixes inside each group by their first ``most`` bytes.

    ``groups`` is ascending.  Runs of 1, 2, 4, ... suffixes are merged pairwise:
    each suffix finds its place in the neighbouring run by binary search, and
    groups that are already one run take no further part.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups, side="left")
    size = np.searchsorted(groups, groups, side="right") - first
    run, active = 1, np.flatnonzero(size > 1)
    while len(active):
        place = active - first[active]
        own = place // run
        other = first[active] + (own ^ 1) * run
        end = np.minimum(other + run, first[active] + size[active])
        low, high = np.minimum(other, end), end
        mine, right = starts[order[active]], (own & 1).astype(bool)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            # A suffix of the right run goes behind equal ones of the left run.
            passed = hashes.before(starts[order[middle]], mine[open_], most, right[open_])
            low[open_[passed]] = middle[passed] + 1
            high[open_[~passed]] = middle[~passed]
            open_ = open_[low[open_] < high[open_]]
        passed = low - np.minimum(other, end)
        to = first[active] + (own & ~1) * run + place % run + passed
        merged = order.copy()
        merged[to] = order[active]
        order, run = merged, run * 2
        active = active[size[active] > run]
    return order


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which stretches ``data[start : start + length]`` occur again in their group.

    Stretches that the hashes call equal are compared byte by byte as well; if
    a collision shows, everything is sorted anew with other letter values.
    """
    for seed in range(100):
        hashes = PrefixHashes(data, seed)
        order = merge_sort(hashes, starts, groups, length)
        a, b = starts[order[:-1]], starts[order[1:]]
        same = np.flatnonzero((groups[1:] == groups[:-1]) & (hashes.of(a, length) == hashes.of(b, length)))
        a, b, equal = a[same], b[same], np.ones(len(same), bool)
        for i in range(length):
            equal &= data[a + i] == data[b + i]
        if equal.all():
            found = np.zeros(len(starts), bool)
            found[order[same]] = found[order[same + 1]] = True
            return found
    raise ArithmeticError("hash collisions under a hundred seeds")
