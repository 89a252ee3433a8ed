"""A hierarchical index over 64-bit fingerprints for searches by differing bits.

Fingerprints sorted by their rank in the Gray code have few differing bits
between neighbours.  Each node of the index stands for a run of neighbours and
holds the bits on which all of them agree; bits on which its parent already
agrees are not looked at again.  Two nodes whose agreed bits differ too often
cannot hold a link, so all pairs below them are dropped at once.
"""

from __future__ import annotations

import numpy as np

_FAN_OUT = 8
#: Pairs of nodes that are compared at once.
_STEP = 500_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes from the fingerprints up to one root per group."""
    level = {"bits": codes, "agreed": np.full(len(codes), 2**64 - 1, np.uint64), "group": groups}
    levels = [level]
    while len(level["group"]) and (level["group"][1:] == level["group"][:-1]).any():
        group = level["group"]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        first = np.flatnonzero(place % _FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(level["bits"] & level["agreed"], first)
        zeros = np.bitwise_and.reduceat(~level["bits"] & level["agreed"], first)
        level = {"bits": ones, "agreed": ones | zeros, "group": group[first], "first": first, "end": np.append(first[1:], len(group))}
        levels.append(level)
    return levels


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put both ends of each link under one label, the smallest."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def linked(codes: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to.

    Fingerprints of one group link at ``most`` or fewer differing bits, and
    links chain.
    """
    order = np.lexsort((gray_rank(codes), groups))
    levels = _levels(codes[order], groups[order])
    labels = np.arange(len(codes))
    roots = np.arange(len(levels[-1]["group"]))
    todo = [(len(levels) - 1, roots, roots, np.zeros(len(roots), np.int64), np.zeros(len(roots), np.uint64))]
    while todo:
        depth, a, b, differ, known = todo.pop()
        if len(a) > _STEP:
            todo += [(depth, a[i : i + _STEP], b[i : i + _STEP], differ[i : i + _STEP], known[i : i + _STEP]) for i in range(0, len(a), _STEP)]
            continue
        level = levels[depth]
        both = level["agreed"][a] & level["agreed"][b]
        differ = differ + np.bitwise_count((level["bits"][a] ^ level["bits"][b]) & both & ~known)
        near = np.flatnonzero(differ <= most)
        a, b, differ, known = a[near], b[near], differ[near], both[near]
        if depth == 0:
            _join(labels, a, b)
            continue
        # All pairs of children, each once.
        left, right = level["end"][a] - level["first"][a], level["end"][b] - level["first"][b]
        pair = np.repeat(np.arange(len(a)), left * right)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
        x, y = level["first"][a][pair] + at // right[pair], level["first"][b][pair] + at % right[pair]
        once = np.flatnonzero((a[pair] != b[pair]) | (x < y) | ((x == y) & (depth > 1)))
        todo.append((depth - 1, x[once], y[once], differ[pair[once]], known[pair[once]]))
    out = np.empty(len(codes), np.int64)
    out[order] = order[labels]
    return out
