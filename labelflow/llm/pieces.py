"""Texts as pieces that recur: what a tokenizer makes of a piece is found once and kept.

A text is cut before each single space that a visible character follows.  The
byte-level splitting rule never joins text across such a place, so the ids of a
text are those of its pieces in a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from labelflow.llm import flat

#: A Python process remembers up to ``2**PLACE_BITS`` pieces, 16 MB.
PLACE_BITS = 20
#: Numbers kept for them before those of replaced pieces are dropped, 32 MB.
MOST_NUMBERS = 1 << 23
#: Bytes of text that are cut into pieces and looked up at once.
PIECED_BYTES = 1 << 20


def cut_at_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each piece.

    No cut is made before ``<``, which may begin a control string, nor before
    the first bytes of other white space than ASCII.
    """
    follows = np.zeros(256, bool)
    follows[33:127] = follows[0xC3:0xF5] = True
    follows[[ord("<"), 0xE1, 0xE2, 0xE3]] = False
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 32) & follows[data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return starts, np.diff(np.append(starts, len(data)))


class Memory:
    """Numbers that belong to byte strings, each string's in one run.

    The leading bits of a string's hash are its place.  A new string takes the
    place of an older one there, so common strings soon come back and the memory
    never has to be sorted or emptied.
    """

    def __init__(self, find: Callable[[list[bytes]], list[list[int]]]):
        self.find = find
        self.keys, self.start, self.size = (np.zeros(1 << PLACE_BITS, kind) for kind in (np.uint64, np.int32, np.int32))
        self.values = np.zeros(0, np.int32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all strings in a row, and how many each has."""
        if len(self.values) > MOST_NUMBERS:  # only those still in place are kept
            self.values = flat.gather(self.values, self.start.astype(np.int64), self.size)
            self.start = (np.cumsum(self.size, dtype=np.int64) - self.size).astype(np.int32)
        keys = flat.keys(data, starts, lengths)
        place = (keys >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        start, size = self.start[place], self.size[place]
        missing = np.flatnonzero(self.keys[place] != keys)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            first, view = missing[first], data.tobytes()
            found = self.find([view[a : a + n] for a, n in zip(starts[first].tolist(), lengths[first].tolist(), strict=True)])
            new_size = np.fromiter(map(len, found), np.int32, len(found))
            new_start = (len(self.values) + np.cumsum(new_size) - new_size).astype(np.int32)
            self.values = np.concatenate([self.values, np.fromiter((x for run in found for x in run), np.int32, int(new_size.sum()))])
            start[missing], size[missing] = new_start[back], new_size[back]
            # Of new strings that share a place, the last one stays in all three arrays.
            place = (new >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
            last = np.append(place[1:] != place[:-1], True)
            self.keys[place[last]], self.start[place[last]], self.size[place[last]] = new[last], new_start[last], new_size[last]
        return flat.gather(self.values, start, size), size


_memories: dict[str, Memory] = {}


def remembered(name: str, make: Callable[[], Callable[[list[bytes]], list[list[int]]]]) -> Memory:
    """This process's memory of that name; it lasts from task to task."""
    if name not in _memories:
        _memories[name] = Memory(make())
    return _memories[name]
