"""Many texts as one flat byte array: the numpy side of the text operators.

A string column arrives from Spark as Arrow data, which already is one buffer
of UTF-8 bytes with an offset per row.  The helpers here work on that buffer
directly, so a batch of texts is scanned by a few array operations instead of
one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Most text bytes that are worked on at once; one longer text is worked on alone.
CHUNK_BYTES = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the ``len + 1`` offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, whatever size Spark sends."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space (``\\x20`` and ``\\x09`` to ``\\x0D``)."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of non-space bytes; runs never cross the offsets."""
    inside = ~is_space(data)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``data[start : start + length]`` one after another."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i] : bounds[i + 1]]`` for each i, empty rows included."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over the whole range."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = mix(lengths.astype(np.uint64) + _MIX)
    left, at, rows = lengths, starts, slice(None)
    while len(left):
        out[rows] = mix(out[rows] ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)])) + _MIX
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        left, at = left[more] - 8, at[more] + 8
    return out
