"""Byte-level BPE encoding and decoding with array operations.

The symbols of many words lie in one flat array.  Each round looks up the rank
of every new pair of neighbours by binary search in the sorted merge table,
finds the lowest rank of each word and merges all its places at once.  Decoding
is one gather from the byte strings of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.llm.pieces import PIECED_BYTES, cut_at_spaces, remembered

#: Splits text into the words that merges stay inside of: contractions, letters, numbers, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

_NO_RANK = np.int64(2**40)


@dataclass(frozen=True)
class Vocabulary:
    """Merge table and byte strings of a byte-level BPE vocabulary."""

    digest: str
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray
    text: np.ndarray
    text_start: np.ndarray
    text_size: np.ndarray
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file in JSON with a byte-level BPE model and no normalizer."""
    with open(path, "rb") as file:
        raw = file.read()
    parsed = json.loads(raw)
    if parsed["model"]["type"] != "BPE" or parsed["normalizer"] or parsed["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids, letters = parsed["model"]["vocab"], _byte_letters()
    merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    texts = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {i: token.encode() for token, i in special.items()}
    strings = [texts.get(i, b"") for i in range(max(texts) + 1)]
    size = np.array([len(s) for s in strings], np.int64)
    return Vocabulary(
        hashlib.sha256(raw).hexdigest(), keys[order], order.astype(np.int64), np.array([ids[a + b] for a, b in merges], np.int64)[order],
        np.array([ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64), np.frombuffer(b"".join(strings), np.uint8), np.cumsum(size) - size, size, special,
    )


def _rank(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, vocabulary.ranks[at], _NO_RANK), at


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> list[list[int]]:
    """The ids of each word (not empty), all words merged together round by round."""
    symbol = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    rank = np.full(len(symbol), _NO_RANK)
    inside = np.flatnonzero(word[1:] == word[:-1])
    rank[inside] = _rank(vocabulary, symbol[inside], symbol[inside + 1])[0]
    while len(symbol):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        lowest = np.minimum.reduceat(rank, first)
        sizes = np.diff(np.append(first, len(word)))
        open_ = np.repeat(lowest < _NO_RANK, sizes)
        if not open_.all():
            done.append((word[~open_], symbol[~open_]))
            lowest = np.repeat(lowest, sizes)[open_]
            symbol, word, rank = symbol[open_], word[open_], rank[open_]
        else:
            lowest = np.repeat(lowest, sizes)
        if not len(symbol):
            break
        hit = np.flatnonzero(rank == lowest)
        # In a run such as "aaaa" the places overlap: take every other one from the left.
        run = np.concatenate([[True], np.diff(hit) != 1])
        run_start = hit[run][np.cumsum(run) - 1]
        hit = hit[(hit - run_start) % 2 == 0]
        symbol[hit] = vocabulary.merged[_rank(vocabulary, symbol[hit], symbol[hit + 1])[1]]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        symbol, word, rank = symbol[keep], word[keep], rank[keep]
        changed = place[hit]
        changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
        rank[changed] = _NO_RANK
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = _rank(vocabulary, symbol[changed], symbol[changed + 1])[0]
    if not done:
        return [[] for _ in words]
    word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    symbol, ends = symbol[order].tolist(), np.cumsum(np.bincount(word, minlength=len(words))).tolist()
    return [symbol[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[list[int]]:
    """The ids of each piece: special strings become their own id, the rest is split into words and merged."""
    split = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True)) + ")") if vocabulary.special else None
    find = regex.compile(WORDS).findall
    words: dict[str, int] = {}
    spelled: list[list[int]] = []
    for piece in pieces:
        text = piece.decode()
        parts = split.split(text) if split and any(s in text for s in vocabulary.special) else [text]
        spelled.append([-1 - vocabulary.special[p] if p in vocabulary.special else words.setdefault(w, len(words)) for p in parts for w in ([p] if p in vocabulary.special else find(p))])
    ids = merge_words(vocabulary, [w.encode() for w in words])
    return [[i for w in own for i in (ids[w] if w >= 0 else (-1 - w,))] for own in spelled]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def encode_texts(memory_name: str, make, text: pa.Array) -> pa.Array:
    """Ids of each text from the ids of its pieces."""
    memory = remembered(memory_name, make)
    parts = []
    for batch in flat.chunks(iter([pa.RecordBatch.from_arrays([text], ["text"])]), "text", PIECED_BYTES):
        data, offsets = flat.utf8(batch.column("text"))
        starts, lengths = cut_at_spaces(data, offsets)
        ids, n = memory.look_up(data, starts, lengths)
        parts.append(_lists(ids, flat.row_sums(n, np.searchsorted(starts, offsets))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode(vocabulary: Vocabulary, text: Column) -> Column:
    """Token ids of a text as an array of int; null counts as empty.

    Special strings in the text become their special id.
    """
    return F.arrow_udf(lambda text: encode_texts(f"merge {vocabulary.digest}", lambda: lambda pieces: encode_pieces(vocabulary, pieces), text), "array<int>")(text)


def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> Iterator[str]:
    """The text of each list of ids; ids outside the vocabulary are skipped, broken characters become U+FFFD."""
    sizes = np.nan_to_num(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
    flat_ids = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    row = 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + flat.CHUNK_BYTES // 4, side="right")) - 1)
        part = flat_ids[bounds[row] : bounds[end]]
        known = (part >= 0) & (part < len(vocabulary.text_size))
        part = np.where(known, part, 0)
        size = vocabulary.text_size[part] * known
        text = flat.gather(vocabulary.text, vocabulary.text_start[part], size).tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[bounds[row : end + 1] - bounds[row]].tolist()
        yield from (text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False))
        row = end


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of an array of token ids, special ones included; a null array is an empty text."""
    return F.arrow_udf(lambda ids: pa.array(decode_ids(vocabulary, ids), pa.string()), "string")(ids)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text", into: str = "token_ids") -> DataFrame:
    """The rows of ``documents`` with their token ids in the array column ``into``, which replaces one of that name."""
    return documents.withColumn(into, encode(vocabulary, F.col(f"`{text_column}`")))
