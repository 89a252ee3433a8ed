"""Token ids by the ``tokenizers`` library, asked once for each distinct piece of text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from labelflow.llm import flat
from labelflow.llm.pieces import cut_at_spaces, remembered


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON text; it goes to the executors, which need not see the file."""

    text: str
    digest: str

    @staticmethod
    def read(path: str) -> TokenizerFile:
        with open(path, encoding="utf-8") as file:
            text = file.read()
        return TokenizerFile(text, hashlib.sha256(text.encode()).hexdigest())

    def load(self) -> Tokenizer:
        """The tokenizer without truncation and padding."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> Callable[[list[bytes]], list[list[int]]]:
        tokenizer = self.load()
        return lambda pieces: [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    def counter(self) -> Callable[[list[bytes]], list[list[int]]]:
        """Like ``encoder``, with the number of ids in place of the ids."""
        encode = self.encoder()
        return lambda pieces: [[len(ids)] for ids in encode(pieces)]


def byte_level_ids(file: TokenizerFile, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts`` in a row, and how many each has; for tokenizers that split as ``cut_at_spaces`` expects."""
    data, offsets = flat.utf8(texts)
    starts, lengths = cut_at_spaces(data, offsets)
    ids, n = remembered(f"ids {file.digest}", file.encoder).look_up(data, starts, lengths)
    return ids, flat.row_sums(n, np.searchsorted(starts, offsets))


def count_by_word(file: TokenizerFile, texts: pa.Array) -> np.ndarray:
    """Number of ids of each text, for tokenizers that drop white space before they form tokens."""
    data, offsets = flat.utf8(texts)
    starts, ends = flat.words(data, offsets)
    n, _ = remembered(f"counts {file.digest}", file.counter).look_up(data, starts, ends - starts)
    return flat.row_sums(n, np.searchsorted(starts, offsets))


def count_whole(file: TokenizerFile, texts: pa.Array) -> np.ndarray:
    """Number of ids of each text, for any tokenizer."""
    return np.array([len(e) for e in file.load().encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)], np.int64)
