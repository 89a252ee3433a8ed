"""Spelling variants: rare words that differ by one letter from a much more frequent one.

All letters are first hashed to a few symbols.  Two words one edit apart stay at
most one edit apart when reduced like that, and a reduced word has few possible
neighbours, so all of them are generated and looked up in the reduced
vocabulary by an ordinary join.  What the join finds is then checked on the
words themselves.  Reduced words are 64-bit polynomial hashes: the hash of a
neighbour follows from sums over the word, and a chance collision only adds a
pair for the check to reject.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.session import scratch_path

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
#: Letters whose neighbourhoods are generated at once.
_LETTERS_AT_ONCE = 1 << 15


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text in order, with A to Z in lower case; null has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0)), F.array().cast("array<string>"))


class _Reduced:
    """Words as hashes of their reduced letters, with the sums that their neighbours are made from."""

    def __init__(self, words: pa.Array, symbols: int):
        texts = words.to_pylist()
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.symbol = (letters * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
        self.word = np.repeat(np.arange(len(texts)), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        self.term = self.symbol * self.powers[np.arange(len(self.word)) - self.first[self.word]]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.term, dtype=np.uint64)])
        self.key = self.sums[self.first + self.sizes] - self.sums[self.first]


def _with_keys(symbols: int):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _Reduced(batch.column("word"), symbols).key.view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], [*batch.schema.names, "key"])

    return reduce


def neighbours(words: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each word and the hashes of its reduced form and of all that is one edit from it, each once."""
    r = _Reduced(words, symbols)
    every = np.arange(1, symbols + 1, dtype=np.uint64)
    at = np.arange(len(r.word))
    before, whole, power = r.sums[at] - r.sums[r.first[r.word]], r.key[r.word], r.powers[at - r.first[r.word]]
    deleted = before + (whole - before - r.term) * np.uint64(_UNBASE)
    replaced = (whole - r.term)[:, None] + power[:, None] * every
    # A symbol can be put before each letter and after the last one.
    inserted = (before + (whole - before) * np.uint64(_BASE))[:, None] + power[:, None] * every
    appended = r.key[:, None] + r.powers[r.sizes][:, None] * every
    own = np.arange(len(words))
    word = np.concatenate([own, r.word, np.repeat(r.word, symbols), np.repeat(r.word, symbols), np.repeat(own, symbols)])
    key = np.concatenate([r.key, deleted, replaced.ravel(), inserted.ravel(), appended.ravel()])
    order = np.lexsort((key, word))
    word, key = word[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (word[1:] != word[:-1]) | (key[1:] != key[:-1])
    return word[new], key[new].view(np.int64)


def _neighbourhoods(symbols: int):
    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([len(w) for w in batch.column("word").to_pylist()])
            start = 0
            while start < batch.num_rows:
                seen = int(ends[start - 1]) if start else 0
                end = max(start + 1, int(np.searchsorted(ends, seen + _LETTERS_AT_ONCE, side="right")))
                part = batch.slice(start, end - start)
                word, near = neighbours(part.column("word"), symbols)
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(word)), pa.array(near)], ["key", "near"])
                start = end

    return generate


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """``word, other, other_n`` for all two words of ``words`` (``word, n``, each word once) that are one edit apart.

    An edit inserts, deletes or replaces one code point.  Every pair appears in
    both directions.  More ``symbols`` mean more neighbours to look up and fewer
    pairs to check.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "reduced-words")
    words.select("word", "n").mapInArrow(_with_keys(symbols), "word string, n long, key long").write.parquet(path)
    words = spark.read.parquet(path)
    reduced = words.groupBy("key").agg(F.min("word").alias("word"))
    links = reduced.mapInArrow(_neighbourhoods(symbols), "key long, near long")
    others = words.select(F.col("key").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    found = links.join(others, "near").drop("near").join(words.select("key", "word"), "key")
    return found.where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms`` (``word, form``) ends when forms are followed to the last.

    Every pass doubles the steps taken.  Chains have no circles, since a form is
    always more frequent than its word.
    """
    spark, steps = forms.sparkSession, forms.select("word", F.col("form").alias("root"))
    while True:
        path = scratch_path(spark, "word-roots")
        steps.write.parquet(path)
        steps = spark.read.parquet(path)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5, symbols: int = 8) -> DataFrame:
    """Words and the frequent words that they are probably variants of.

    ``occurrences`` has one row per occurrence in the column ``word``; other
    columns are ignored, null words too.  Words with fewer than ``min_letters``
    code points or ``min_count`` occurrences are left out.  Returns, one row per
    word: ``word``; ``n``, its occurrences; ``n_near``, how many words are one
    edit away; ``form``, the most frequent of them (of equally frequent ones the
    first in code-point order) if it occurs at least ``dominance`` times as often,
    else null; ``form_n``, its occurrences; ``root``, the word at the end of the
    chain of forms, or the word itself.  An empty table gives no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or forms could run in circles")
    spark = occurrences.sparkSession
    words = occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    path = scratch_path(spark, "frequent-words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    best = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    path = scratch_path(spark, "near-words")
    form_n = -F.col("best.less")
    strong = form_n >= dominance * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.other")).alias("form"), F.when(strong, form_n).alias("form_n")
    ).write.parquet(path)
    words = spark.read.parquet(path)
    rooted = words.join(_roots(words.where("form is not null")), "word", "left")
    return rooted.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
