"""Phrases whose words stand together more often than chance would have it.

Runs of up to five words are the edges of a weighted graph: each links the node
of its first words with the node of its last ones.  Only the longest run that
begins at every word is counted.  How often a shorter phrase occurs follows from
the flow through its node: the weights of the edges that leave it plus the
places where a piece of text ends with it.

Phrases are wanted from a least number of occurrences on.  No rarer word, pair or
triple of neighbours can be part of one, so texts are cut at all three before any
run is written out.  Each is only counted where the shorter ones in it are
frequent, which bitmaps of fixed size tell.  A chance collision in them leaves a
rare run in the graph, where its exact count removes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.session import scratch_path

#: Bits of each bitmap of frequent words, pairs or triples: 8 MB.
_BITMAP_BITS = 26
#: Words of the longest runs that have a bitmap; few rare runs are made of frequent triples only.
_LONGEST_CUT = 3
#: Text that is worked on at once.
_CHUNK_BYTES = 1 << 19
#: Bits of one row of ``bitmap_construct_agg``.
_ROW_BITS = 32768

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[list(b".,;:!?\x0b\x0c\r")] = ord("\n")


class _Words:
    """The words of many texts: hashes that also tell languages apart, and which of them stand side by side in a piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flat.utf8(batch.column("text"))
        self.data = _FOLDED[data]
        self.starts, self.ends = flat.words(self.data, offsets)
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        lang, bounds = flat.utf8(batch.column("lang"))
        # Mixed once more: short names and short words must not differ by the same amount.
        self.lang = flat.mix(flat.mix(flat.keys(lang, bounds[:-1], np.diff(bounds))))[self.text]
        self.keys = flat.mix(flat.keys(self.data, self.starts, self.ends - self.starts) + self.lang)
        breaks = np.cumsum(self.data == ord("\n"))[self.starts]
        self.linked = (self.text[1:] == self.text[:-1]) & (breaks[1:] == breaks[:-1])

    def runs(self, at: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """A hash of each run of ``sizes`` words that begins at the places ``at``."""
        keys, sizes = self.keys[at], np.broadcast_to(sizes, len(at))
        for step in range(1, sizes.max(initial=1)):
            more = np.flatnonzero(sizes > step)
            keys[more] = flat.mix(keys[more] + flat.mix(self.keys[at[more] + step]))
        return keys

    def uncut(self, bitmaps: list[np.ndarray], longest: int) -> np.ndarray:
        """How many words, up to ``longest``, stand together from each place on; 0 at a rare word.

        ``bitmaps`` tell the frequent words, pairs and so on; a longer run needs all of those in it.
        """
        sizes, at = np.zeros(len(self.keys), np.int64), np.arange(len(self.keys))
        for size in range(1, longest + 1):
            if size > 1:
                at = at[:-1][np.diff(at) == 1]
            if size == 2:
                at = at[self.linked[at]]
            if size <= len(bitmaps):
                at = at[_frequent(bitmaps[size - 1], self.runs(at, size))]
            sizes[at] = size
        return sizes

    def phrases(self, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The text of each run, with single spaces between its words."""
        last = np.cumsum(sizes)
        word = np.repeat(at - last + sizes, sizes) + np.arange(sizes.sum())
        length = self.ends[word] - self.starts[word] + 1
        text = flat.gather(np.append(self.data, np.uint8(32)), self.starts[word], length)
        end = np.cumsum(length)
        text[end - 1] = 32
        text = np.delete(text, end[last - 1] - 1)
        offsets = np.append(0, end[last - 1] - np.arange(1, len(at) + 1))
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _frequent(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
    return bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def _half(keys: np.ndarray) -> np.ndarray:
    """Half of each hash: enough for the bitmaps, and less to shuffle."""
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words by language within each batch."""
    for batch in flat.chunks(batches, "text", _CHUNK_BYTES):
        w = _Words(batch)
        keys, first, n = np.unique(w.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(w.text[first])), pa.array(_half(keys)), pa.array(n)], ["lang", "key", "n"])


def _count_runs(bitmaps: list[np.ndarray]):
    """Count the runs of one word more than ``bitmaps`` tell of, where all shorter runs in them are frequent."""
    size = len(bitmaps) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text", _CHUNK_BYTES):
            w = _Words(batch)
            at = np.flatnonzero(w.uncut(bitmaps, size) == size)
            keys, n = np.unique(_half(w.runs(at, size)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return count


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap with the leading bits of every ``key`` set; its size does not depend on the data."""
    place = F.shiftrightunsigned("key", 32 - _BITMAP_BITS) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << _BITMAP_BITS) // 8, np.uint8)
    for r in rows.collect():
        bitmap[(r.row - 1) * _ROW_BITS // 8 : r.row * _ROW_BITS // 8] = np.frombuffer(r.bits, np.uint8)
    return bitmap


def _longest_runs(bitmaps: list[np.ndarray], longest: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text", _CHUNK_BYTES):
            w = _Words(batch)
            sizes = w.uncut(bitmaps, longest)
            first = np.flatnonzero(sizes)
            _, one, n = np.unique(w.runs(first, sizes[first]), return_index=True, return_counts=True)
            first = first[one]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(w.text[first])), w.phrases(first, sizes[first]), pa.array(sizes[first].astype(np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"]
            )

    return write


def count_phrases(texts: DataFrame, min_count: int, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words by language, and the number of all words of each language.

    ``texts`` has the columns ``lang`` and ``text``.  The first table has
    ``lang, phrase, size, n`` for every phrase with ``min_count`` occurrences or
    more, the second ``lang, words``.
    """
    spark = texts.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    counts = texts.mapInArrow(_count_words, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    # Rarer words only add to the size of their language: all of them share one row without key.
    frequent = F.when(F.col("n") >= min_count, F.col("key"))
    counts = stored(counts.groupBy("lang", frequent.alias("key")).agg(F.sum("n").alias("n")), "word-counts")
    bitmaps = [_bitmap(counts.where("key is not null"))]
    for _ in range(2, min(longest, _LONGEST_CUT) + 1):
        runs = texts.mapInArrow(_count_runs([*bitmaps]), "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
        bitmaps.append(_bitmap(runs.where(F.col("n") >= min_count)))
    edges = texts.mapInArrow(_longest_runs(bitmaps, longest), "lang string, phrase string, size int, n long")
    edges = stored(edges.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "phrase-edges")

    flow, found = edges.where(F.col("size") == longest), []
    for size in range(longest, 0, -1):
        found.append(flow.where(F.col("n") >= min_count))
        if size > 1:
            leaving = flow.select("lang", F.substring_index("phrase", " ", size - 1).alias("phrase"), "n")
            ending = edges.where(F.col("size") == size - 1).select("lang", "phrase", "n")
            flow = leaving.unionByName(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            flow = stored(flow.select("lang", "phrase", F.lit(size - 1).alias("size"), "n"), "phrase-flow")
    phrases = found[0]
    for shorter in found[1:]:
        phrases = phrases.unionByName(shorter)
    return phrases, stored(counts.groupBy("lang").agg(F.sum("n").alias("words")), "language-sizes")


def _outside_unary_paths(phrases: DataFrame) -> DataFrame:
    """Phrases that do not always stand inside the same longer one.

    If all of a phrase's flow goes on to one word, or comes from one, phrase and
    word form one path, which the longer phrase stands for.  A phrase inside a
    much longer one is also inside each one between them, so one word is enough
    to look at.
    """
    longer = phrases.where("size > 2")
    first = longer.select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase"), "n")
    last = longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"), "n")
    return phrases.join(first.unionByName(last), ["lang", "phrase", "n"], "left_anti")


def association(a: str, n: str, left: str, right: str) -> Column:
    """The whole part of ``1000 * a * n / (left * right)``; decimals of 38 digits hold the products exactly."""
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    return F.call_function("div", F.lit(1000) * whole(a) * whole(n), whole(left) * whole(right))


def find_collocations(documents: DataFrame, min_count: int = 100, longest: int = 5, limit: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``limit`` best phrases of two to ``longest`` words of each language.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line
    breaks; words are what spaces and tabs separate.  A phrase counts from
    ``min_count`` occurrences on, unless it always stands inside the same longer
    one.  It is cut in two where the parts explain it best; with ``a``, ``l`` and
    ``r`` occurrences of the whole and both parts among ``n`` words, its score is
    the whole part of ``1000 * a * n / (l * r)``, of equal cuts the first.
    Phrases are ranked by score, then ``a``, then their bytes.

    A null language is ``und``, a null text has no words, repeated rows count
    each, other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_column}`").alias("text"))
    phrases, totals = count_phrases(texts, min_count, longest)
    path = scratch_path(spark, "phrases")
    phrases.write.parquet(path)
    phrases = spark.read.parquet(path)

    cut = _outside_unary_paths(phrases.where("size > 1")).select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    path = scratch_path(spark, "phrase-cuts")
    cut.write.parquet(path)
    cut = spark.read.parquet(path)
    parts = [phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]
    cut = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).join(totals, "lang")
    cut = cut.withColumn("score", association("a", "words", "l", "r"))
    best = cut.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
