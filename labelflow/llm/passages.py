"""Removal of passages that occur more than once in a corpus.

Every byte goes that is covered by a string of ``length`` bytes which also
starts anywhere else, in the same text or another one.  Texts are compared as
UTF-8 bytes and strings never cross from one text into the next.

Sorting all suffixes of a corpus would shuffle many times its size.  Here each
string of ``length`` bytes is represented by the short gram inside it whose hash
is smallest.  Neighbouring strings mostly share that anchor and equal strings
always do, so one small row per anchor finds the places that can repeat:

1. Anchors are counted, with the smallest and largest hash of the whole stretch
   around them.  Anchors that occur once are done, and those that always have the
   same stretch around them are removed with it.
2. For anchors inside different stretches, one stretch of each kind is fetched
   and all its strings are sorted as suffixes, comparing them by prefix hashes
   and binary search (``suffix_sort``); equal neighbours are checked byte by byte.
   An anchor with very many kinds of stretches does not fit one task.  Its strings
   are counted by two hashes first, two of each that recurs are sorted, and what
   the sort confirms is joined back to all places of the string.
3. The removed ranges go back to their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.llm.identity import digest
from labelflow.llm.suffix_sort import PrefixHashes, repeated
from labelflow.session import scratch_path

#: Stretches sorted together in one task.  An anchor with more kinds of
#: stretches than this has its strings counted before two of each are sorted.
STRETCHES_PER_GROUP = 8_000

_ANCHORS = "anchor long, stretch long, id long, part long, first int, n int, at int"
_CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _gram(length: int) -> int:
    """Bytes of the gram that represents a string: long enough to be rare, short enough to leave many candidates."""
    return max(1, min(32, length // 4))


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash among each ``width`` neighbours, the leftmost of equal ones."""
    low = np.uint64(2**32 - 1)
    best, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while span * 2 <= width:
        best, span = np.minimum(best[:-span], best[span:]), span * 2
    if span < width:
        best = np.minimum(best[: span - width], best[width - span :])
    return (best & low).astype(np.int64)


def _anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = _gram(length)
        for batch in flat.chunks(batches, "text"):
            data, offsets = flat.utf8(batch.column("text"))
            if len(data) < length:
                continue
            hashes = PrefixHashes(data)
            grams = hashes.windows(gram)
            anchor = _smallest(grams, length - gram + 1)
            sizes = np.maximum(np.diff(offsets) - length + 1, 0)
            starts = np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
            text = np.repeat(np.arange(batch.num_rows), sizes)
            anchor = anchor[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            new = np.flatnonzero(new)
            first, text, anchor = starts[new], text[new], anchor[new]
            n = np.diff(np.append(new, len(starts)))
            stretch = flat.mix(hashes.of(first, n + length - 1) ^ (anchor - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[anchor].view(np.int64)),
                    pa.array(stretch.view(np.int64)),
                    batch.column("id").take(pa.array(text)),
                    batch.column("part").take(pa.array(text)),
                    pa.array((first - offsets[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array((anchor - first).astype(np.int32)),
                ],
                ["anchor", "stretch", "id", "part", "first", "n", "at"],
            )

    return find


def _wanted(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row of the text, anchor, first string, number of strings, distance to the anchor and openness of each wanted stretch."""
    wanted = batch.column("wanted")
    text = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
    return text, *(x.to_numpy(zero_copy_only=False) for x in wanted.flatten().flatten())


def _fetch(length: int, groups: int):
    """Cut the wanted stretches out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text"):
            data, offsets = flat.utf8(batch.column("text"))
            text, anchor, first, n, at, open_ = _wanted(batch)
            start, size = offsets[text] + first, n + length - 1
            for i in range(0, len(n), 10_000):
                part = slice(i, i + 10_000)
                ends = np.concatenate([[0], np.cumsum(size[part])]).astype(np.int32)
                bytes_ = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat.gather(data, start[part], size[part]))])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[part] % groups),
                        pa.array(anchor[part]),
                        batch.column("id").take(pa.array(text[part])),
                        batch.column("part").take(pa.array(text[part])),
                        pa.array(first[part]),
                        pa.array(at[part]),
                        pa.array(open_[part]),
                        bytes_,
                    ],
                    ["bucket", "anchor", "id", "part", "first", "at", "open", "bytes"],
                )

    return cut


def _strings(length: int):
    """Every string of the wanted stretches as two independent hashes, without its bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text"):
            data, offsets = flat.utf8(batch.column("text"))
            text, _, first, n, _, open_ = _wanted(batch)
            row = np.repeat(np.arange(len(n)), n)
            first = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            text, start = text[row], offsets[text[row]] + first
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(flat.keys(data, start, np.full(len(start), length)).view(np.int64)),
                    pa.array(PrefixHashes(data).of(start, length).view(np.int64)),
                    batch.column("id").take(pa.array(text)),
                    batch.column("part").take(pa.array(text)),
                    pa.array(first.astype(np.int32)),
                    pa.array(open_[row]),
                ],
                ["string", "check", "id", "part", "first", "open"],
            )

    return find


def _sort(length: int):
    """Ranges of the open stretches whose strings occur in another stretch as well."""

    def find(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, offsets = flat.utf8(table["bytes"].chunk(0))
        n = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = table["at"].to_numpy()[row] - step
        anchor = table["anchor"].to_numpy()[row]
        order = np.lexsort((at, anchor))
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(at[order]) != 0) | (anchor[order][1:] != anchor[order][:-1])
        found = np.zeros(len(row), bool)
        found[order] = repeated(data, offsets[row[order]] + step[order], np.cumsum(new), length)
        found &= table["open"].to_numpy()[row]
        hit = np.flatnonzero(found)
        begin = np.ones(len(hit), bool)
        begin[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
        begin = np.flatnonzero(begin)
        last = hit[np.append(begin[1:], len(hit)) - 1] if len(hit) else hit
        hit = hit[begin]
        first = table["first"].to_numpy()[row[hit]] + step[hit]
        rows = pa.array(row[hit])
        end = first + (last - hit) + length
        return pa.table({"anchor": table["anchor"].take(rows), "id": table["id"].take(rows), "part": table["part"].take(rows), "start": pa.array(first.astype(np.int32)), "end": pa.array(end.astype(np.int32))})

    return find


def _cut(text: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """What is left of each text without its spans."""
    data, offsets = flat.utf8(text)
    owner = np.repeat(np.arange(len(text)), np.diff(spans.offsets.to_numpy()))
    start, end = (x.to_numpy(zero_copy_only=False) + offsets[owner] for x in spans.flatten().flatten())
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change[:-1]) > 0
    if whole_characters and gone.any():
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, letters), np.diff(np.append(letters, len(data))))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= gone[edges]
    removed = flat.row_sums(gone, offsets)
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.array(removed), pa.array(flat.row_sums(begins, offsets)), kept], ["n_bytes", "n_removed", "n_spans", "kept"])


def _cut_all(text: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    """``_cut`` for a few texts at a time, since it needs some 30 bytes for each byte of text."""
    few = flat.chunks(iter([pa.RecordBatch.from_arrays([text, spans], ["text", "spans"])]), "text")
    parts = [_cut(b.column("text"), b.column("spans"), whole_characters) for b in few]
    return pa.concat_arrays(parts) if parts else _cut(text, spans, whole_characters)


def _same(left: DataFrame, right: DataFrame) -> Column:
    return (left["id"] == right["id"]) & (left["part"] == right["part"])


def remove_repeated_passages(
    documents: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", into: str = "passages", per_group: int = STRETCHES_PER_GROUP, whole_characters: bool = False
) -> DataFrame:
    """The rows of ``documents`` with a struct ``into``: n_bytes, n_removed, n_spans and the kept bytes.

    A removed span is a maximal run of removed bytes.  Kept bytes are binary,
    because a span may end inside a character; with ``whole_characters`` such
    characters go too and the rest can be cast to a string.

    * A null text counts as empty; texts shorter than ``length`` stay whole.
    * Rows may share an id or have none; a row that repeats id and text is one
      more copy, so both copies go.
    * All columns come back as they were; one that is called ``into`` is replaced.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    # Both halves of one digest stand for a row, so that neither a missing nor a shared id mixes up two texts.
    id_, part = digest(F.col(f"`{id_column}`"), text)
    rows = documents.select(id_.alias("id"), part.alias("part"), F.struct("*").alias("row"))
    texts = documents.select(id_.alias("id"), part.alias("part"), text.alias("text"))
    long_texts = texts.where(F.octet_length("text") >= length)
    anchors = long_texts.mapInArrow(_anchors(length), _ANCHORS)

    seen = anchors.groupBy("anchor").agg(F.count("*").alias("total"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
    seen = seen.where("total > 1").select("anchor", (F.col("low") == F.col("high")).alias("alike"))
    # Stored, so that the join below starts from plain tables and Spark can split an anchor that many places share.
    path = scratch_path(spark, "anchors-seen-twice")
    seen.write.parquet(path)
    seen = spark.read.parquet(path)
    path = scratch_path(spark, "repeated-anchors")
    anchors.join(seen, "anchor").write.parquet(path)
    anchors = spark.read.parquet(path)

    differing = anchors.where("not alike")
    kinds = differing.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("id", "part", "first", "n", "at")).alias("one"))
    path = scratch_path(spark, "kinds-of-stretches")
    kinds.write.parquet(path)
    kinds = spark.read.parquet(path)
    copied = anchors.where("alike").unionByName(differing.join(kinds.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"]))
    copied = copied.select("id", "part", F.col("first").alias("start"), (F.col("first") + F.col("n") + (length - 1)).alias("end"))

    path = scratch_path(spark, "crowded-anchors")
    kinds.groupBy("anchor").count().where(F.col("count") > per_group).select("anchor").write.parquet(path)
    crowded = F.broadcast(spark.read.parquet(path))
    stretch = F.struct("anchor", "one.first", "one.n", "one.at", (F.col("copies") == 1).alias("open"))
    place = ["id", "part", "start", "end"]

    def inside(wanted: DataFrame) -> DataFrame:
        """The texts of the wanted stretches, each with a list of them."""
        wanted = wanted.groupBy("id", "part").agg(F.collect_list("stretch").alias("wanted"))
        return long_texts.join(wanted, _same(long_texts, wanted)).select(long_texts["id"], long_texts["part"], "text", "wanted")

    def sort(wanted: DataFrame, groups: int) -> DataFrame:
        stretches = inside(wanted).mapInArrow(_fetch(length, groups), "bucket long, anchor long, id long, part long, first int, at int, open boolean, bytes binary")
        return stretches.groupBy("bucket").applyInArrow(_sort(length), "anchor long, id long, part long, start int, end int")

    few = kinds.join(crowded, "anchor", "left_anti").select("one.id", "one.part", stretch.alias("stretch"))
    sorted_ = sort(few, kinds.count() // per_group + 1).select(place)

    if not crowded.isEmpty():
        many = kinds.join(crowded, "anchor", "left_semi").select("one.id", "one.part", stretch.alias("stretch"))
        path = scratch_path(spark, "crowded-strings")
        inside(many).mapInArrow(_strings(length), "string long, check long, id long, part long, first int, open boolean").write.parquet(path)
        strings = spark.read.parquet(path)
        # Counted without their places first, because most strings of such an anchor occur once.
        path = scratch_path(spark, "recurring-strings")
        strings.groupBy("string", "check").count().where("count > 1").select("string", "check").write.parquet(path)
        recurring = spark.read.parquet(path)
        path = scratch_path(spark, "recurring-places")
        strings.join(recurring, ["string", "check"]).write.parquet(path)
        strings = spark.read.parquet(path)
        where = F.struct("id", "part", "first")
        path = scratch_path(spark, "two-of-each-string")
        strings.groupBy("string", "check").agg(F.min(where).alias("low"), F.max(where).alias("high")).write.parquet(path)
        twice = spark.read.parquet(path)
        # Each of the two is a stretch of one string, and its hash stands for the anchor.
        two = twice.select("string", F.explode(F.array("low", "high")).alias("one"))
        one = F.struct(F.col("string").alias("anchor"), "one.first", F.lit(1).alias("n"), F.lit(0).alias("at"), F.lit(True).alias("open"))
        equal = sort(two.select("one.id", "one.part", one.alias("stretch")), 2 * twice.count() // per_group + 1)
        equal = twice.join(equal.select(F.col("anchor").alias("string")), "string", "left_semi").select("string", "check")
        again = strings.where("open").join(equal, ["string", "check"])
        sorted_ = sorted_.unionByName(again.select("id", "part", F.col("first").alias("start"), (F.col("first") + length).alias("end")))

    spans = copied.unionByName(sorted_).groupBy("id", "part").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    cut = F.arrow_udf(lambda text, spans: _cut_all(text, spans, whole_characters), _CUT)
    joined = rows.join(spans, _same(rows, spans), "left").select("row", F.coalesce("spans", none).alias("spans"))
    joined = joined.select("row", cut(F.col("row").getField(text_column), "spans").alias("cut"))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c != into], F.col("cut").alias(into))

