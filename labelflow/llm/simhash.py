"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it.  Documents whose fingerprints differ in few bits are linked,
links chain into groups, and each group is known by its smallest document id.

Copies share a fingerprint, so only distinct fingerprints are compared.  Two of
them that differ in at most three bits agree on one of any four parts of their
bits; they are dealt out by each part in turn and searched with a Gray-order
index (``gray_index``) inside each share.  A share that is too large for one
task is dealt out again by parts of its remaining bits, which loses no link and
ends by itself, because few fingerprints agree on most bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.llm.components import components
from labelflow.llm.gray_index import linked
from labelflow.llm.identity import digest
from labelflow.session import scratch_path

#: Most fingerprints with a common part that one task compares.
SHARE = 20_000

_SEED = 42


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each text's word shingles, and how many each text has."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = flat.words(data, offsets)
    lengths = ends - starts
    joined = flat.gather(np.append(data, np.uint8(32)), starts, lengths + 1)
    ends = np.cumsum(lengths + 1)
    joined[ends - 1] = 32
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.repeat(first_word[:-1] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
    last = first + np.repeat(np.minimum(n_words, size), n) - 1
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    spans = zip((ends - lengths - 1)[first].tolist(), (ends[last] - 1).tolist(), strict=True)
    return np.fromiter((digest(view[a:b], _SEED) for a, b in spans), np.uint64, len(first)), n


def majority_bits(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per text from its shingle hashes; zero without any."""
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        first = (np.cumsum(n) - n)[some]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first)
            out[some] |= (2 * ones > n[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprints(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text"):
            codes = majority_bits(*shingle_hashes(*flat.utf8(batch.column("text")), size))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(codes.view(np.int64))], ["id", "part", "code"])

    return find


def _parts(fixed: int, n: int) -> list[int]:
    """The masks that fix one more of n parts of the bits that ``fixed`` leaves free."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in free[i::n]) for i in range(n) if free[i::n]]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _deal(codes: DataFrame, masks: list[int], bits: int) -> DataFrame:
    """Each fingerprint once under every mask one step beyond its own."""
    each = {fixed: F.array(*[F.lit(_signed(m)) for m in _parts(fixed, bits + 1)]) for fixed in masks}
    next_ = F.coalesce(*[F.when(F.col("mask") == _signed(fixed), parts) for fixed, parts in each.items()])
    return codes.select("code", F.explode(next_).alias("mask")).withColumn("common", F.col("code").bitwiseAND(F.col("mask")))


def _search(bits: int):
    def find(table: pa.Table) -> pa.Table:
        mask, common, code = (table[c].to_numpy() for c in ("mask", "common", "code"))
        order = np.lexsort((common, mask))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(mask[order]) != 0) | (np.diff(common[order]) != 0)
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new)
        first = linked(code.view(np.uint64), group, bits)
        apart = np.flatnonzero(code[first] != code)
        return pa.table({"a": code[apart], "b": code[first[apart]]})

    return find


def links(codes: DataFrame, bits: int, share: int = SHARE) -> DataFrame:
    """Enough links ``a, b`` between distinct fingerprints to connect all that differ in at most ``bits`` bits."""
    found, masks = None, [0]
    open_ = codes.select("code", F.lit(0).cast("long").alias("mask"))
    while masks:
        dealt = _deal(open_, masks, bits)
        sizes = dealt.groupBy("mask", "common").count()
        large = sizes.where(F.col("count") > share).drop("count")
        total, masks = sizes.agg(F.sum("count"), F.collect_set(F.when(F.col("count") > share, F.col("mask")))).first()
        masks = [m % (1 << 64) for m in masks]
        small = dealt.join(large, ["mask", "common"], "left_anti") if masks else dealt
        tasks = F.pmod(F.xxhash64("mask", "common"), F.lit((total or 0) // share + 1))
        pairs = small.groupBy(tasks.alias("task")).applyInArrow(_search(bits), "a long, b long")
        found = pairs if found is None else found.unionByName(pairs)
        open_ = dealt.join(large, ["mask", "common"], "left_semi").select("code", "mask")
    return found


def _grouped(documents: DataFrame, id_column: str, text_column: str, size: int, bits: int, share: int) -> DataFrame:
    """``id, part, code`` of each row and, as ``one``, the id and part of the first row of its group."""
    spark = documents.sparkSession
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.struct(*digest(text)).alias("part"), text.alias("text"))
    path = scratch_path(spark, "fingerprints")
    rows.mapInArrow(_fingerprints(size), f"id {kind}, part struct<col1:long,col2:long>, code long").write.parquet(path)
    rows = spark.read.parquet(path)
    codes = rows.groupBy("code").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "part")).alias("one"))
    roots = components(links(codes, bits, share))
    codes = codes.join(roots, codes["code"] == roots["node"], "left").select("code", "one", F.coalesce("root", "code").alias("root"))
    ones = codes.groupBy("root").agg(F.min("one").alias("one"))
    return rows.join(codes.select("code", "root").join(ones, "root").select("code", "one"), "code")


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3, bits: int = 3, share: int = SHARE) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer than ``size`` words is one shingle; a text without
    words, null included, has fingerprint zero and links like any other.
    ``component_id`` is the smallest id in the group, null only where no row of
    the group has an id.
    """
    found = _grouped(documents, id_column, text_column, size, bits, share)
    return found.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("one.id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3, bits: int = 3, share: int = SHARE) -> DataFrame:
    """The rows of ``documents`` without near duplicates: of each group the row with the smallest id stays.

    Rows that repeat an id and text count as one; rows without an id stay only
    where their group has no row with one.
    """
    found = _grouped(documents, id_column, text_column, size, bits, share)
    first = found.where(F.col("id").eqNullSafe(F.col("one.id")) & (F.col("part") == F.col("one.part"))).select("id", "part").distinct()
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.struct(*digest(F.coalesce(F.col(f"`{text_column}`"), F.lit("")))).alias("part"), F.struct("*").alias("row"))
    kept = rows.join(first, rows["id"].eqNullSafe(first["id"]) & (rows["part"] == first["part"]), "left_semi")
    return kept.dropDuplicates(["id", "part"]).select("row.*")
