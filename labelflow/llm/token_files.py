"""Token ids on disk, packed to the bits that the vocabulary needs.

A token file is a Parquet folder of blocks, in order of document id.  Each block
holds the ids of some documents as one stream of fixed-width integers, the
stream position where each document ends, and the number of ids before the
block in its file.  A reader finds any id by its position without unpacking what
lies before it, and numpy unpacks a block in one step.  Parquet gives the
blocks Spark's atomic, repeatable writes and works on every store that Spark
reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.llm.library_tokens import TokenizerFile, byte_level_ids
from labelflow.llm.pieces import PIECED_BYTES


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    every = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(every.ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` up to ``end``."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[start:end].astype(np.int64)
    first, last = start * bits // 8, -(-end * bits // 8)
    every = np.unpackbits(np.frombuffer(packed, np.uint8)[first:last], bitorder="little")[start * bits - first * 8 :][: (end - start) * bits]
    wide = np.zeros((end - start, 32), np.uint8)
    wide[:, :bits] = every.reshape(-1, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel().astype(np.int64)


def _blocks(file: TokenizerFile, bits: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, number = TaskContext.get().partitionId(), 0, 0
        for batch in flat.chunks(batches, "text", PIECED_BYTES):
            ids, n = byte_level_ids(file, batch.column("text"))
            ends = np.cumsum(n + 1)
            out = np.full(int(ends[-1]), end_id, np.int64)
            inside = np.ones(len(out), bool)
            inside[ends - 1] = False
            out[inside] = ids
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number]), pa.array([before]), pa.array([bits], pa.int32()), pa.array([len(out)]), pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id")), pa.array([ends.tolist()]), pa.array([pack(out, bits)], pa.binary())],
                ["part", "block", "before", "bits", "n_ids", "documents", "ends", "packed"],
            )
            before, number = before + len(out), number + 1

    return write


def write_tokens(documents: DataFrame, path: str, file: TokenizerFile, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with a byte-level tokenizer, end it with ``end_id``, and write the ids to ``path``.

    Documents are in ascending order of id, those without one first; rows that
    share an id are in order of text.  A null text has only the end id.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    bits = max(file.load().get_vocab_size() - 1, end_id, 1).bit_length()
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(_blocks(file, bits, end_id), f"part int, block long, before long, bits int, n_ids long, documents array<{kind}>, ends array<long>, packed binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """``id, start, ids`` of every document: its ids and how many ids lie before it in the whole file.

    With ``as_bytes`` the ids are binary, four bytes each with the lowest first.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["documents"].dataType.elementType.simpleString()
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    bases = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base, bits, packed = (batch.column(c)[row].as_py() for c in ("base", "bits", "packed"))
                ends = batch.column("ends")[row].values.to_numpy()
                ids = unpack(packed, bits, 0, int(ends[-1]))
                bounds = np.concatenate([[0], ends])
                if as_bytes:
                    lists = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                else:
                    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("documents")[row].values, pa.array(base + bounds[:-1]), lists], ["id", "start", "ids"])

    # One row per written file.
    rows = blocks.join(F.broadcast(bases), "part").select((F.col("base") + F.col("before")).alias("base"), "bits", "documents", "ends", "packed")
    return rows.mapInArrow(read, f"id {kind}, start long, ids {'binary' if as_bytes else 'array<int>'}")


def read_range(spark: SparkSession, path: str, start: int, end: int) -> list[int]:
    """The ids from position ``start`` up to ``end`` of the whole file; only the blocks that hold them are read."""
    blocks = spark.read.parquet(path)
    sizes = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    found, base = [], 0
    for part in sorted(sizes):
        if base < end and base + sizes[part] > start:
            wanted = blocks.where((F.col("part") == part) & (F.col("before") < end - base) & (F.col("before") + F.col("n_ids") > start - base)).orderBy("block")
            for r in wanted.collect():
                at = base + r.before
                found += unpack(r.packed, r.bits, max(start - at, 0), min(end - at, r.n_ids)).tolist()
        base += sizes[part]
    return found
