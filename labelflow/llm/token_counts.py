"""Token counts through a cache of texts that were counted before.

The cache is a Parquet folder of text digests, tokenizer digests and counts.
Texts that differ only in ways the tokenizer ignores share a digest.  A run
looks its texts up, counts each distinct missing text once, appends the counts
and reads all results from the cache, so the next run over mostly known texts
only hashes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import flat
from labelflow.llm.library_tokens import TokenizerFile, count_by_word, count_whole
from labelflow.llm.pieces import PIECED_BYTES
from labelflow.session import scratch_path

_CACHE = "content binary, tokenizer string, n_tokens long"


def _content(text: Column, by_word: bool) -> Column:
    """What decides a text's count: with ``by_word``, how much white space stands between words does not."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if by_word else text


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``, empty if there is none yet."""
    try:
        return spark.read.schema(_CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CACHE)


def count_tokens(documents: DataFrame, file: TokenizerFile, cache: str, text_column: str = "text", by_word: bool = False, into: str = "n_tokens") -> DataFrame:
    """The rows of ``documents`` with the number of tokens in ``into``, which replaces a column of that name.

    ``by_word`` suits tokenizers that drop white space: they are asked once per
    distinct word.  Special strings inside texts count as the tokenizer has it
    by default; none are added.  A null text has as many tokens as an empty one.
    """
    spark = documents.sparkSession
    count = count_by_word if by_word else count_whole

    def count_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flat.chunks(batches, "text", PIECED_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([file.digest] * batch.num_rows), pa.array(count(file, batch.column("text")))], ["content", "tokenizer", "n_tokens"])

    text = _content(F.col(f"`{text_column}`"), by_word)
    digest = F.unhex(F.sha2(text, 256))
    known = read_cache(spark, cache).where(F.col("tokenizer") == file.digest)
    # Repeated texts go first, so that no task receives all copies of one.
    distinct = documents.select(digest.alias("content"), text.alias("text")).dropDuplicates(["content"])
    missing = distinct.join(known, "content", "left_anti")
    missing.mapInArrow(count_missing, _CACHE).write.mode("append").parquet(cache)

    # Two runs at once may both have added a text.  Stored, so that Spark can split the copies of one text in the join.
    path = scratch_path(spark, "known-counts")
    read_cache(spark, cache).where(F.col("tokenizer") == file.digest).groupBy("content").agg(F.min("n_tokens").alias("n_tokens")).write.parquet(path)
    known = spark.read.parquet(path)
    rows = documents.select(F.struct("*").alias("row"), digest.alias("content")).join(known, "content", "left")
    return rows.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c != into], F.col("n_tokens").alias(into))
