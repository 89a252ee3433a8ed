"""Loading the landed line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, optionally projecting columns.

    Projecting here lets the Parquet scan read only the needed columns.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns:
        df = df.select(*columns)
    return df


def once_per_key(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep one row per ``key`` when rows that share a key are exact copies.

    Replayed rows repeat their key with identical values.  The deduplication
    is aggregated partially in every task before the shuffle, so a key copied
    many times (even a third of all rows) sends at most one copy per task,
    and the result is hash-partitioned by ``key``: every later per-key
    aggregation or window runs without another exchange.  Callers project and
    filter first, so the shuffle carries only what is used.
    """
    return df.dropDuplicates([key])
