"""Feature operators: hashed term counts, IDF weighting, vector assembly.

Sparse features are a long table ``(id, bucket, value)`` with one row per
non-zero bucket of a document.  A row whose bucket is null marks a document
with no features, so counts and means still see it.  Everything stays keyed
by the document id: when the input is hash-partitioned by id (as the readers
leave it), grouping per document needs no shuffle, and the only exchange is
the per-bucket aggregate, which is pre-aggregated in every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.hashing import DEFAULT_NUM_FEATURES, hash_bucket


def _bucket_counts(buckets: Column) -> Column:
    """``array<struct<bucket, value>>``, ascending: how often each bucket is in the array ``buckets``.

    Each ``transform`` over a one-element array gives its element a name, so
    that it is computed once.
    """

    def count_runs(b: Column) -> Column:
        is_start = lambda i: (i == 0) | ~F.get(b, i).eqNullSafe(F.get(b, i - 1))
        starts = F.filter(F.sequence(F.lit(0), F.size(b) - 1), is_start)

        def measure(start: Column) -> Column:
            length = lambda p, k: (F.coalesce(F.get(start, k + 1), F.size(b)) - p).cast("double")
            run = lambda p, k: F.struct(F.get(b, p).alias("bucket"), F.when(F.get(b, p).isNotNull(), length(p, k)).alias("value"))
            return F.transform(start, run)

        return F.get(F.transform(F.array(starts), measure), 0)

    nothing = F.array().cast("array<struct<bucket:int,value:double>>")
    return F.when(F.size(buckets) == 0, nothing).otherwise(F.get(F.transform(F.array(F.sort_array(buckets)), count_runs), 0))


def hashing_tf(
    df: DataFrame,
    id_col: str,
    tokens_col: str,
    num_features: int = DEFAULT_NUM_FEATURES,
    keep: Sequence[str] = (),
    vectors: bool = False,
) -> DataFrame:
    """Raw term counts per hash bucket, from an array column of tokens.

    Tokens that share a bucket add up.  Output long table: ``id``, the
    ``keep`` columns (per-document attributes such as a label, carried so no
    join is needed later), ``bucket``, ``value`` (count as double); a document
    with no tokens (an empty or null array) keeps one row with null bucket
    and value.  With ``vectors`` there is one row per document instead, with the
    array ``features`` of bucket and value, ascending by bucket.

    Counting happens inside a document's array of buckets, so a task holds
    four bytes per token rather than a table row.
    """
    buckets = F.transform(tokens_col, lambda t: F.when(t.isNotNull(), hash_bucket(t, num_features)))
    documents = df.select(F.col(id_col).alias("id"), *keep, buckets.alias("buckets"))
    documents = documents.groupBy("id", *keep).agg(F.flatten(F.collect_list("buckets")).alias("buckets"))
    counted = documents.select("id", *keep, _bucket_counts(F.col("buckets")).alias("features"))
    return counted if vectors else counted.select("id", *keep, F.inline_outer("features"))


def hashing_tf_long(tokens: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Term counts per bucket from long tokens ``(id, *keep, token)``; null token = none."""
    b = F.when(F.col("token").isNotNull(), hash_bucket(F.col("token"), num_features))
    return (
        tokens.select("id", *keep, b.alias("bucket"), "token")
        .groupBy("id", *keep, "bucket")
        .agg(F.count("token").cast("double").alias("value"))
        .select("id", *keep, "bucket", F.when(F.col("bucket").isNotNull(), F.col("value")).alias("value"))
    )


def to_arrays(
    long: DataFrame,
    id_col: str = "id",
    idx_name: str = "buckets",
    value_name: str = "counts",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Long sparse rows to ``(id, *keep, <idx_name> ascending, <value_name>)`` arrays.

    Rows that are vectors already (see :func:`hashing_tf`) need no grouping.
    """
    if "features" in long.columns:
        rows = long.select(F.col("id").alias(id_col), *keep, F.filter("features", lambda p: p["bucket"].isNotNull()).alias("_p"))
    else:
        item = F.when(F.col("bucket").isNotNull(), F.struct("bucket", "value"))
        rows = long.groupBy(F.col("id").alias(id_col), *keep).agg(F.array_sort(F.collect_list(item)).alias("_p"))
    return rows.select(
        id_col,
        *keep,
        F.transform("_p", lambda p: p["bucket"]).alias(idx_name),
        F.transform("_p", lambda p: p["value"]).alias(value_name),
    )


def fit_idf(train_long: DataFrame, num_docs: int) -> DataFrame:
    """Inverse document frequency per bucket from training documents.

    ``idf = ln((m + 1) / (doc_freq + 1))`` with ``m = num_docs`` training
    documents, empty ones included.  The long table has one row per
    (document, bucket), so document frequency is a row count per bucket.
    Output: ``bucket``, ``doc_freq``, ``idf``, ``docs``; buckets not listed
    have idf ``ln(m + 1)``.
    """
    m = int(num_docs)
    return (
        train_long.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .select(
            F.col("bucket").cast("int").alias("bucket"),
            "doc_freq",
            F.log((F.lit(m + 1.0)) / (F.col("doc_freq") + 1.0)).alias("idf"),
            F.lit(m).cast("long").alias("docs"),
        )
    )


def apply_idf(long: DataFrame, idf: DataFrame, num_docs: int) -> DataFrame:
    """Multiply term counts by the IDF; unseen buckets get ``ln(m + 1)``.

    The IDF table has at most one row per bucket, so its size is bounded by
    the hash width and it is broadcast.  Adds ``tf`` (the count) and keeps
    ``value`` as the weight.
    """
    unseen = math.log(num_docs + 1.0)
    joined = long.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    others = [c for c in long.columns if c not in ("id", "bucket", "value")]
    return joined.select(
        "id",
        *others,
        "bucket",
        F.col("value").alias("tf"),
        (F.col("value") * F.coalesce(F.col("idf"), F.lit(unseen))).alias("value"),
    )


def dense_to_long(df: DataFrame, id_col: str, features_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Dense ``array<double>`` features to the long table, zeros included."""
    return df.select(
        F.col(id_col).alias("id"), *keep, F.posexplode(features_col).alias("bucket", "value")
    ).withColumn("bucket", F.col("bucket").cast("int"))


def sparse_to_long(df: DataFrame, id_col: str, indices_col: str, values_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parallel index/value arrays to the long table; empty vectors keep a null row."""
    z = F.explode_outer(F.arrays_zip(F.col(indices_col).alias("i"), F.col(values_col).alias("v")))
    return df.select(F.col(id_col).alias("id"), *keep, z.alias("_z")).select(
        "id", *keep, F.col("_z.i").cast("int").alias("bucket"), F.col("_z.v").alias("value")
    )


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` column.

    Rows with a null in any of the columns are left out, as a vector cannot
    hold a missing value.
    """
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep).withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))
