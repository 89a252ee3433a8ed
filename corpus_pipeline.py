"""From raw documents to token ids in five steps, each applied to all that the one before has kept.

``run`` applies the steps to the ``documents`` table of a folder.  Each step is
written as Parquet to the shared checkpoint folder before the next one reads it,
so a lost executor repeats part of one step only.

All steps take null and empty texts, repeated rows, rows without id or source and
an empty table.  The quality rules drop texts of under 50 words, null and empty
ones among them; later steps keep a text that the passage step has emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import passages, quality, queries, simhash, source_mix
from labelflow.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier, which learns from the labelled ones among them."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge_quality(docs, model, into="quality verdict").where("`quality verdict`.kept").drop("quality verdict")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur elsewhere."""
    cut = passages.remove_repeated_passages(docs, into="cut passages", whole_characters=True)
    cut = cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("`cut passages`.kept").cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return source_mix.mix_documents(docs, queries.rotating_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids with their number and digest, and the digest of the text they decode to."""
    return queries.encoding_digests(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in the folder ``sf_dir``."""
    sf_dir = sf_dir.rstrip("/")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
