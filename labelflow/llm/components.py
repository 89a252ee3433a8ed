"""Connected components of a link table that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import scratch_path


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Give every a, with its neighbours in b, the smallest of them all."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns a and b), root being its component's smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep the
    components and turn them into stars, in about as many passes as the
    logarithm of the longest chain.  Links live in the shared checkpoint folder
    between passes; only two numbers per pass come to the Spark driver.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = now
        larger = _to_smallest(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _to_smallest(larger)
        links = smaller.select("b", "low").unionByName(smaller.select(F.col("a").alias("b"), "low")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
