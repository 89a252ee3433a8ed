"""Mixing sources to target weights.

Each source gets a share of the wanted total by its weight, but no source is
used more than ``max_epochs`` times over: what lies above that limit goes to the
other sources by weight, until no source is above it.  A target of 2.3 times a
source's size means that all its documents come twice and a seeded selection
worth 0.3 of its size a third time.

Everything is columns and aggregates.  The selection needs no sort of a source:
documents have a seeded position, sizes are summed by 4,096 ranges of positions,
and only the one range in which the target is reached is looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import scratch_path

_RANGE_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def position(ids: Column, seed: int) -> Column:
    """Seeded position of a document, from 0 to 2**63 - 1."""
    return F.xxhash64(ids, F.lit(seed)).bitwiseAND(F.lit(2**63 - 1))


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """Words per unit of weight once everything above a source's limit is shared out again.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    """
    limit = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        full = F.col("weight") * level >= limit if level else limit <= 0
        used, open_ = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_:
            return level
        new = (total - (used or 0.0)) / open_
        if new <= level:
            return level
        level = new


def plan_mix(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """``source, source_size, target, whole, cut`` for each source.

    ``sizes`` has ``source, size, position`` per document and ``weights`` has
    ``source, weight``.  A document is taken ``whole`` times, and once more if
    its position is at most ``cut``.  ``total`` defaults to the size of all
    documents.  A null source is a source of its own; a source without a weight
    is left out of the mix.
    """
    spark = sizes.sparkSession
    ranges = F.shiftright("position", 63 - _RANGE_BITS)
    path = scratch_path(spark, "source-sizes")
    sizes.groupBy("source", ranges.alias("range")).agg(F.sum("size").alias("size")).write.parquet(path)
    by_range = spark.read.parquet(path)

    sources = by_range.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left")
    path = scratch_path(spark, "source-weights")
    sources.select("source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")).write.parquet(path)
    sources = spark.read.parquet(path)
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources, total, max_epochs)
    target = F.least(F.col("weight") * level, F.col("source_size") * max_epochs)
    plan = sources.select("source", "source_size", target.alias("target"))
    plan = plan.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The range of positions in which the rest is reached, and what is missing at its start.
    reached = by_range.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("range")))
    limits = plan.select(F.col("source").alias("of"), "rest")
    last = reached.join(limits, F.col("source").eqNullSafe(F.col("of")))
    last = last.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest")))
    last = last.select("of", F.col("range").alias("last"), (F.col("rest") - F.col("upto") + F.col("size")).alias("missing"))

    inside = sizes.join(last, F.col("source").eqNullSafe(F.col("of")) & (ranges == F.col("last")))
    inside = inside.groupBy("of", "last", "missing", "position").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("position"))
    # A document on the border is taken if that comes nearer to the target.
    inside = inside.withColumn("taken", upto - F.col("size") / 2 < F.col("missing"))
    start = F.shiftleft("last", 63 - _RANGE_BITS)
    cuts = inside.groupBy("of").agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("position"))), F.first(start) - 1).alias("cut"))
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    path = scratch_path(spark, "mix-plan")
    plan.select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")).write.parquet(path)
    return spark.read.parquet(path)


def repeats(position: Column, plan: DataFrame) -> Column:
    """How often the mix takes a document of a source in ``plan``."""
    return (plan["whole"] + (position <= plan["cut"]).cast("long")).cast("long")


def mix_documents(
    documents: DataFrame, weights: DataFrame, max_epochs: float = 3.0, total: float | None = None, seed: int = 1, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, nought to ``max_epochs`` times.

    Size is the number of words.  Rows that share an id are taken or left
    together, and so are all rows without one.  A null text has size 0.
    """
    columns = [F.col(f"`{c}`") for c in (id_column, text_column, source_column)]
    sizes = documents.select(columns[2].alias("source"), count_words(columns[1]).alias("size"), position(columns[0], seed).alias("position"))
    path = scratch_path(documents.sparkSession, "document-sizes")
    sizes.write.parquet(path)
    plan = plan_mix(documents.sparkSession.read.parquet(path), weights, max_epochs, total)
    rows = documents.select(F.struct("*").alias("row"), columns[2].alias("of"), position(columns[0], seed).alias("position"))
    rows = rows.join(plan, F.col("of").eqNullSafe(plan["source"]))
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), repeats(F.col("position"), plan).cast("int")))).select("row.*")
