"""Evaluation metrics as single-pass global aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``mse``, ``rmse``, ``r2`` in one aggregation.

    r2 = 1 − Σ(y − ŷ)²/Σ(y − ȳ)²; it is null when every label is equal (or
    there are no rows) and can be negative.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.var_pop(y).alias("var_y"),
    )
    r2 = F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Add ``residual`` = label − prediction."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows``, ``correct``, ``accuracy`` (null without rows)."""
    hit = (F.col(prediction) == F.col(label)).cast("long")
    agg = scored.agg(F.count(F.lit(1)).alias("test_rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    return agg.select(
        "test_rows",
        "correct",
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def accuracy_by(scored: DataFrame, key: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per ``key``: ``test_rows``, ``correct``, ``accuracy``."""
    hit = (F.col(prediction) == F.col(label)).cast("long")
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(hit).alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("lines"))


def round_half_up(c, digits: int = 1):
    """floor(x·10^k + 0.5)/10^k: halves go up, also for negative values."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
