"""Multinomial naive Bayes over the long feature table.

Fitting is two grouped sums (rows per class, feature mass per class and
bucket), pre-aggregated in every task; only per-class constants reach the
driver.  Scoring joins each document's buckets with one row per bucket that
lists the classes which have seen it, and sums per document and class, so
neither the plan nor the work per bucket grows with classes that lack it.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Scoring tables with more cells (buckets x classes) than this are
# joined by shuffle instead of broadcast.
BROADCAST_CELLS = 20_000_000


@dataclass
class NaiveBayesModel:
    """A fitted model.

    ``labels`` are the classes seen in training, ascending; ``log_prior`` and
    ``log_unseen`` (the log probability of a bucket the class never saw) are
    aligned with them.  ``theta`` holds ``(label, bucket, log_theta)`` for every
    (class, bucket) pair with feature mass.
    """

    labels: list[float]
    log_prior: list[float]
    log_unseen: list[float]
    theta: DataFrame
    num_features: int
    smoothing: float

    def table(self) -> DataFrame:
        """``(label, feature, log_prior, log_theta)`` for the stored pairs."""
        spark = self.theta.sparkSession
        priors = spark.createDataFrame(
            list(zip(self.labels, self.log_prior)), "label double, log_prior double"
        )
        return self.theta.join(F.broadcast(priors), "label").select(
            "label", F.col("bucket").alias("feature"), "log_prior", "log_theta"
        )


def fit_naive_bayes(
    rows: DataFrame,
    long: DataFrame,
    num_features: int,
    smoothing: float = 1.0,
) -> NaiveBayesModel:
    """Fit multinomial naive Bayes with additive smoothing ``smoothing``.

    ``rows`` has one row per training document with ``label``; ``long`` has
    ``label``, ``bucket``, ``value`` (null bucket rows are ignored).  With N
    documents, C classes, n_c documents and S_cj feature mass in class c:
    log_prior_c = ln((n_c + λ)/(N + Cλ)) and
    log_theta_cj = ln((S_cj + λ)/(S_c + Dλ)), D = ``num_features``.
    Negative feature values are an error.
    """
    spark = rows.sparkSession
    lam = float(smoothing)
    counts = {float(r["label"]): int(r["n"]) for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        raise ValueError("naive Bayes needs at least one training row")
    sums = (
        long.where(F.col("bucket").isNotNull())
        .groupBy("label", "bucket")
        .agg(F.sum("value").alias("s"), F.min("value").alias("lo"))
    )
    from labelflow.session import materialize

    sums = materialize(sums)
    per_class = {
        float(r["label"]): (float(r["total"] or 0.0), r["lo"])
        for r in sums.groupBy("label").agg(F.sum("s").alias("total"), F.min("lo").alias("lo")).collect()
    }
    if any(lo is not None and lo < 0 for _, lo in per_class.values()):
        raise ValueError("naive Bayes needs non-negative feature values")
    labels = sorted(counts)
    n_total = sum(counts.values())
    n_classes = len(labels)
    d = float(num_features)
    log_prior = [math.log((counts[c] + lam) / (n_total + n_classes * lam)) for c in labels]
    denom = [per_class.get(c, (0.0, None))[0] + d * lam for c in labels]
    log_unseen = [math.log(lam / den) if lam > 0 else float("-inf") for den in denom]
    consts = spark.createDataFrame(
        [(c, math.log(den)) for c, den in zip(labels, denom)], "label double, log_denom double"
    )
    theta = sums.join(F.broadcast(consts), "label").select(
        F.col("label").cast("double").alias("label"),
        F.col("bucket").cast("int").alias("bucket"),
        (F.log(F.col("s") + F.lit(lam)) - F.col("log_denom")).alias("log_theta"),
    )
    return NaiveBayesModel(labels, log_prior, log_unseen, materialize(theta), int(num_features), lam)


def _numbers(values: list[float]):
    """One constant array, so that the plan does not grow with the number of classes."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>")


def predict_naive_bayes(long: DataFrame, model: NaiveBayesModel, keys: tuple[str, ...] = ("id",), digits: int | None = None) -> DataFrame:
    """Label of the highest log posterior for every document of ``long``.

    ``long`` is ``(id, bucket, value)`` with values of 0 or more; a document with
    only a null-bucket row scores by its priors.  score_c = log_prior_c +
    Σ_j x_j·log_theta_cj, with unseen pairs at log_unseen_c; ties go to the
    smallest label, and with ``digits`` scores that agree to so many decimals are
    ties.  Output: ``keys`` (by default ``id``; more per-document columns may
    ride along), ``prediction`` (the original label value).

    Every bucket lists the classes that have seen it and what each gains over an
    unseen bucket.  A gain is never negative, so the best class is either the best
    among those with gains, or the best when all buckets are taken as unseen.
    """
    spark = model.theta.sparkSession
    classes = spark.createDataFrame(
        [(float(c), i, p, u) for i, (c, p, u) in enumerate(zip(model.labels, model.log_prior, model.log_unseen))],
        "label double, c int, prior double, unseen double",
    )
    gain = F.struct("c", "prior", "unseen", (F.col("log_theta") - F.col("unseen")).alias("gain"))
    side = model.theta.join(F.broadcast(classes), "label").groupBy("bucket").agg(F.collect_list(gain).alias("_gains"))
    if model.num_features * len(model.labels) <= BROADCAST_CELLS:
        side = F.broadcast(side)
    # One more entry, without a class, adds up the values themselves.
    kind = "array<struct<c:int,prior:double,unseen:double,gain:double>>"
    of_none = F.array(F.struct(F.lit(None), F.lit(None), F.lit(None), F.lit(1.0))).cast(kind)
    gains = F.concat(of_none, F.coalesce("_gains", F.array().cast(kind)))
    x = F.coalesce(F.col("value"), F.lit(0.0))
    rows = long.join(side, "bucket", "left").select(*keys, x.alias("_x"), F.inline(gains).alias("c", "prior", "unseen", "gain"))
    sums = rows.groupBy(*keys, "c", "prior", "unseen").agg(F.sum(F.col("_x") * F.col("gain")).alias("s"))
    per_doc = sums.groupBy(*keys).agg(
        F.max(F.when(F.col("c").isNull(), F.col("s"))).alias("_x"),
        F.collect_list(F.when(F.col("c").isNotNull(), F.struct("c", "prior", "unseen", "s"))).alias("_seen"),
    )
    rounded = lambda score: score if digits is None else F.round(score, digits)
    scored = F.transform("_seen", lambda t: F.struct(rounded(t["prior"] + F.col("_x") * t["unseen"] + t["s"]).alias("score"), (-t["c"]).alias("c")))
    plain = F.zip_with(_numbers(model.log_prior), _numbers(model.log_unseen), lambda p, u: rounded(p + F.col("_x") * u))
    per_doc = per_doc.select(*keys, F.array_max(scored).alias("_best"), plain.alias("_plain"))
    first = F.array_position("_plain", F.array_max("_plain")).cast("int")
    best = F.greatest("_best", F.struct(F.array_max("_plain").alias("score"), (1 - first).alias("c")))
    return per_doc.select(*keys, F.element_at(_numbers(model.labels), 1 - best["c"]).alias("prediction"))


def save_naive_bayes(model: NaiveBayesModel, path: str, **notes: float) -> None:
    """Write the model's theta table and parameters, and any ``notes``, under ``path``."""
    names = ("labels", "log_prior", "log_unseen", "num_features", "smoothing")
    params = json.dumps({name: getattr(model, name) for name in names} | notes)
    model.theta.write.mode("overwrite").parquet(f"{path}/theta")
    model.theta.sparkSession.createDataFrame([(params,)], "params string").coalesce(1).write.mode("overwrite").json(f"{path}/params")


def load_naive_bayes(spark: SparkSession, path: str) -> tuple[NaiveBayesModel, dict]:
    """The model that :func:`save_naive_bayes` wrote, and its parameters with the notes."""
    params = json.loads(spark.read.json(f"{path}/params").first()["params"])
    theta = spark.read.parquet(f"{path}/theta")
    return NaiveBayesModel(params["labels"], params["log_prior"], params["log_unseen"], theta, params["num_features"], params["smoothing"]), params
