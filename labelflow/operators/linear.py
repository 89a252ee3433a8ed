"""Linear and logistic models trained by deterministic full-batch descent.

From w = 0, for t = 1, 2, ...:

    η = step / √t
    w ← (1 − η·reg)·w − η · mean_i((g(w·x_i) − y_i)·x_i)
    stop at the iteration limit, or after a step t > 1 with
    ‖Δw‖ < tol · max(‖w‖, 1)

with g the identity (least squares) or the logistic function.  Each
iteration is one distributed aggregation of the gradient over a training
table that was checkpointed and cached once; the weights live on the driver
as a vector of at most ``num_features`` values and go out with each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import materialize


@dataclass
class LinearModel:
    """Weights of a linear or logistic model, with its training trace."""

    weights: np.ndarray
    intercept: float = 0.0
    iterations: int = 0
    loss_history: list[float] = field(default_factory=list)
    threshold: float | None = None
    kept: dict[int, np.ndarray] = field(default_factory=dict)

    def weights_after(self, steps: int) -> np.ndarray:
        """Weights after that many steps, or the last ones if training stopped before."""
        return self.kept[steps] if steps in self.kept else self.weights

    @property
    def num_features(self) -> int:
        return int(self.weights.shape[0])

    def weights_frame(self, spark: SparkSession, nonzero: bool = True) -> DataFrame:
        """``(bucket, weight)`` rows; only non-zero weights by default."""
        idx = np.nonzero(self.weights)[0] if nonzero else np.arange(self.num_features)
        table = pa.table(
            {
                "bucket": pa.array(idx.astype("int32"), pa.int32()),
                "weight": pa.array(self.weights[idx].astype("float64"), pa.float64()),
            }
        )
        return spark.createDataFrame(table)


def _converged(delta: np.ndarray, w: np.ndarray, tol: float) -> bool:
    return float(np.linalg.norm(delta)) < tol * max(float(np.linalg.norm(w)), 1.0)


def _check_finite(w: np.ndarray) -> None:
    if not np.all(np.isfinite(w)):
        raise ArithmeticError("gradient descent diverged: non-finite weights; lower the step size")


def fit_linear_gd(
    examples: DataFrame,
    num_features: int,
    iterations: int = 100,
    step: float = 1.0,
    reg: float = 0.0,
    tol: float = 0.001,
    early_stop: bool = True,
) -> LinearModel:
    """Least squares without intercept on dense ``label``/``features`` rows.

    The feature width is small, so the weights enter each pass as literals
    and the gradient is one global aggregate with a partial sum per task.
    """
    data = materialize(examples.select(F.col("label").cast("double"), "features"))
    n = data.count()
    w = np.zeros(num_features)
    done = 0
    history: list[float] = []
    if n == 0:
        data.unpersist()
        return LinearModel(w, 0.0, 0, history)
    x = [F.get("features", j) for j in range(num_features)]
    for t in range(1, iterations + 1):
        margin = F.lit(0.0)
        for j in range(num_features):
            margin = margin + F.lit(float(w[j])) * x[j]
        r = margin - F.col("label")
        row = data.agg(*[F.sum(r * x[j]) for j in range(num_features)], F.sum(r * r)).first()
        grad = np.array([float(row[j]) for j in range(num_features)]) / n
        history.append(float(row[num_features]) / (2.0 * n) + 0.5 * reg * float(w @ w))
        eta = step / math.sqrt(t)
        new = (1.0 - eta * reg) * w - eta * grad
        _check_finite(new)
        delta = new - w
        w = new
        done = t
        if early_stop and t > 1 and _converged(delta, w, tol):
            break
    data.unpersist()
    return LinearModel(w, 0.0, done, history)


def linear_margin(features_col: str, weights: np.ndarray, intercept: float = 0.0):
    """``w·x + b`` over a dense ``array<double>`` column, as an expression."""
    m = F.lit(float(intercept))
    for j, wj in enumerate(weights):
        m = m + F.lit(float(wj)) * F.get(features_col, j)
    return m


def predict_linear(examples: DataFrame, model: LinearModel, features_col: str = "features", out: str = "prediction") -> DataFrame:
    """Add ``w·x + b`` for dense feature rows."""
    return examples.withColumn(out, linear_margin(features_col, model.weights, model.intercept))


_PACKED = "y binary, sizes binary, buckets binary, counts binary"
_DOCUMENTS_PER_ROW = 2_000


def _exact(values: np.ndarray, small: type) -> np.ndarray:
    """``values`` in the type ``small`` if that changes none of them, else as they are."""
    fits = values.size == 0 or (values.min() >= 0 and values.max() <= np.iinfo(small).max)
    return short if fits and np.array_equal(short := values.astype(small), values) else values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents ``(y, features)``, thousands to a row, as the bytes of four arrays that each step reads as they are.

    Every step sends all rows to Python, so buckets take two bytes and counts one
    where that holds them exactly.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, _DOCUMENTS_PER_ROW):
            batch = whole.slice(start, _DOCUMENTS_PER_ROW)
            features = batch.column("features")
            bucket, value = (x.to_numpy() for x in features.flatten().flatten())
            arrays = batch.column("y").to_numpy(), features.value_lengths().to_numpy(), _exact(bucket, np.uint16), _exact(value, np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays], ["y", "sizes", "buckets", "counts"])


def _unpack(packed: tuple[pa.BinaryScalar, ...]) -> tuple[np.ndarray, ...]:
    """The arrays of a row that :func:`_pack` made; their lengths tell how many bytes an entry has."""
    y, sizes, bucket, value = (x.as_buffer() for x in packed)
    sizes = np.frombuffer(sizes, "i4")
    entries = int(sizes.sum())
    bucket = np.frombuffer(bucket, "u2" if bucket.size == 2 * entries else "i4")
    return np.frombuffer(y, "f8"), sizes, bucket, np.frombuffer(value, "u1" if value.size == entries else "f8")


def _logistic_sums(w: np.ndarray):
    """Per partition, the gradient's sum for each bucket at weights ``w``; bucket ``len(w)`` has the log loss."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(w) + 1)
        for packed in (row for batch in batches for row in zip(*batch.columns)):
            y, sizes, bucket, value = _unpack(packed)
            doc = np.repeat(np.arange(len(y)), sizes)
            margin = np.bincount(doc, value * w[bucket], len(y))
            residual = np.exp(-np.logaddexp(0.0, -margin)) - y
            sums[:-1] += np.bincount(bucket, value * residual[doc], len(w))
            sums[-1] += np.sum(np.logaddexp(0.0, margin) - margin * y)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums[used])], ["bucket", "total"])

    return add


def fit_logistic_gd(
    rows: DataFrame,
    long: DataFrame,
    num_features: int,
    iterations: int = 100,
    step: float = 1.0,
    reg: float = 0.01,
    tol: float = 0.001,
    keep_steps: tuple[int, ...] = (),
) -> LinearModel:
    """Binary logistic regression with an L2 penalty, no intercept.

    ``rows`` has one row per training document (``id``, ``label`` 0/1);
    ``long`` has the document's sparse features ``id``, ``bucket``, ``value``
    and, when it carries it, ``label`` (otherwise labels are joined from
    ``rows``); null-bucket rows for empty documents are ignored, and they
    still count in the mean.  ``long`` may also have one row per document with
    ``id``, ``label`` and the array ``features`` of bucket and value.  Training
    keeps the documents as packed arrays and sums a partition's gradient with
    array operations.  ``loss_history[t-1]`` is the mean log loss at the weights
    before step t plus ``reg/2·‖w‖²``.  The weights after each of ``keep_steps``
    stay available through ``weights_after``.
    """
    if "features" in long.columns:
        known = F.filter("features", lambda x: x["bucket"].isNotNull() & x["value"].isNotNull())
        documents = long.select(F.col("label").cast("double").alias("y"), known.alias("features")).where(F.size("features") > 0)
    else:
        features = long.where("bucket is not null and value is not null")
        if "label" in long.columns:
            labelled = features.withColumn("y", F.col("label").cast("double"))
        else:
            labelled = features.join(rows.select("id", F.col("label").cast("double").alias("y")), "id")
        entry = F.struct(F.col("bucket").cast("int").alias("bucket"), F.col("value").cast("double").alias("value"))
        documents = labelled.groupBy("id", "y").agg(F.array_sort(F.collect_list(entry)).alias("features")).select("y", "features")
    train = materialize(documents.mapInArrow(_pack, _PACKED))
    n = rows.count()
    n_empty = n - (train.agg(F.sum(F.octet_length("y"))).first()[0] or 0) // 8
    # A task gives a sum for each bucket, so a step has no more tasks than run at once.
    step_rows = train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    w = np.zeros(num_features)
    history: list[float] = []
    done = 0
    kept: dict[int, np.ndarray] = {}
    if n == 0:
        train.unpersist()
        return LinearModel(w, 0.0, 0, history, 0.5)
    for t in range(1, iterations + 1):
        parts = step_rows.mapInArrow(_logistic_sums(w), "bucket int, total double").groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros(num_features + 1)
        sums[parts.column("bucket").to_numpy()] = parts.column("total").to_numpy()
        grad = sums[:-1] / n
        loss_sum = float(sums[-1]) + n_empty * math.log(2.0)
        history.append(loss_sum / n + 0.5 * reg * float(w @ w))
        eta = step / math.sqrt(t)
        new = (1.0 - eta * reg) * w - eta * grad
        _check_finite(new)
        delta = new - w
        w = new
        done = t
        if t in keep_steps:
            kept[t] = w
        if t > 1 and _converged(delta, w, tol):
            break
    train.unpersist()
    return LinearModel(w, 0.0, done, history, 0.5, kept)


def sparse_margin(long: DataFrame, model: LinearModel, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """``(id, margin)`` = w·x per document of a long feature table.

    The weight table has at most ``num_features`` rows, so it is broadcast;
    a document with no features has margin 0.
    """
    spark = long.sparkSession
    weights = model.weights_frame(spark)
    joined = long.join(F.broadcast(weights), "bucket", "left")
    contrib = F.coalesce(F.col("value") * F.col("weight"), F.lit(0.0))
    return joined.groupBy(*keys).agg((F.sum(contrib) + F.lit(float(model.intercept))).alias("margin"))


def predict_binary(
    long: DataFrame, model: LinearModel, threshold: float | None = None, keys: tuple[str, ...] = ("id",)
) -> DataFrame:
    """``(*keys, margin, probability, prediction)`` for a logistic model.

    prediction is 1.0 when σ(margin) > threshold (0.5 by default), else 0.0,
    so a zero margin gives 0.0.
    """
    th = 0.5 if threshold is None else threshold
    if model.threshold is not None and threshold is None:
        th = model.threshold
    scored = sparse_margin(long, model, keys)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.select(
        *keys,
        "margin",
        prob.alias("probability"),
        F.when(prob > F.lit(th), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
