"""Choosing the penalties of an elastic net by held-out error.

An elastic net needs no more from its rows than counts, sums and sums of
products.  One grouped aggregation finds these per fold; every model and every
held-out error then follows from tables of (features + 2)² numbers, so trying
more penalties costs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_products(rows: DataFrame, features: Sequence[str], label: str, fold: Column, n_folds: int) -> np.ndarray:
    """Per fold the sums of products of 1, each feature and the label, in this order.

    Columns are shifted by their overall mean first, which keeps the sums exact
    where a feature's values are large and close together.
    """
    names = [*features, label]
    means = rows.agg(*[F.avg(c) for c in names]).first()
    values = [F.lit(1.0), *[F.col(c) - F.lit(mean or 0.0) for c, mean in zip(names, means, strict=True)]]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    sums = rows.groupBy(fold.alias("fold")).agg(*[F.sum(values[i] * values[j]) for i, j in pairs])
    out = np.zeros((n_folds, len(values), len(values)))
    for number, *products in sums.collect():  # one row per fold
        for (i, j), product in zip(pairs, products, strict=True):
            out[number, i, j] = out[number, j, i] = product
    return out


def elastic_net_line(products: np.ndarray, penalty: float, l1_ratio: float, tol: float = 1e-12, max_iter: int = 10_000) -> np.ndarray:
    """Intercept and weights that minimise the elastic-net loss of the rows behind ``products``.

    The loss is that of :func:`labelflow.operators.ml_models.fit_elastic_net`.
    Coordinate descent; a feature that does not vary has weight 0.
    """
    mean = products[0, 1:] / products[0, 0]
    spread = products[1:, 1:] / products[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0.0))
    varies = scale > 1e-12
    weights = np.zeros(len(mean) - 1)
    if varies[-1]:
        safe = np.where(varies, scale, 1.0)
        related = spread / np.outer(safe, safe)
        between, with_label = related[:-1, :-1], related[:-1, -1]
        l1, l2 = penalty * l1_ratio / scale[-1], penalty * (1 - l1_ratio) / scale[-1]
        for _ in range(max_iter):
            before = weights.copy()
            for j in np.flatnonzero(varies[:-1]):
                pull = with_label[j] - between[j] @ weights + between[j, j] * weights[j]
                weights[j] = np.sign(pull) * max(abs(pull) - l1, 0.0) / (between[j, j] + l2)
            if np.abs(weights - before).max() < tol:
                break
        weights *= scale[-1] / safe[:-1]
    return np.append(mean[-1] - weights @ mean[:-1], weights)


def held_out_rmse(products: np.ndarray, penalty: float, l1_ratio: float) -> float | None:
    """Root mean squared error over all rows, each predicted by a model of the other folds.

    Rows whose fold holds all rows have no such model and are left out; None if
    no row is left.
    """
    total, error, n = products.sum(axis=0), 0.0, 0.0
    for fold in products:
        if fold[0, 0] and total[0, 0] > fold[0, 0]:
            residual = np.append(-elastic_net_line(total - fold, penalty, l1_ratio), 1.0)
            error += residual @ fold @ residual
            n += fold[0, 0]
    return float(np.sqrt(max(error, 0.0) / n)) if n else None
