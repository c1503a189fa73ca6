"""Choosing the labelled documents that a classifier learns from, and small model fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most this many labelled documents train a classifier; statistics of a few
# hundred weights do not gain from more.
MAX_TRAINING_DOCUMENTS = 20_000


def held_out() -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, limit: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, label`` of up to ``limit`` labelled documents outside the held-out fifth, chosen by hash.

    Rows without id or label are left out; a document labelled twice counts
    once, with the larger label.
    """
    usable = labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    once = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0) -> np.ndarray:
    """L2-penalised logistic weights by Newton steps; ``y`` may be probabilities.

    Give a constant column for an intercept.  The objective is convex and
    steps are halved until it falls.
    """
    weight = np.ones(len(y)) if weight is None else weight
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(weight @ (np.logaddexp(0, z) - y * z) + penalty / 2 * w @ w)

    now = loss(w)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        gradient = x.T @ (weight * (p - y)) + penalty * w
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step, size = np.linalg.solve(curvature, gradient), 1.0
        while (new := loss(w - size * step)) > now and size > 1e-8:
            size /= 2
        w = w - size * step
        if now - new < 1e-9 * max(1.0, abs(now)):
            break
        now = new
    return w
