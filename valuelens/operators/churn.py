"""The L2-regularised logistic churn model.

Objective, over the fitting rows: summed log-loss plus ``sum(w^2) / (2C)``,
intercept unpenalised.  It is strictly convex, so the minimiser is unique and
any exact solver finds it.  The fit is Newton's method (iteratively
reweighted least squares): in each iteration tasks sum loss, gradient and
Hessian (``X'WX``) of their rows with NumPy, Spark adds the sums up, and the
driver solves an 8 x 8 system.
Several models (the main fit and the cross-validation refits) are fitted in
the same passes over the data, each with its own row mask.  Convergence is
quadratic, so a fit takes a handful of passes and lands on the optimum to
machine precision.
"""

from __future__ import annotations

import json
import math
import os
import sys
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.value import churn_flag

# Model inputs, in order.
FEATURES = ("recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_total")
INVERSE_PENALTY = 0.5
MAX_ITER = 100
TOLERANCE = 1e-10

# Task code defined here travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Scaler:
    """Per-feature centre and scale learned on training rows."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self, prefix: str = "z_") -> dict[str, Column]:
        return {
            f"{prefix}{f}": (F.col(f).cast("double") - F.lit(m)) / F.lit(s)
            for f, m, s in zip(self.features, self.means, self.scales)
        }

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


def fit_scaler(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Mean and population standard deviation per feature (a zero deviation becomes 1)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = rows.agg(*aggs).first()
    means, scales = [], []
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        if m is None:
            raise ValueError("cannot fit a scaler on no rows")
        means.append(float(m))
        scales.append(1.0 if (s is None or s == 0 or math.isnan(s)) else float(s))
    return Scaler(tuple(features), tuple(means), tuple(scales))


@dataclass(frozen=True)
class LogisticModel:
    """Intercept and weights on the (scaled) feature columns."""

    columns: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    iterations: int = 0

    def linear(self) -> Column:
        expr = F.lit(self.intercept)
        for c, w in zip(self.columns, self.weights):
            expr = expr + F.lit(w) * F.col(c)
        return expr

    def probability(self) -> Column:
        """``1 / (1 + exp(-eta))``; 0 or 1 at the extremes, never NaN for finite inputs."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear()))


def _partition_statistics(thetas: list[np.ndarray], n_features: int):
    """A ``mapInPandas`` function summing loss, gradient and ``X'WX`` per model over a partition.

    Input batches hold the feature columns, the label and one boolean mask
    column per model; the output is long format ``(model, pos, value)``.
    """
    d = n_features + 1

    def run(batches):
        sizes = 1 + d + d * d
        acc = np.zeros((len(thetas), sizes))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            values = pdf.to_numpy(dtype="float64")
            x = np.empty((len(pdf), d))
            x[:, 0] = 1.0
            x[:, 1:] = values[:, :n_features]
            y = values[:, n_features]
            masks = values[:, n_features + 1 :] > 0.5
            for k, theta in enumerate(thetas):
                sel = masks[:, k]
                if not sel.any():
                    continue
                xs, ys = x[sel], y[sel]
                eta = xs @ theta
                p = 1.0 / (1.0 + np.exp(-eta))
                loss = np.sum(np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta))) - ys * eta)
                grad = xs.T @ (p - ys)
                hess = (xs * (p * (1.0 - p))[:, None]).T @ xs
                acc[k] += np.concatenate([[loss], grad, hess.ravel()])
        rows = [(k, i, float(v)) for k in range(len(thetas)) for i, v in enumerate(acc[k])]
        yield pd.DataFrame(rows, columns=["model", "pos", "value"]).astype(
            {"model": "int32", "pos": "int32", "value": "float64"}
        )

    return run


def fit_logistic(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    masks: dict[str, Column],
    c: float | dict[str, float] = INVERSE_PENALTY,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> dict[str, LogisticModel]:
    """Fit one L2 logistic model per mask in shared passes over ``rows``.

    ``c`` is the inverse penalty of all models or one for each.

    Each pass evaluates loss, gradient and Hessian of every unfinished model
    at its current parameters: tasks sum them over Arrow batches of their
    partition with NumPy, and Spark adds the partial sums in a small
    ``groupBy``, so only ``models x (1 + 8 + 64)`` numbers reach the driver.
    The plan is the same in every pass; only the parameters in the task
    closure change.  ``rows`` should be materialised (it is scanned once per
    pass).  Raises if a model's rows hold a single class or the fit does not
    converge.
    """
    columns = list(columns)
    names = list(masks)
    d = len(columns) + 1
    inverse = c if isinstance(c, dict) else dict.fromkeys(names, c)
    penalties = {m: np.diag([0.0] + [1.0 / inverse[m]] * (d - 1)) for m in names}
    theta = {m: np.zeros(d) for m in names}
    previous: dict[str, tuple[float, np.ndarray, np.ndarray]] = {}
    step_size = {m: 1.0 for m in names}
    active = set(names)
    iterations = {m: 0 for m in names}

    y = F.col(label).cast("double")
    design = rows.select(
        *[F.col(col).cast("double").alias(f"_x{i}") for i, col in enumerate(columns)],
        y.alias("_y"),
        *[F.coalesce(masks[m], F.lit(False)).cast("double").alias(f"_m{i}") for i, m in enumerate(names)],
    )
    schema = "model int, pos int, value double"

    for _ in range(max_iter * 2):
        if not active:
            break
        order = [m for m in names if m in active]
        picked = design.select(
            *[f"_x{i}" for i in range(len(columns))], "_y", *[f"_m{names.index(m)}" for m in order]
        )
        partial = picked.mapInPandas(_partition_statistics([theta[m] for m in order], len(columns)), schema)
        partial = partial.groupBy("model", "pos").agg(F.sum("value").alias("value"))
        table = np.zeros((len(order), 1 + d + d * d))
        for r in partial.collect():
            table[r["model"], r["pos"]] += r["value"]
        if not previous:
            # At zero weights every p is 1/2: the Hessian's corner is n/4 and the
            # intercept's gradient n/2 - positives, so class sizes come for free.
            for k, m in enumerate(order):
                n_rows = 4.0 * table[k, 1 + d]
                positives = n_rows / 2.0 - table[k, 1]
                if round(positives) < 1 or round(n_rows - positives) < 1:
                    raise ValueError(f"model {m!r}: fitting rows must hold both classes")
        for k, m in enumerate(order):
            t, penalty = theta[m], penalties[m]
            loss = float(table[k, 0]) + float(np.dot(t[1:], t[1:])) / (2 * inverse[m])
            grad = table[k, 1 : 1 + d] + penalty @ t
            hess = table[k, 1 + d :].reshape(d, d) + penalty
            if m in previous and loss > previous[m][0] + 1e-12 * max(1.0, abs(previous[m][0])):
                # Overshot: back off along the last Newton direction.
                step_size[m] /= 2
                if step_size[m] < 1e-8:
                    raise RuntimeError(f"model {m!r}: line search failed")
                theta[m] = previous[m][1] - step_size[m] * previous[m][2]
                continue
            direction = np.linalg.solve(hess, grad)
            previous[m] = (loss, t.copy(), direction)
            step_size[m] = 1.0
            theta[m] = t - direction
            iterations[m] += 1
            if float(np.max(np.abs(direction))) < tol:
                active.discard(m)
            elif iterations[m] >= max_iter:
                raise RuntimeError(f"model {m!r}: no convergence in {max_iter} iterations")
    if active:
        raise RuntimeError(f"models {sorted(active)}: no convergence in {2 * max_iter} passes")
    return {
        m: LogisticModel(tuple(columns), float(theta[m][0]), tuple(float(v) for v in theta[m][1:]), iterations[m])
        for m in names
    }


def direction_of(weight: Column) -> Column:
    """'raises churn' for a positive weight, otherwise 'lowers churn' (zero included)."""
    return F.when(weight > 0, F.lit("raises churn")).otherwise(F.lit("lowers churn"))


def coefficients_frame(spark: SparkSession, model: LogisticModel, features: Sequence[str] = FEATURES) -> DataFrame:
    rows = [(i + 1, f, w) for i, (f, w) in enumerate(zip(features, model.weights))]
    df = spark.createDataFrame(rows, "position int, feature string, coefficient double")
    return df.withColumn("direction", direction_of(F.col("coefficient")))


# ---------------------------------------------------------------------------
# Saving and loading a fitted model with its scaler.


def save_model(spark: SparkSession, root: str, scaler: Scaler, model: LogisticModel, meta: dict | None = None) -> str:
    """Write scaler and weights as a new version below ``root``; returns the version folder.

    Earlier versions are left in place; :func:`load_model` reads the newest.
    """
    version = f"version={time.strftime('%Y%m%dT%H%M%S')}-{os.getpid()}-{time.time_ns() % 10**9:09d}"
    path = f"{root.rstrip('/')}/{version}"
    rows = [
        (i + 1, f, m, s, w)
        for i, (f, m, s, w) in enumerate(zip(scaler.features, scaler.means, scaler.scales, model.weights))
    ]
    rows.append((0, "(intercept)", 0.0, 1.0, model.intercept))
    schema = "position int, feature string, mean double, scale double, coefficient double"
    frame = spark.createDataFrame(rows, schema).withColumn("meta", F.lit(json.dumps(meta or {})))
    frame.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_model(spark: SparkSession, root: str) -> tuple[Scaler, LogisticModel]:
    """Read the newest saved version below ``root``."""
    table = spark.read.parquet(root)
    newest = table.agg(F.max("version")).first()[0]
    rows = sorted(table.filter(F.col("version") == newest).collect(), key=lambda r: r["position"])
    intercept = next(r["coefficient"] for r in rows if r["position"] == 0)
    feats = [r for r in rows if r["position"] > 0]
    scaler = Scaler(
        tuple(r["feature"] for r in feats), tuple(r["mean"] for r in feats), tuple(r["scale"] for r in feats)
    )
    model = LogisticModel(
        tuple(f"z_{r['feature']}" for r in feats), float(intercept), tuple(r["coefficient"] for r in feats)
    )
    return scaler, model


def score(frame: DataFrame, scaler: Scaler, model: LogisticModel, threshold: float = 0.5) -> DataFrame:
    """Add ``churn_probability`` and the inclusive 0/1 ``churn_predicted`` to raw-feature rows."""
    scaled = frame.withColumns(scaler.columns())
    return scaled.withColumn("churn_probability", model.probability()).withColumn(
        "churn_predicted", churn_flag(F.col("churn_probability"), threshold)
    )

