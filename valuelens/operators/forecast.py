"""Forecasting purchases from their timing alone (the BG/NBD model).

While active, a customer buys at random at a daily rate of their own; after
each repeat purchase they stop for good with a chance of their own.  Rates are
gamma distributed over customers (shape ``r``, inverse scale ``s``), chances
beta distributed (``a``, ``b``).  A customer enters through three numbers only:
repeat purchase days, days from the first to the last, and days from the first
to the as-of date.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.dates import to_datetime
from valuelens.session import checkpoint_root

# Task code defined here travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEP = 1e-4
_NODES = 64
# Above the first value both parameters of a distribution leave no spread that data could show;
# at the second one they stand for a single rate or chance shared by all customers.
_NARROW, _SHARED = np.log([1e6, 1e10])


@dataclass(frozen=True)
class TimingModel:
    """The four parameters of the population."""

    r: float
    s: float
    a: float
    b: float

    def active(self, x: np.ndarray, t: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Chance that a customer has not stopped; without a repeat purchase nobody has."""
        odds = self.a / np.maximum(self.b + x - 1, 1e-300) * np.exp((self.r + x) * np.log1p((until - t) / (self.s + t)))
        return np.where(x > 0, 1 / (1 + odds), 1.0)

    def expected(self, x: np.ndarray, t: np.ndarray, until: np.ndarray, days: int) -> np.ndarray:
        """Purchases expected in the next ``days``.

        Given a stopping chance p, an active customer makes
        ``(1 - (1 + p * days / (s + T)) ** -(r + x)) / p`` on average; the mean
        over p, which is beta distributed with ``a`` and ``b + x``, is taken at
        the nodes of a Gauss quadrature for that distribution.
        """
        total = np.empty(len(x))
        for repeats in np.unique(x):
            own = np.flatnonzero(x == repeats)
            p, weight = beta_quadrature(self.a, self.b + repeats)
            growth = np.log1p(p * days / (self.s + until[own, None]))
            total[own] = (-np.expm1(-(self.r + repeats) * growth) / p) @ weight
        return total * self.active(x, t, until)


def beta_quadrature(a: float, b: float, n: int = _NODES) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and weights whose weighted sum is the mean over a beta distribution (exact for polynomials)."""
    k = np.arange(1.0, n)
    total = 2 * k + a + b - 2
    middle = np.empty(n)
    middle[0] = a / (a + b)
    middle[1:] = 0.5 + ((a - 1) ** 2 - (b - 1) ** 2) / (2 * total * (total + 2))
    beside = np.empty(n - 1)
    beside[0] = a * b / ((a + b) ** 2 * (a + b + 1))
    k, total = k[1:], total[1:]
    beside[1:] = k * (k + a - 1) * (k + b - 1) * (k + a + b - 2) / (total**2 * (total + 1) * (total - 1))
    nodes, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), 1) + np.diag(np.sqrt(beside), -1))
    return np.maximum(nodes, 1e-300), vectors[0] ** 2


def _likelihood(theta: np.ndarray, x: np.ndarray, t: np.ndarray, until: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Summed log-likelihood and its slopes by the logarithms of the four parameters."""
    r, s, a, b = np.exp(theta)
    i = np.arange(int(x.max(initial=0)))

    def upto(terms: np.ndarray) -> np.ndarray:
        return np.concatenate([[0.0], np.cumsum(terms)])[x]

    # Log of both ways to be silent since the last purchase: still active, or stopped after it.
    # Large r and s nearly cancel out, so the terms are kept as differences.
    still = -r * np.log1p(until / s) - x * np.log(s + until)
    with np.errstate(divide="ignore", invalid="ignore"):
        gone = np.where(x > 0, np.log(a / (b + x - 1)) - r * np.log1p(t / s) - x * np.log(s + t), -np.inf)
    either = np.logaddexp(still, gone)
    active, stopped = np.exp(still - either), np.exp(gone - either)
    value = upto(np.log(r + i) + np.log(b + i) - np.log(a + b + i)) + either
    slopes = [
        upto(1 / (r + i)) - active * np.log1p(until / s) - stopped * np.log1p(t / s),
        active * (r * until / s - x) / (s + until) + stopped * (r * t / s - x) / (s + t),
        -upto(1 / (a + b + i)) + stopped / a,
        upto(1 / (b + i) - 1 / (a + b + i)) - np.where(x > 0, stopped / np.where(x > 0, b + x - 1, 1), 0),
    ]
    return np.array([value @ n, *(slope @ n * scale for slope, scale in zip(slopes, (r, s, a, b)))])


def purchase_timing(purchases: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per customer the repeat purchase days ``x``, and the days ``t`` to the last and ``until`` the as-of date.

    ``purchases`` are those of the observation window; several on one day count once.
    """
    days = purchases.select("customer_id", F.unix_date(F.to_date("txn_date")).alias("_day")).distinct()
    first, end = F.min("_day"), F.unix_date(F.lit(to_datetime(as_of).date()))
    return days.groupBy("customer_id").agg(
        (F.count("_day") - 1).alias("x"), (F.max("_day") - first).cast("bigint").alias("t"), (end - first).cast("bigint").alias("until")
    )


def _drawn_together(theta: np.ndarray, slope: np.ndarray, free: np.ndarray) -> np.ndarray | None:
    """The pair of parameters, if any, that grows without end towards one value for all customers."""
    for pair in np.array([[1, 1, 0, 0], [0, 0, 1, 1]]):
        if theta[pair > 0].min() > _NARROW and slope @ pair > 0 and (free @ pair).any():
            return pair
    return None


def fit_timing(timing: DataFrame, max_iter: int = 200, tol: float = 1e-8) -> TimingModel:
    """The parameters of greatest likelihood over all customers.

    Equal customers are counted first.  Each pass over the counts sums the
    likelihood and its slopes at the present parameters and next to them, which
    gives the driver 45 numbers per task for a damped Newton step on four
    logarithms.  Where the likelihood keeps growing as the rates, or the chances,
    of all customers draw together, the best fit is one value shared by all: its
    two parameters are then held so large that no spread is left, and only their
    ratio is fitted.  Raises if there are no customers or no other finite maximum.
    """
    checkpoint_root(timing.sparkSession)
    counted = timing.groupBy("x", "t", "until").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def sums(points: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(points), 5))
            for rows in batches:
                columns = [rows[c].to_numpy() for c in ("x", "t", "until", "n")]
                total += [_likelihood(point, *columns) for point in points]
            yield pd.DataFrame({"sums": [total.ravel()]})

        return sum(np.array(r["sums"]) for r in counted.mapInPandas(run, "sums array<double>").collect()).reshape(-1, 5)

    if counted.isEmpty():
        raise ValueError("no purchases to learn their timing from")
    theta, damping, best = np.log([1.0, 60.0, 1.0, 3.0]), 1e-3, None
    trial, free = theta, np.eye(4)
    for _ in range(max_iter):
        found = sums([trial, *(trial + side * _STEP * axis for axis in np.eye(4) for side in (1, -1))])
        if best is None or found[0, 0] >= best - 1e-12 * abs(best):
            theta, best, slope = trial, found[0, 0], found[0, 1:]
            bend = -(found[1::2, 1:] - found[2::2, 1:]) / (2 * _STEP)
            bend, damping = (bend + bend.T) / 2, damping / 10
            pair = _drawn_together(theta, slope, free)
            if pair is not None:
                trial, best, damping = theta + pair * (_SHARED - theta[pair > 0].max()), None, 1e-3
                free = np.array([way for way in free if not way @ pair] + [pair * [1, -1, 1, -1] / np.sqrt(2)])
                continue
            bend, slope = free @ bend @ free.T, free @ slope
        else:
            damping *= 10
        # Damping keeps the step uphill where the surface is not yet a hilltop.
        least = np.linalg.eigvalsh(bend)[0]
        scale = np.abs(np.diag(bend)).max()
        lift = max(0.0, -1.5 * least) + (damping * scale if damping > 1e-9 or least <= 0 else 0.0)
        step = np.linalg.solve(bend + lift * np.eye(len(free)), slope) @ free
        step *= min(1.0, 2.0 / np.abs(step).max())
        if np.abs(step).max() < tol and lift <= 1e-6 * scale:
            return TimingModel(*np.exp(theta).tolist())
        trial = theta + step
        if np.abs(trial).max() > 25:
            break
    raise RuntimeError("the timing of these purchases has no finite best fit")


def forecast(timing: DataFrame, model: TimingModel, days: int) -> DataFrame:
    """Add ``active_probability`` and the ``expected_purchases`` of the next ``days`` to purchase timings."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, t, until = (rows[c].to_numpy() for c in ("x", "t", "until"))
            yield rows.assign(active_probability=model.active(x, t, until), expected_purchases=model.expected(x, t, until, days))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in timing.schema.fields)
    return timing.mapInPandas(run, f"{kinds}, active_probability double, expected_purchases double")


def save_timing(spark: SparkSession, model: TimingModel, path: str) -> None:
    """Keep the parameters for later forecasts."""
    spark.createDataFrame([astuple(model)], "r double, s double, a double, b double").write.parquet(path)


def load_timing(spark: SparkSession, path: str) -> TimingModel:
    return TimingModel(**spark.read.parquet(path).first().asDict())
