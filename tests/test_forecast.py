"""Purchase forecasts against closed forms, a simulation and an independent likelihood."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple
from decimal import Decimal
from math import lgamma, log

import numpy as np
import pytest

from valuelens.operators.forecast import TimingModel, fit_timing, forecast, load_timing, purchase_timing, save_timing

TIMING = "customer_id bigint, x bigint, t bigint, until bigint"


def simulated(n, r, s, a, b, seed):
    """Made-up customers who buy at random and stop by chance, observed for up to 500 days."""
    rng, rows = np.random.default_rng(seed), []
    for customer in range(n):
        until, rate, stop = int(rng.integers(100, 500)), rng.gamma(r) / s, rng.beta(a, b)
        x, last, now = 0, 0, 0
        while True:
            now += max(1, round(rng.exponential(1 / rate)))
            if now >= until:
                break
            x, last = x + 1, now
            if rng.random() < stop:
                break
        rows.append((customer, x, last, until))
    return rows


def log_likelihood(parameters, rows):
    r, s, a, b = parameters
    beta = lambda p, q: lgamma(p) + lgamma(q) - lgamma(p + q)
    total = 0.0
    for _, x, t, until in rows:
        rate = lgamma(r + x) - lgamma(r) + r * log(s)
        still = beta(a, b + x) - beta(a, b) + rate - (r + x) * log(s + until)
        gone = beta(a + 1, b + x - 1) - beta(a, b) + rate - (r + x) * log(s + t) if x else -np.inf
        total += np.logaddexp(still, gone)
    return total


def test_known_forecasts(spark):
    rows = spark.createDataFrame([(1, 2, 40, 100), (2, 0, 0, 100)], TIMING)
    got = {r["customer_id"]: (r["active_probability"], r["expected_purchases"]) for r in forecast(rows, TimingModel(1, 60, 2, 18), 180).collect()}
    assert got[1] == pytest.approx((0.698735, 1.968462), abs=1e-6) and got[2] == pytest.approx((1, 1.015416), abs=1e-6)


def test_fit_is_the_maximum(spark, tmp_path):
    rows = simulated(1500, 1.2, 40, 1.0, 4.0, 5)
    model = fit_timing(spark.createDataFrame(rows, TIMING).repartition(5))
    logs, h = np.log(astuple(model)), 1e-3
    at = lambda shift: log_likelihood(np.exp(logs + shift), rows)
    axes = np.eye(4) * h
    slope = np.array([(at(e) - at(-e)) / (2 * h) for e in axes])
    bend = np.array([[(at(e + f) - at(e - f) - at(f - e) + at(-e - f)) / (4 * h * h) for f in axes] for e in axes])
    assert np.linalg.eigvalsh(bend).max() < 0
    assert np.abs(np.linalg.solve(bend, slope)).max() < 1e-4
    assert abs(log(model.r / model.s) - log(1.2 / 40)) < 0.2
    save_timing(spark, model, str(tmp_path / "timing"))
    assert load_timing(spark, str(tmp_path / "timing")) == model


def test_fit_where_all_stop_with_one_chance(spark):
    """The likelihood then grows without end as the spread of chances shrinks, here towards a chance of 0.2."""
    shared = TimingModel(1.2, 40, 2e11, 8e11)
    rows = simulated(1500, *astuple(shared), seed=0)
    model = fit_timing(spark.createDataFrame(rows, TIMING).repartition(5))
    chance = model.a / (model.a + model.b)
    assert model.a > 1e8 and chance == pytest.approx(0.2, abs=0.02)
    for wider in (1e2, 1e3, 1e4):
        assert log_likelihood((model.r, model.s, chance * wider, (1 - chance) * wider), rows) < log_likelihood(
            (model.r, model.s, chance * 1e6, (1 - chance) * 1e6), rows
        )
    x, t, until = np.array([3, 0]), np.array([50, 0]), np.array([120, 90])
    mean = (1 - (1 + chance * 180 / (model.s + until)) ** -(model.r + x)) / chance
    assert model.expected(x, t, until, 180) == pytest.approx(mean * model.active(x, t, until), rel=1e-6)


def test_timing_counts_days(spark):
    days = ["2024-12-01 09:00", "2024-12-01 17:30", "2024-12-04 08:00", "2024-12-14 23:59"]
    rows = [(1, dt.datetime.fromisoformat(d), Decimal(1)) for d in days] + [(2, dt.datetime(2024, 12, 30, 5), None)]
    log_rows = spark.createDataFrame(rows, "customer_id bigint, txn_date timestamp_ntz, amount_usd decimal(18,2)")
    assert sorted(map(tuple, purchase_timing(log_rows, "2024-12-31").collect())) == [(1, 2, 13, 30), (2, 0, 0, 1)]


def test_no_purchases(spark):
    with pytest.raises(ValueError):
        fit_timing(spark.createDataFrame([], TIMING))
    assert forecast(spark.createDataFrame([], TIMING), TimingModel(1, 60, 2, 18), 180).collect() == []
