"""Lifetime value, deciles and the value reports on a hand-worked table."""

from __future__ import annotations

import pytest

from valuelens.operators import reports
from valuelens.operators.value import lifetime_value, value_sweep

ROWS = [(1, 1800.0, 0.0), (2, 1800.0, 0.2), (3, 1800.0, 0.5), (4, 1800.0, 0.88), (5, 1800.0, 1.0)]
SCHEMA = "customer_id bigint, monetary double, churn_probability double"


def test_clv_and_deciles(spark):
    got = {r["customer_id"]: r for r in lifetime_value(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert [round(got[i]["clv_usd"], 6) for i in range(1, 6)] == [2800.0, 840.0, 270.967742, 40.32, 0.0]
    assert [got[i]["clv_decile"] for i in range(1, 6)] == [10, 8, 5, 3, 1]
    assert [got[i]["churn_predicted"] for i in range(1, 6)] == [0, 0, 1, 1, 1]


def test_reports(spark):
    valued = lifetime_value(spark.createDataFrame(ROWS, SCHEMA))
    risk = reports.value_at_risk(valued).first()
    assert risk["value_at_risk"] == pytest.approx(311.287742, abs=1e-6)
    assert (risk["predicted_churn_rate"], risk["n_flagged"], risk["n_valued"]) == (0.6, 3, 5)
    eq = reports.equity_concentration(valued).first()
    assert eq["top_clv"] == pytest.approx(2800.0)
    assert eq["total_clv"] == pytest.approx(3951.287742, abs=1e-6)
    assert eq["top_share"] == pytest.approx(0.708630, abs=1e-6)
    deciles = reports.decile_summary(valued).collect()
    assert sum(r["n_customers"] for r in deciles) == 5


def test_nobody_flagged_gives_zero_not_null(spark):
    valued = lifetime_value(spark.createDataFrame([(1, 100.0, 0.1), (2, 50.0, 0.2)], SCHEMA))
    assert reports.value_at_risk(valued).first()["value_at_risk"] == 0.0


def test_zero_discount_hits_the_floor(spark):
    got = lifetime_value(spark.createDataFrame(ROWS[:1], SCHEMA), discount=0.0).first()
    assert got["clv_usd"] == pytest.approx(33600.0)


def test_sweep_reranks_per_pair(spark):
    swept = value_sweep(spark.createDataFrame(ROWS, SCHEMA), [0.0, 0.12], [0.28])
    sizes = {(r["discount"], r["clv_decile"]) for r in swept.collect()}
    assert {d for d, _ in sizes} == {0.0, 0.12}
    summary = {r["discount"]: r for r in reports.sensitivity_summary(swept).collect()}
    assert summary[0.12]["total_clv"] == pytest.approx(3951.287742, abs=1e-6)


def test_rounding_halves_to_even_on_the_scaled_value(spark):
    from valuelens.functions.numeric import round_half_even

    df = spark.createDataFrame([(v,) for v in (0.125, 2.675, 1.015, 0.545, 1.005)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.12, 2.68, 1.01, 0.55, 1.0]


def test_value_by_cohort_groups_by_first_month(spark):
    import datetime as dt

    valued = lifetime_value(spark.createDataFrame(ROWS, SCHEMA))
    cohorts = spark.createDataFrame(
        [(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 1)), (3, dt.date(2024, 2, 1)), (4, dt.date(2024, 2, 1)),
         (5, dt.date(2024, 2, 1))],
        "customer_id bigint, cohort_month date",
    )
    got = reports.value_by_cohort(valued.join(cohorts, "customer_id")).collect()
    assert [r["cohort_month"] for r in got] == [dt.date(2023, 1, 1), dt.date(2024, 2, 1)]
    early, late = got
    assert (early["n_customers"], early["n_flagged"]) == (2, 0)
    assert early["total_clv"] == pytest.approx(3640.0)
    assert early["value_at_risk"] == 0.0
    assert (late["n_customers"], late["n_flagged"], late["predicted_churn_rate"]) == (3, 3, 1.0)
    assert late["value_at_risk"] == pytest.approx(311.287742, abs=1e-6)
    assert late["avg_clv"] == pytest.approx(311.287742 / 3, abs=1e-6)
