"""Gaps, drift, budgets, scoring schemes and backtests against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_model import newton_reference
from valuelens.operators.backtest import churn_backtest, value_backtest
from valuelens.operators.budget import apportion
from valuelens.operators.churn import FEATURES
from valuelens.operators.drift import feature_drift
from valuelens.operators.gaps import purchase_gaps
from valuelens.operators.rfm import RepeatedEdges, ScoringScheme, rfm_segments, score_rfm
from valuelens.plans import common, segments

LOG = "customer_id bigint, txn_date timestamp_ntz, amount_usd decimal(18,2)"


def plain_auc(labels, scores):
    """Share of (churned, not churned) pairs in the right order, equal scores counting half."""
    up, down = np.array(scores)[np.array(labels) == 1], np.array(scores)[np.array(labels) == 0]
    if not len(up) or not len(down):
        return None
    return float(((up[:, None] > down).sum() + (up[:, None] == down).sum() / 2) / (len(up) * len(down)))


def test_gaps_between_purchase_days(spark):
    days = {1: ["12-01 09:00", "12-01 17:30", "12-04 08:00", "12-14 23:59"], 2: ["12-30 00:00"], 3: ["12-10 01:00", "12-30 02:00"]}
    rows = [(k, dt.datetime.fromisoformat(f"2024-{d}"), Decimal(1)) for k, own in days.items() for d in own]
    got = {r[0]: tuple(r)[1:] for r in purchase_gaps(spark.createDataFrame(rows, LOG).repartition(5), "2024-12-31").collect()}
    assert got == {1: (3, 6.5, 10, 17, True), 2: (1, None, None, 1, None), 3: (2, 20.0, 20, 1, False)}


def test_gaps_of_an_account_with_most_rows(spark):
    """A third of all rows belongs to one customer; its days are gathered, not its rows."""
    rows = [(7, dt.datetime(2024, 1, 1) + dt.timedelta(hours=5 * k), Decimal(1)) for k in range(1500)]
    rows += [(100 + k, dt.datetime(2024, 3, 1), Decimal(1)) for k in range(3000)]
    found = purchase_gaps(spark.createDataFrame(rows, LOG), "2024-12-31").filter("customer_id = 7").first()
    assert tuple(found)[1:4] == (313, 1.0, 1)


@pytest.mark.parametrize("sizes", [(300, 500), (0, 40), (40, 0), (0, 0), (1, 1)])
def test_drift(spark, sizes):
    rng = random.Random(sum(sizes))
    draw = lambda n, top: [(rng.randint(0, top), rng.choice([-0.5, 0.0, 2.25]), 3) for _ in range(n)]
    then, now = draw(sizes[0], 20), draw(sizes[1], 30)
    frames = [spark.createDataFrame(rows, "a int, b double, c bigint").repartition(3) for rows in (then, now)]
    got = {r["feature"]: r for r in feature_drift(*frames, ["a", "b", "c"]).collect()}
    assert sorted(got) == ["a", "b", "c"]
    for i, name in enumerate("abc"):
        x, y = np.array([r[i] for r in then]), np.array([r[i] for r in now])
        assert got[name]["baseline_mean"] == (pytest.approx(x.mean()) if len(x) else None)
        assert got[name]["current_mean"] == (pytest.approx(y.mean()) if len(y) else None)
        both = len(x) and len(y)
        want = max(abs((x <= v).mean() - (y <= v).mean()) for v in [*x, *y]) if both else None
        assert got[name]["drift"] == (pytest.approx(want) if both else None)


def test_budget_adds_up_under_any_partitioning(spark):
    rng = random.Random(6)
    weights = [rng.choice([rng.random(), 10 ** rng.uniform(-6, 7), 0.0, -5.0, None]) for _ in range(997)]
    df = spark.createDataFrame(list(enumerate(weights)), "customer_id bigint, clv double")
    total = sum(w for w in weights if w and w > 0)
    results = []
    for parts in (1, 7, 40):
        rows = apportion(df.repartition(parts), "clv", Decimal("1000000.00")).collect()
        results.append({r["customer_id"]: r["budget_usd"] for r in rows})
    assert results[0] == results[1] == results[2]
    assert sum(results[0].values()) == Decimal("1000000.00")
    for i, w in enumerate(weights):
        exact = 1e6 * max(w or 0.0, 0.0) / total
        assert results[0][i] >= 0 and abs(float(results[0][i]) - exact) <= 0.01 + 1e-6
        assert w and w > 0 or results[0][i] == 0


def test_no_budget_without_value(spark):
    df = spark.createDataFrame([(1, 0.0), (2, -3.0), (3, None)], "customer_id bigint, clv double")
    assert [r["budget_usd"] for r in apportion(df, "clv", Decimal(100)).collect()] == [0, 0, 0]


def test_schemes(spark, sf0001):
    rows = segments.segment_scheme_comparison(spark, sf0001).collect()
    sizes = {q: sum(r["n_customers"] for r in rows if r["score_buckets"] == q) for q in (4, 5, 10)}
    assert len(set(sizes.values())) == 1
    default = {tuple(r)[1:] for r in rows if r["score_buckets"] == 5}
    assert default == {tuple(r) for r in segments.churn_rate_by_segment(spark, sf0001).collect()}


def test_repeated_edges_fail_on_request(spark):
    day = dt.datetime(2024, 12, 1)
    log = spark.createDataFrame([(k, day - dt.timedelta(days=k // 8), Decimal(k)) for k in range(10)], LOG)
    assert rfm_segments(log).count() == 10
    with pytest.raises(RepeatedEdges):
        rfm_segments(log, distinct_edges=True)
    apart = spark.createDataFrame([(k, day - dt.timedelta(days=k), Decimal(k)) for k in range(10)], LOG)
    scored = rfm_segments(apart, scheme=ScoringScheme(2, ((6, "Best"),)), distinct_edges=True)
    assert {r["segment"] for r in scored.collect()} == {"Lost"} | ({"Best"} if scored.filter("RFM_total = 6").count() else set())


def test_churn_backtest(spark, sf0001):
    log = common.transactions(spark, sf0001)
    got = churn_backtest(log, "2024-06-30", "2024-12-31").collect()
    frames = []
    for as_of in ("2024-06-30", "2024-12-31"):
        begin = dt.datetime.fromisoformat(as_of)
        later = log.filter((F.col("txn_date") >= F.lit(begin)) & (F.col("txn_date") < F.lit(begin + dt.timedelta(days=180))))
        buyers = {r[0] for r in later.select("customer_id").distinct().collect()}
        rows = rfm_segments(log, as_of).select("customer_id", *FEATURES).toPandas()
        frames.append((rows[list(FEATURES)].to_numpy(float), (~rows["customer_id"].isin(buyers)).to_numpy(int)))
    mean, scale = frames[0][0].mean(0), frames[0][0].std(0)
    theta = newton_reference((frames[0][0] - mean) / scale, frames[0][1], 0.5)
    for row, (x, y) in zip(got, frames):
        p = 1 / (1 + np.exp(-(theta[0] + ((x - mean) / scale) @ theta[1:])))
        assert (row["n_customers"], row["n_churned"]) == (len(y), y.sum())
        assert row["mean_probability"] == pytest.approx(p.mean(), abs=1e-9)
        assert row["auc"] == pytest.approx(plain_auc(y, p.round(12)), abs=1e-4)


def test_backtest_needs_both_outcomes_in_training(spark):
    log = spark.createDataFrame([(k, dt.datetime(2024, 5, 1 + k), Decimal(k)) for k in range(9)], LOG)
    rows = churn_backtest(log, "2024-06-30", "2024-12-31").collect()
    assert [tuple(r)[1:] for r in rows] == [(9, 9, None, None), (9, 9, None, None)]


def test_later_purchases_never_change_past_value(spark):
    valued = spark.createDataFrame([(k, 1 + k % 2, float(k)) for k in range(10)], "customer_id bigint, clv_decile int, clv_usd double")
    day = dt.datetime(2024, 12, 31)
    later = [(1, day, Decimal(5)), (1, day, Decimal(5)), (3, day + dt.timedelta(days=180), Decimal(9)), (99, day, Decimal(7)),
             (2, day + dt.timedelta(days=179, hours=23), Decimal(-4)), (5, day - dt.timedelta(seconds=1), Decimal(8)), (4, day, None)]
    rows = value_backtest(valued, spark.createDataFrame(later, LOG), "2024-12-31").collect()
    assert [tuple(r) for r in rows] == [
        (1, 5, 4.0, 2, Decimal("-4.00"), pytest.approx(-4 / 6)), (2, 5, 5.0, 1, Decimal("10.00"), pytest.approx(10 / 6)),
    ]
    nothing = value_backtest(valued, spark.createDataFrame([], LOG), "2024-12-31").collect()
    assert [tuple(r)[1:] for r in nothing] == [(5, 4.0, 0, 0, None), (5, 5.0, 0, 0, None)]


def test_scores_count_within_each_date(spark):
    summary = spark.createDataFrame(
        [(d, k, None, k + 1, float(k), k, Decimal(k)) for d in (1, 2) for k in range(10 * d)],
        "as_of int, customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary double, recency_days bigint, monetary_exact decimal(28,2)",
    )
    both = score_rfm(summary, ["as_of"]).filter("as_of = 1").drop("as_of").collect()
    assert sorted(both) == sorted(score_rfm(summary.filter("as_of = 1").drop("as_of")).collect())
