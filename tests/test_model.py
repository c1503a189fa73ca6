"""Split, folds, scaler and the logistic fit against exact references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuelens.operators.churn import fit_logistic, fit_scaler
from valuelens.operators.evaluation import auc
from valuelens.operators.sampling import stratified_folds, stratified_split, holdout_quotas


def newton_reference(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Minimiser of summed log-loss + |w|^2 / (2C), intercept free, by plain Newton in NumPy."""
    xt = np.column_stack([np.ones(len(x)), x])
    theta = np.zeros(xt.shape[1])
    pen = np.diag([0.0] + [1.0 / c] * x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xt @ theta))
        g = xt.T @ (p - y) + pen @ theta
        h = (xt * (p * (1 - p))[:, None]).T @ xt + pen
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_symmetric_case_has_known_weight(spark):
    df = spark.createDataFrame([(-1.0, 0), (-1.0, 0), (1.0, 1), (1.0, 1)], "x double, churned int")
    m = fit_logistic(df, ["x"], "churned", {"m": F.lit(True)}, c=0.5)["m"]
    assert m.intercept == pytest.approx(0.0, abs=1e-9)
    assert m.weights[0] == pytest.approx(0.674832, abs=1e-6)


def test_planted_signal_matches_newton_reference(spark):
    rng = np.random.default_rng(42)
    n = 4000
    x1, x2, x3 = rng.normal(0, 1, n), rng.normal(0, 10, n), rng.normal(0, 100, n)
    x4 = x1 + x2  # collinear total, as in the RFM features
    y = rng.binomial(1, 1 / (1 + np.exp(-(x1 - 0.4))))
    rows = [(i, float(a), float(b), float(c), float(d), int(t)) for i, (a, b, c, d, t) in enumerate(zip(x1, x2, x3, x4, y))]
    df = spark.createDataFrame(rows, "customer_id bigint, x1 double, x2 double, x3 double, x4 double, churned int")
    split = stratified_split(df).persist()
    train = split.filter(~F.col("is_test"))
    scaler = fit_scaler(train, ["x1", "x2", "x3", "x4"])
    scaled = split.withColumns(scaler.columns())
    cols = [f"z_{c}" for c in ("x1", "x2", "x3", "x4")]
    model = fit_logistic(scaled, cols, "churned", {"main": ~F.col("is_test")}, c=0.5)["main"]
    pdf = scaled.filter(~F.col("is_test")).select(*cols, "churned").toPandas()
    ref = newton_reference(pdf[cols].to_numpy(), pdf["churned"].to_numpy(), 0.5)
    assert np.allclose([model.intercept, *model.weights], ref, atol=1e-6)
    test = scaled.filter(F.col("is_test")).withColumn("p", model.probability())
    assert auc(test, "p", "churned").first()["auc_roc"] > 0.65


def test_single_class_is_rejected(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, churned int")
    with pytest.raises(ValueError):
        fit_logistic(df, ["x"], "churned", {"m": F.lit(True)})


def test_split_sizes(spark):
    assert holdout_quotas({0: 12, 1: 8}, 0.25) == {0: 3, 1: 2}
    df = spark.createDataFrame([(i, 0 if i < 12 else 1) for i in range(20)], "customer_id bigint, churned int")
    got = stratified_split(df).filter("is_test").groupBy("churned").count().collect()
    assert {r["churned"]: r["count"] for r in got} == {0: 3, 1: 2}


def test_split_is_repeatable_under_repartitioning(spark):
    df = spark.createDataFrame([(i * 7 + 3, i % 3 == 0 and 1 or 0) for i in range(500)], "customer_id bigint, churned int")
    a = {r[0] for r in stratified_split(df).filter("is_test").select("customer_id").collect()}
    b = {r[0] for r in stratified_split(df.repartition(9)).filter("is_test").select("customer_id").collect()}
    assert a == b and len(a) == 125


def test_fold_sizes(spark):
    df = spark.createDataFrame([(i, 0 if i < 15 else 1) for i in range(25)], "customer_id bigint, churned int")
    got = stratified_folds(df).groupBy("fold", "churned").count().collect()
    assert sorted((r["fold"], r["churned"], r["count"]) for r in got) == sorted(
        [(k, 0, 3) for k in range(1, 6)] + [(k, 1, 2) for k in range(1, 6)]
    )


def test_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = fit_scaler(df, ["a", "b"])
    got = df.select(*s.columns().values()).collect()
    assert [tuple(r) for r in got] == [(-1.0, 0.0), (1.0, 0.0)]


def test_model_value_uses_the_model_probabilities(spark, sf0001):
    from valuelens.operators.value import lifetime_value
    from valuelens.plans import model as plans

    got = {r["customer_id"]: r for r in plans.model_customer_value(spark, sf0001).collect()}
    scores = plans.churn_scores(spark, sf0001)
    frame = plans.model_frame(spark, sf0001).select("customer_id", "monetary")
    expected = lifetime_value(scores.join(frame, "customer_id").select("customer_id", "monetary", "churn_probability"))
    rows = expected.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[r["customer_id"]]
        assert g["clv_decile"] == r["clv_decile"] and g["clv_usd"] == pytest.approx(r["clv_usd"], rel=1e-12)
