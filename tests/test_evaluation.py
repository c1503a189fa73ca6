"""AUC, ROC points, confusion matrix, lift and the chi-square test."""

from __future__ import annotations

import math
import random

import pytest

from valuelens.operators import evaluation as ev

SCHEMA = "customer_id bigint, churn_probability double, churned int"


def brute_auc(rows):
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_auc_example(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (2, 0.4, 0), (3, 0.4, 1), (4, 0.8, 1)], SCHEMA)
    assert ev.auc(df).first()["auc_roc"] == pytest.approx(0.875)


def test_auc_and_roc_against_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, round(rng.random(), 2), rng.randint(0, 1)) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = ev.auc(df).first()["auc_roc"]
    assert got == pytest.approx(brute_auc(rows), abs=1e-12)
    pts = sorted((r["fpr"], r["tpr"]) for r in ev.roc_points(df).collect())
    pts = [(0.0, 0.0)] + pts
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert area == pytest.approx(got, abs=1e-12)
    assert pts[-1] == (1.0, 1.0)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.1, 1), (2, 0.4, 1)], SCHEMA)
    assert ev.auc(df).first()["auc_roc"] is None


def test_confusion_always_four_rows(spark):
    df = spark.createDataFrame([(1, 0.2, 0, 0), (2, 0.7, 0, 1)], SCHEMA + ", churn_predicted int")
    got = [tuple(r) for r in ev.confusion_matrix(df).collect()]
    assert got == [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 0)]
    m = ev.classification_metrics(df).first()
    assert m["accuracy"] == 0.5 and m["precision"] == 0.0 and m["recall"] is None and m["f1"] is None


def test_lift_deciles(spark):
    rows = [(i, i / 100.0, 1 if i >= 80 else 0) for i in range(100)]
    out = {r["risk_decile"]: r for r in ev.lift_by_decile(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(r["n_customers"] for r in out.values()) == 100
    assert out[10]["lift"] > 1 and out[min(out)]["cumulative_capture"] == pytest.approx(1.0)


def test_chi_square_survival_function():
    assert ev.chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert ev.chi2_survival(4.0, 2) == pytest.approx(math.exp(-2.0), abs=1e-12)
    for x in (0.5, 3.0, 40.0):
        closed = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
        assert ev.chi2_survival(x, 3) == pytest.approx(closed, rel=1e-10)


def test_chi_square_statistic(spark):
    # 2 x 2 table [[10, 20], [30, 40]]: statistic 0.79365..., dof 1.
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 40
    df = spark.createDataFrame(rows, "region string, churned int")
    got = ev.chi_square_independence(df, "churned", "region").first()
    assert got["statistic"] == pytest.approx(0.7936507936507937, rel=1e-12)
    assert got["dof"] == 1 and got["n"] == 100
    assert got["p_value"] == pytest.approx(ev.chi2_survival(0.7936507936507937, 1))
    one = spark.createDataFrame([("a", 0), ("a", 1)], "region string, churned int")
    got = ev.chi_square_independence(one, "churned", "region").first()
    assert got["dof"] == 0 and got["statistic"] is None and got["p_value"] is None
