"""The churn model's jobs against refits in plain NumPy, on the smallest tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_follow_up import plain_auc
from tests.test_model import newton_reference
from valuelens.operators.churn import FEATURES, coefficients_frame, load_model, LogisticModel
from valuelens.operators.training import PENALTIES, select_penalty
from valuelens.plans import common, model
from valuelens.sources.customers import InvalidInput, labelled_customers


class Plain:
    """The model frame with the published split and folds, and scores of plain fits."""

    def __init__(self, spark, data_dir):
        frame = model.model_frame(spark, data_dir)
        split = model.stratified_split(spark, data_dir).drop("churned")
        rows = frame.join(split, "customer_id").join(model.stratified_folds(spark, data_dir).drop("churned"), "customer_id")
        self.rows = rows.toPandas().sort_values("customer_id")
        x = self.rows[list(FEATURES)].to_numpy(float)
        self.test = self.rows["is_test"].to_numpy()
        self.mean, self.scale = x[~self.test].mean(0), x[~self.test].std(0)
        self.z, self.y = (x - self.mean) / self.scale, self.rows["churned"].to_numpy()

    def scores(self, fitted_on, c=0.5):
        theta = newton_reference(self.z[fitted_on], self.y[fitted_on], c)
        return theta, 1 / (1 + np.exp(-(theta[0] + self.z @ theta[1:])))


@pytest.fixture(scope="module")
def plain(spark, sf0001):
    return Plain(spark, sf0001)


def test_scaler_and_scaled_features(spark, sf0001, plain):
    stats = model.scaler_stats(spark, sf0001).orderBy("position").collect()
    assert [r["feature"] for r in stats] == list(FEATURES)
    assert [r["mean"] for r in stats] == pytest.approx(plain.mean.tolist())
    assert [r["scale"] for r in stats] == pytest.approx(plain.scale.tolist())
    scaled = model.scaled_features(spark, sf0001).toPandas().sort_values("customer_id")
    assert np.allclose(scaled[[f"z_{f}" for f in FEATURES]].to_numpy(), plain.z)


def test_scores_coefficients_and_holdout(spark, sf0001, plain):
    theta, p = plain.scores(~plain.test)
    scored = model.churn_scores(spark, sf0001).toPandas().sort_values("customer_id")
    assert np.allclose(scored["churn_probability"], p) and (scored["churn_predicted"] == (p >= 0.5)).all()
    weights = {r["feature"]: (r["coefficient"], r["direction"]) for r in model.churn_coefficients(spark, sf0001).collect()}
    for name, w in zip(FEATURES, theta[1:]):
        assert weights[name] == (pytest.approx(w, abs=1e-8), "raises churn" if w > 0 else "lowers churn")
    assert model.holdout_auc(spark, sf0001).first()["auc_roc"] == pytest.approx(plain_auc(plain.y[plain.test], p[plain.test].round(12)))


def test_a_zero_weight_lowers_churn(spark):
    rows = coefficients_frame(spark, LogisticModel(("a", "b", "c"), 1.0, (0.0, 0.5, -0.5)), ["a", "b", "c"]).collect()
    assert [r["direction"] for r in rows] == ["lowers churn", "raises churn", "lowers churn"]


def test_cross_validation_uses_the_published_folds(spark, sf0001, plain):
    folds = plain.rows["fold"].to_numpy()
    want = []
    for k in range(1, 6):
        _, p = plain.scores(folds != k)
        want.append(plain_auc(plain.y[folds == k], p[folds == k].round(12)))
    got = model.cv_fold_auc(spark, sf0001).orderBy("fold").collect()
    assert [r["auc"] for r in got] == pytest.approx(want)
    assert [r["n_rows"] for r in got] == [int((folds == k).sum()) for k in range(1, 6)]
    metrics = model.churn_metrics(spark, sf0001).first()
    assert (metrics["cv_auc_mean"], metrics["cv_auc_std"]) == pytest.approx((np.mean(want), np.std(want)))
    assert (metrics["n_train"], metrics["n_test"]) == ((~plain.test).sum(), plain.test.sum())


def test_penalty_is_chosen_on_training_rows(spark, sf0001, plain, tmp_path):
    rows = model.churn_penalty_selection(spark, sf0001, root=str(tmp_path)).orderBy("penalty_c").collect()
    choice = select_penalty(model.model_frame(spark, sf0001))
    members = choice.training.rows.select("customer_id", "is_test", "fold").toPandas().sort_values("customer_id")
    assert (members["is_test"].to_numpy() == plain.test).all()
    folds = members["fold"].fillna(0).to_numpy()
    for row, c in zip(rows, PENALTIES):
        aucs = []
        for k in range(1, 6):
            _, p = plain.scores(~plain.test & (folds != k), c)
            aucs.append(plain_auc(plain.y[folds == k], p[folds == k].round(12)))
        assert (row["penalty_c"], row["cv_auc_mean"], row["cv_auc_std"]) == pytest.approx((c, np.mean(aucs), np.std(aucs)))
    (best,) = [r for r in rows if r["selected"]]
    assert best["cv_auc_mean"] == max(r["cv_auc_mean"] for r in rows)
    theta, p = plain.scores(~plain.test, best["penalty_c"])
    assert best["holdout_auc"] == pytest.approx(plain_auc(plain.y[plain.test], p[plain.test].round(12)))
    assert all(r["holdout_auc"] is None for r in rows if not r["selected"])
    _, kept = load_model(spark, f"{tmp_path}/model")
    assert [kept.intercept, *kept.weights] == pytest.approx(theta.tolist(), abs=1e-8)


def test_test_rows_change_only_the_holdout_auc(spark, sf0001):
    frame = model.model_frame(spark, sf0001)
    first = select_penalty(frame, penalties=(0.1, 1.0), folds=3)
    test = first.training.rows.filter("is_test").select("customer_id", F.lit(50.0).alias("_spend"))
    changed = frame.join(test, "customer_id", "left").withColumn("monetary", F.coalesce("_spend", "monetary")).drop("_spend")
    second = select_penalty(changed, penalties=(0.1, 1.0), folds=3)
    assert second.cv_auc == {c: pytest.approx(v) for c, v in first.cv_auc.items()}


def test_a_fold_with_one_class_gives_no_auc(spark):
    rows = [(k, int(k < 3), *[float((k * 7 + i) % 11) for i in range(7)]) for k in range(40)]
    frame = spark.createDataFrame(rows, "customer_id bigint, churned int, " + ", ".join(f"{f} double" for f in FEATURES))
    choice = select_penalty(frame, penalties=(1.0, 0.1))
    assert set(choice.cv_auc) == {0.1, 1.0} and all(mean is not None for mean, _ in choice.cv_auc.values())


def test_whole_run(spark, sf0001, plain, tmp_path):
    customers, purchases = common.customers(spark, sf0001), common.purchases(spark, sf0001)
    scored, report = model.analyze(customers, purchases, str(tmp_path / "scored"))
    rows = scored.toPandas().sort_values("customer_id")
    _, p = plain.scores(~plain.test)
    assert rows["customer_id"].tolist() == plain.rows["customer_id"].tolist() and np.allclose(rows["churn_probability"], p)
    value = 0.28 * rows["monetary"] * 12 / 18 * (1 - p) / np.maximum(0.12 + p, 0.01)
    assert np.allclose(rows["clv_usd"], value) and (rows["churn_predicted"] == (p >= 0.5)).all()
    place = value.rank(method="first").to_numpy()
    assert (rows["clv_decile"] == np.maximum(1, np.ceil((place - 1) * 10 / (len(rows) - 1)))).all()

    first = {name: frame.first() for name, frame in report.items()}
    left_out = (purchases.filter("customer_id IS NULL").count(), customers.filter("churned IS NULL").count())
    assert tuple(first["inputs"]) == left_out and min(left_out) > 0
    assert first["value_at_risk"]["value_at_risk"] == pytest.approx(value[p >= 0.5].sum())
    assert first["equity_concentration"]["top_clv"] == pytest.approx(value[rows["clv_decile"] >= 9].sum())
    assert first["churn_metrics"]["n_test"] == plain.test.sum()


def test_invalid_registers_are_refused(spark):
    schema = "customer_id bigint, churned int"
    for rows in ([(None, 1), (2, 0)], [(1, 1), (1, 0)], [(1, 2), (2, 0)]):
        with pytest.raises(InvalidInput):
            labelled_customers(spark.createDataFrame(rows, schema))
    counts = {}
    assert labelled_customers(spark.createDataFrame([(1, 1), (2, None)], schema), counts).count() == 1
    assert counts["unlabelled"] == 1
