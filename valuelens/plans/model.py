"""Churn model jobs: model frame, split, folds, scaler, fit, scores and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.labels import CHANNELS, REGIONS, canonical_label
from valuelens.operators import backtest, drift, evaluation, forecast, reports
from valuelens.operators.churn import FEATURES, MAX_ITER, coefficients_frame, load_model, save_model, score
from valuelens.operators.rfm import DEFAULT_SCHEME, ScoringScheme, rfm_segments
from valuelens.operators.sampling import FOLDS, TEST_FRACTION, weighted_sample as draw_weighted
from valuelens.operators.training import (
    CUSTOMER_COLUMNS,
    PENALTIES,
    ChurnTraining,
    model_frame as build_model_frame,
    select_penalty,
    train_churn,
)
from valuelens.operators.value import VALUE_BUCKETS, VALUE_COLUMNS, lifetime_value
from valuelens.plans import common
from valuelens.session import fresh_dir
from valuelens.sources.customers import labelled_customers
from valuelens.sources.purchases import as_transactions, observation_window

log = logging.getLogger(__name__)

RESCORE_AS_OF = "2025-06-28"


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model_frame(common.customers(spark, data_dir), common.segments(spark, data_dir))


def _training(spark: SparkSession, data_dir: str, cross_validate: bool = False) -> ChurnTraining:
    return train_churn(_frame(spark, data_dir), cross_validate=cross_validate)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled customers with their seven RFM features: the model's input."""
    return _frame(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split with exact, class-proportional test sizes."""
    from valuelens.operators.sampling import stratified_split as split

    return split(_frame(spark, data_dir)).select("customer_id", "churned", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded assignment of model-frame rows to five stratified folds."""
    from valuelens.operators.sampling import stratified_folds as folds

    return folds(_frame(spark, data_dir)).select("customer_id", "churned", "fold")


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature mean and population deviation learned on training rows."""
    from valuelens.operators.churn import fit_scaler
    from valuelens.operators.sampling import stratified_split as split

    rows = split(_frame(spark, data_dir)).filter(~F.col("is_test"))
    return fit_scaler(rows, FEATURES).as_frame(spark)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-frame row standardised with the training-set scaler."""
    from valuelens.operators.churn import fit_scaler
    from valuelens.operators.sampling import stratified_split as split

    rows = split(_frame(spark, data_dir)).persist()
    scaler = fit_scaler(rows.filter(~F.col("is_test")), FEATURES)
    return rows.select("customer_id", "churned", *[col.alias(name) for name, col in scaler.columns().items()])


def save_training(spark: SparkSession, training: ChurnTraining, root: str) -> str:
    """Keep a fitted model for later scoring: scaler and weights, and which customers trained it."""
    path = save_model(spark, f"{root}/model", training.scaler, training.model, {"as_of": common.AS_OF})
    training.rows.select("customer_id", "churned", "is_test", "fold").write.mode("errorifexists").parquet(
        f"{root}/membership"
    )
    return path


def churn_coefficients(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Standardised coefficient and direction of each feature in the fitted model.

    The model, its scaler and the split membership are saved below ``root``
    (a fresh folder of the shared directory by default).
    """
    training = _training(spark, data_dir)
    save_training(spark, training, root or fresh_dir(spark, "models", "churn_training"))
    return coefficients_frame(spark, training.model, FEATURES)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and inclusive 0/1 prediction for every model-frame customer."""
    return _training(spark, data_dir).scored().select("customer_id", "churned", "churn_probability", "churn_predicted")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir).scored().filter(F.col("is_test"))


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the model on the held-out test rows."""
    return _training(spark, data_dir).holdout_auc()


def cv_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold AUC: each fold scored by a refit on the other four (training-split scaler)."""
    return _training(spark, data_dir, cross_validate=True).fold_auc()


def metrics_frame(training: ChurnTraining) -> DataFrame:
    hold = training.holdout_auc().first()
    folds = training.fold_auc()
    cv = folds.agg(F.avg("auc").alias("m"), F.stddev_pop("auc").alias("s")).first()
    sizes = training.rows.agg(F.count_if(~F.col("is_test")).alias("tr"), F.count_if(F.col("is_test")).alias("te")).first()
    return training.rows.sparkSession.createDataFrame(
        [(hold["auc_roc"], cv["m"], cv["s"], sizes["tr"], sizes["te"])],
        "auc_roc double, cv_auc_mean double, cv_auc_std double, n_train bigint, n_test bigint",
    )


def churn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC, mean and population deviation of the fold AUCs, split sizes."""
    return metrics_frame(_training(spark, data_dir, cross_validate=True))


def churn_penalty_selection(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = PENALTIES,
    test_fraction: float = TEST_FRACTION,
    folds: int = FOLDS,
    max_iter: int = MAX_ITER,
    root: str | None = None,
) -> DataFrame:
    """Cross-validated AUC of each inverse penalty on the training customers, and the best one's on the held-out ones.

    The refitted model and its scaler are saved below ``root`` (a fresh folder
    of the shared directory by default) for later scoring.
    """
    choice = select_penalty(
        _frame(spark, data_dir), penalties, test_fraction=test_fraction, folds=folds, max_iter=max_iter
    )
    save_training(spark, choice.training, root or fresh_dir(spark, "models", "churn_selected"))
    best = choice.training.c
    holdout = choice.training.holdout_auc().first()["auc_roc"]
    rows = [(c, mean, spread, c == best, holdout if c == best else None) for c, (mean, spread) in choice.cv_auc.items()]
    return spark.createDataFrame(
        rows, "penalty_c double, cv_auc_mean double, cv_auc_std double, selected boolean, holdout_auc double"
    )


def purchase_forecast(spark: SparkSession, data_dir: str, days: int = 180, root: str | None = None) -> DataFrame:
    """Purchases each buyer will make in the next ``days``, and the chance that they still buy at all.

    The fitted parameters are saved below ``root`` (a fresh folder of the
    shared directory by default).
    """
    window = observation_window(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)
    timing = forecast.purchase_timing(window, common.AS_OF)
    fitted = forecast.fit_timing(timing)
    forecast.save_timing(spark, fitted, root or fresh_dir(spark, "models", "purchase_timing"))
    rows = forecast.forecast(timing, fitted, days)
    return rows.select("customer_id", F.col("x").alias("repeat_days"), "active_probability", "expected_purchases")


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model of mid-year against who stopped buying after year end."""
    return backtest.churn_backtest(common.transactions(spark, data_dir), "2024-06-30", common.AS_OF)


def feature_drift(spark: SparkSession, data_dir: str, current: str = RESCORE_AS_OF) -> DataFrame:
    """How far the model's features have moved between the date it was fitted at and a later one."""
    known = common.customers(spark, data_dir).select("customer_id")
    then, now = (
        common.segments(spark, data_dir, as_of).join(known, "customer_id", "left_semi") for as_of in (common.AS_OF, current)
    )
    return drift.feature_drift(then, now, FEATURES)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out confusion matrix at the 0.5 threshold (always four rows)."""
    return evaluation.confusion_matrix(_test_rows(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, precision, recall and F1 at the 0.5 threshold."""
    return evaluation.classification_metrics(_test_rows(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC curve, one point per distinct score."""
    return evaluation.roc_points(_test_rows(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed churn in ten bands, all model rows."""
    return evaluation.calibration(_training(spark, data_dir).scored())


def churn_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift and cumulative churner capture by hold-out risk decile."""
    return evaluation.lift_by_decile(_test_rows(spark, data_dir))


def churn_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of the churn label against cleaned region and channel."""
    cust = common.customers(spark, data_dir).filter(F.col("churned").isNotNull())
    cleaned = cust.withColumns(
        {"region": canonical_label("region", REGIONS), "channel": canonical_label("channel", CHANNELS)}
    )
    return evaluation.chi_square_tests(spark, cleaned, "churned", ["region", "channel"])


def rescore_customers(
    spark: SparkSession, data_dir: str, as_of: str = RESCORE_AS_OF, model_root: str | None = None
) -> DataFrame:
    """Score customers at a later date with the saved model and scaler, without refitting.

    Fits at the default as-of date and saves the model (unless ``model_root``
    already holds one), loads it back, recomputes RFM at ``as_of`` over that
    date's population and writes the new scores.
    """
    root = model_root
    if root is None:
        root = fresh_dir(spark, "models", "churn_training")
        save_training(spark, _training(spark, data_dir), root)
    scaler, model = load_model(spark, f"{root}/model")
    later = rfm_segments(common.transactions(spark, data_dir), as_of, common.WINDOW_MONTHS)
    known = common.customers(spark, data_dir).select("customer_id")
    rows = later.join(known, "customer_id", "left_semi")
    scored = score(rows, scaler, model).select("customer_id", "churn_probability", "churn_predicted")
    out = fresh_dir(spark, "tables", "churn_rescored")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def model_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value and deciles from the fitted churn model's own probabilities.

    Covers every model-frame customer (the outside estimates cover only
    some), with the same value formula, flag and decile rule as
    ``customer_value``.
    """
    training = _training(spark, data_dir)
    probs = training.scored().select("customer_id", "monetary", "churn_probability")
    return lifetime_value(probs).select(*VALUE_COLUMNS)


def weighted_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``n`` customers drawn with replacement in proportion to loyalty score."""
    table = common.customers(spark, data_dir).select("customer_id", "loyalty_score")
    return draw_weighted(spark, table, "loyalty_score", n, seed=seed)


FULL_COLUMNS = CUSTOMER_COLUMNS + [
    "last_purchase", "frequency", "monetary", "recency_days", "R_score", "F_score", "M_score", "RFM_total",
    "segment", "churn_probability", "churn_predicted", "annual_spend", "retention_rate", "clv_usd", "clv_decile",
]


def analyze(
    customers: DataFrame,
    purchases: DataFrame,
    out_path: str,
    as_of: str = common.AS_OF,
    window_months: int = common.WINDOW_MONTHS,
    c: float = 0.5,
    seed: int = 42,
    discount: float = 0.12,
    margin: float = 0.28,
    threshold: float = 0.5,
    test_fraction: float = TEST_FRACTION,
    folds: int = FOLDS,
    max_iter: int = MAX_ITER,
    scheme: ScoringScheme = DEFAULT_SCHEME,
    distinct_edges: bool = False,
    value_buckets: int = VALUE_BUCKETS,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """End-to-end run: validate, score RFM, fit and validate the model, value and report.

    Writes the scored customer table to ``out_path`` and returns it (read
    back, so later reports scan the written table) with the report frames.
    ``inputs`` among them has the rows that validation left out: purchases
    without a customer and customers without a label.  The top two value
    buckets count as top.
    """
    spark = customers.sparkSession
    left_out: dict[str, int] = {}
    labelled = labelled_customers(customers, left_out)
    txn = as_transactions(purchases, report=left_out)
    segments = rfm_segments(txn, as_of, window_months, scheme, distinct_edges)
    frame = build_model_frame(labelled, segments, keep_all=True).persist()
    training = train_churn(
        frame.select("customer_id", "churned", *FEATURES), c=c, seed=seed, test_fraction=test_fraction, folds=folds,
        max_iter=max_iter, cross_validate=True,
    )
    probs = training.scored(threshold).select("customer_id", "churn_probability")
    joined = frame.drop("monetary_exact").join(probs, "customer_id", "inner")
    valued = lifetime_value(
        joined, discount=discount, margin=margin, window_months=window_months, threshold=threshold, buckets=value_buckets
    )
    valued.select(*FULL_COLUMNS).write.mode("errorifexists").parquet(out_path)
    frame.unpersist()
    scored = spark.read.parquet(out_path)
    counts = [(left_out["null_key_rows"], left_out["unlabelled"])]
    report = {
        "inputs": spark.createDataFrame(counts, "purchases_without_customer bigint, customers_without_label bigint"),
        "segment_distribution": reports.segment_distribution(segments),
        "churn_metrics": metrics_frame(training),
        "churn_coefficients": coefficients_frame(spark, training.model, FEATURES),
        "value_at_risk": reports.value_at_risk(scored),
        "decile_summary": reports.decile_summary(scored),
        "equity_concentration": reports.equity_concentration(scored, value_buckets - 1),
    }
    return scored, report


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline on the given tables; logs every report and returns the scored customers."""
    out = fresh_dir(spark, "tables", "scored_customers")
    scored, report = analyze(common.customers(spark, data_dir), common.purchases(spark, data_dir), out)
    for name, frame in report.items():
        log.info("%s: %s", name, [r.asDict() for r in frame.collect()])
    return scored.select(*FULL_COLUMNS)

