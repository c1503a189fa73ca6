"""From labelled customers and their RFM rows to a fitted, validated churn model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.operators.churn import (
    FEATURES, INVERSE_PENALTY, MAX_ITER, LogisticModel, Scaler, fit_logistic, fit_scaler,
)
from valuelens.operators.evaluation import auc
from valuelens.operators.sampling import FOLDS, SEED, TEST_FRACTION, split_with_folds, split_with_training_folds
from valuelens.operators.value import churn_flag
from valuelens.session import checkpoint_root

MODEL_FRAME_COLUMNS = ["customer_id", "churned", *FEATURES]
Z_COLUMNS = [f"z_{feature}" for feature in FEATURES]
# Inverse penalties to choose from.
PENALTIES = (0.01, 0.1, 0.5, 1.0, 10.0)
CUSTOMER_COLUMNS = ["customer_id", "loyalty_score", "churned", "region", "channel", "signup_ts"]


def model_frame(customers: DataFrame, segments: DataFrame, keep_all: bool = False) -> DataFrame:
    """Customers joined to their RFM row, dropping any row with a null in any column.

    Customers without an RFM row drop out (inner join).  With ``keep_all``
    every customer and RFM column is returned, otherwise the key, the label
    and the seven features.
    """
    seg_cols = [c for c in segments.columns if c != "customer_id"]
    joined = customers.select(*CUSTOMER_COLUMNS).join(segments, "customer_id", "inner")
    complete = joined.na.drop(how="any", subset=CUSTOMER_COLUMNS + [c for c in seg_cols if c != "monetary_exact"])
    if keep_all:
        return complete
    return complete.select(*MODEL_FRAME_COLUMNS)


@dataclass
class ChurnTraining:
    """A fitted churn model with everything needed to score and to audit it.

    ``rows`` is materialised (checkpointed) and holds the key, label, raw and
    scaled features, ``is_test`` and ``fold`` for every model-frame row.
    """

    rows: DataFrame
    scaler: Scaler
    model: LogisticModel
    fold_models: dict[int, LogisticModel] = field(default_factory=dict)
    c: float = INVERSE_PENALTY

    def scored(self, threshold: float = 0.5) -> DataFrame:
        """``churn_probability`` and the inclusive ``churn_predicted`` for every row."""
        p = self.model.probability()
        return self.rows.withColumn("churn_probability", p).withColumn(
            "churn_predicted", churn_flag(F.col("churn_probability"), threshold)
        )

    def fold_scores(self) -> DataFrame:
        """Each row scored by the model that did not see its fold."""
        expr: Column | None = None
        for k, m in sorted(self.fold_models.items()):
            cond = F.col("fold") == F.lit(k)
            expr = F.when(cond, m.probability()) if expr is None else expr.when(cond, m.probability())
        return self.rows.withColumn("fold_probability", expr)

    def holdout_auc(self) -> DataFrame:
        test = self.scored().filter(F.col("is_test"))
        return auc(test, "churn_probability", "churned").select("auc_roc", F.col("n").alias("n_test"))

    def fold_auc(self) -> DataFrame:
        scored = self.fold_scores()
        per_fold = auc(scored, "fold_probability", "churned", group_by=["fold"])
        sizes = self.rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n_rows"))
        return sizes.join(per_fold.select("fold", "auc_roc"), "fold", "left").select(
            F.col("fold").cast("int"), "n_rows", F.col("auc_roc").alias("auc")
        ).orderBy("fold")


def train_churn(
    frame: DataFrame,
    *,
    c: float = INVERSE_PENALTY,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    folds: int = FOLDS,
    max_iter: int = MAX_ITER,
    cross_validate: bool = False,
) -> ChurnTraining:
    """Split, scale and fit; optionally refit once per fold for cross-validation.

    The split rows are checkpointed to the shared folder once, so the scaler,
    the Newton passes and the scoring jobs read a materialised table instead
    of recomputing the RFM pipeline.  The scaler is learned on training rows
    only and reused, unchanged, by the fold refits.
    """
    rows, scaler = _scaled_rows(split_with_folds(frame, seed=seed, test_fraction=test_fraction, k=folds))
    masks = {"main": ~F.col("is_test")}
    if cross_validate:
        masks.update({f"fold_{k}": F.col("fold") != F.lit(k) for k in range(1, folds + 1)})
    fitted = fit_logistic(rows, Z_COLUMNS, "churned", masks, c=c, max_iter=max_iter)
    fold_models = {k: fitted[f"fold_{k}"] for k in range(1, folds + 1)} if cross_validate else {}
    return ChurnTraining(rows=rows, scaler=scaler, model=fitted["main"], fold_models=fold_models, c=c)


def _scaled_rows(split: DataFrame) -> tuple[DataFrame, Scaler]:
    """The split rows, written once, with features scaled as the training rows are."""
    checkpoint_root(split.sparkSession)
    base = split.select(*MODEL_FRAME_COLUMNS, "is_test", "fold").checkpoint(eager=True)
    scaler = fit_scaler(base.filter(~F.col("is_test")), FEATURES)
    return base.withColumns(scaler.columns()), scaler


@dataclass
class PenaltyChoice:
    """Cross-validated AUC of each inverse penalty, and the model refitted with the best one."""

    cv_auc: dict[float, tuple[float | None, float | None]]
    training: ChurnTraining


def select_penalty(
    frame: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    *,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    folds: int = FOLDS,
    max_iter: int = MAX_ITER,
) -> PenaltyChoice:
    """Choose the inverse penalty with the highest mean AUC over folds of the training rows.

    All penalties and folds are fitted in shared passes over the data, each
    penalty's refit on all training rows among them.  Test rows take no part.
    A fold whose rows, or whose other folds' rows, hold one class gives no AUC;
    on equal means, or without any AUC, the smallest penalty value is chosen.
    """
    split = split_with_training_folds(frame, seed=seed, test_fraction=test_fraction, k=folds)
    rows, scaler = _scaled_rows(split)
    training = ~F.col("is_test")
    per_fold = {(r["fold"], r["churned"]) for r in rows.filter(training).groupBy("fold", "churned").count().collect()}
    usable = [k for k in range(1, folds + 1) if len({label for fold, label in per_fold if fold != k}) == 2]

    masks = {(c, k): training & (F.col("fold") != k) for c in penalties for k in usable}
    masks |= {(c, None): training for c in penalties}
    fitted = fit_logistic(rows, Z_COLUMNS, "churned", masks, c={m: m[0] for m in masks}, max_iter=max_iter)

    def held_out(c: float) -> Column:
        by_fold = F.lit(None).cast("double")
        for k in usable:
            by_fold = F.when(F.col("fold") == k, fitted[c, k].probability()).otherwise(by_fold)
        return F.struct(F.lit(float(c)).alias("penalty_c"), by_fold.alias("probability"))

    scored = rows.filter(training).select("churned", "fold", F.inline(F.array(*map(held_out, penalties))))
    aucs = auc(scored, "probability", "churned", group_by=["penalty_c", "fold"])
    means = aucs.groupBy("penalty_c").agg(F.avg("auc_roc").alias("mean"), F.stddev_pop("auc_roc").alias("spread"))
    found = {r["penalty_c"]: (r["mean"], r["spread"]) for r in means.collect()}
    cv_auc = {float(c): found.get(float(c), (None, None)) for c in sorted(penalties)}
    best = max(cv_auc, key=lambda c: (-1.0 if cv_auc[c][0] is None else cv_auc[c][0], -c))
    chosen = next(c for c in penalties if c == best)
    return PenaltyChoice(cv_auc, ChurnTraining(rows=rows, scaler=scaler, model=fitted[chosen, None], c=best))
