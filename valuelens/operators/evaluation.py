"""Model evaluation: AUC, ROC points, confusion matrix, lift, calibration, chi-square.

AUC and ROC points are computed exactly from per-score class counts and
running counts over distinct scores (see :mod:`valuelens.operators.ordering`),
never by binning and never by pulling scores to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.functions.numeric import rank_bucket
from valuelens.operators.ordering import ranked

# Task code defined here travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _score_counts(df: DataFrame, score: str, label: str, group_by: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_by, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("_neg"),
    )


def auc(
    df: DataFrame,
    score: str = "churn_probability",
    label: str = "churned",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Area under the ROC curve per group, ties counting one half.

    ``sum over scores of pos * (negatives below + negatives at / 2) / (P * N)``;
    null when a group lacks a class.  Output: group columns, ``auc_roc``,
    ``n`` (rows), ``n_positive``.
    """
    counts = _score_counts(df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1)), score, label, group_by)
    run = ranked(
        counts, [score], group_by=group_by, rank_col=None, running={"_neg_le": "_neg"},
    )
    part = F.col("_pos").cast("double") * (
        (F.col("_neg_le") - F.col("_neg")).cast("double") + F.col("_neg").cast("double") / 2.0
    )
    out = run.groupBy(*group_by).agg(
        F.sum(part).alias("_num"),
        F.sum("_pos").alias("n_positive"),
        F.sum("_neg").alias("_n_neg"),
    )
    pairs = F.col("n_positive").cast("double") * F.col("_n_neg").cast("double")
    return out.select(
        *group_by,
        F.when(pairs > 0, F.col("_num") / pairs).otherwise(F.lit(None).cast("double")).alias("auc_roc"),
        (F.col("n_positive") + F.col("_n_neg")).cast("bigint").alias("n"),
        F.col("n_positive").cast("bigint"),
    )


def roc_points(
    df: DataFrame, score: str = "churn_probability", label: str = "churned",
) -> DataFrame:
    """One ROC point per distinct score: rates of positives and negatives scoring at least it."""
    counts = _score_counts(df.filter(F.col(score).isNotNull()), score, label, [])
    run = ranked(
        counts, [score], rank_col=None, running={"_pos_le": "_pos", "_neg_le": "_neg"},
        totals={"_P": "_pos", "_N": "_neg"},
    )
    pos_ge = F.col("_P") - F.col("_pos_le") + F.col("_pos")
    neg_ge = F.col("_N") - F.col("_neg_le") + F.col("_neg")
    return run.select(
        F.col(score).alias("threshold"),
        F.when(F.col("_P") > 0, pos_ge.cast("double") / F.col("_P").cast("double")).alias("tpr"),
        F.when(F.col("_N") > 0, neg_ge.cast("double") / F.col("_N").cast("double")).alias("fpr"),
    )


def confusion_matrix(df: DataFrame, label: str = "churned", predicted: str = "churn_predicted") -> DataFrame:
    """Always four rows ``(actual, predicted, n)``; absent pairs count 0."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        grid.join(counts, on=["actual", "predicted"], how="left")
        .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("actual", "predicted")
    )


def classification_metrics(df: DataFrame, label: str = "churned", predicted: str = "churn_predicted") -> DataFrame:
    """Accuracy, precision, recall and F1 (positive = 1) in one aggregate."""
    y, p = F.col(label), F.col(predicted)
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n_test"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    out = counts.select(
        F.when(F.col("n_test") > 0, (tp + tn) / F.col("n_test").cast("double")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.col("n_test").cast("bigint"),
    )
    pr, rc = F.col("precision"), F.col("recall")
    f1 = F.when(pr.isNotNull() & rc.isNotNull() & ((pr + rc) > 0), 2 * pr * rc / (pr + rc))
    return out.select("accuracy", "precision", "recall", f1.alias("f1"), "n_test")


def lift_by_decile(
    df: DataFrame, score: str = "churn_probability", label: str = "churned", key: str = "customer_id",
    buckets: int = 10,
) -> DataFrame:
    """Churners per risk decile (10 = highest scores), lift and cumulative capture from the top."""
    ranked_rows = ranked(df, [score, key], rank_col="_r", count_col="_n")
    per = ranked_rows.withColumn("risk_decile", rank_bucket("_r", "_n", buckets)).groupBy("risk_decile").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("n_churned"),
    )
    # At most `buckets` rows remain, so these windows are tiny.
    whole = Window.partitionBy()
    from_top = Window.orderBy(F.col("risk_decile").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_rate = F.sum("n_churned").over(whole).cast("double") / F.sum("n_customers").over(whole).cast("double")
    all_churn = F.sum("n_churned").over(whole).cast("double")
    rate = F.col("n_churned").cast("double") / F.col("n_customers").cast("double")
    return per.select(
        F.col("risk_decile").cast("int"),
        F.col("n_customers").cast("bigint"),
        "n_churned",
        rate.alias("churn_rate"),
        F.when(all_rate > 0, rate / all_rate).alias("lift"),
        F.when(all_churn > 0, F.sum("n_churned").over(from_top).cast("double") / all_churn).alias(
            "cumulative_capture"
        ),
    ).orderBy("risk_decile")


def calibration(df: DataFrame, score: str = "churn_probability", label: str = "churned", bands: int = 10) -> DataFrame:
    """Mean predicted probability against observed churn rate in equal-width probability bands."""
    band = F.least(F.floor(F.col(score) * bands) + 1, F.lit(bands)).cast("int")
    return (
        df.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.avg(score).alias("mean_probability"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
        .orderBy("band")
    )


# ---------------------------------------------------------------------------
# Pearson chi-square test of independence.


def _upper_gamma_regularised(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_survival(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    return _upper_gamma_regularised(dof / 2.0, statistic / 2.0)


@F.pandas_udf(T.DoubleType())
def _chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (s is None or d is None or pd.isna(s) or pd.isna(d) or d <= 0) else chi2_survival(float(s), int(d))
         for s, d in zip(statistic, dof)],
        dtype="float64",
    )


def chi_square_independence(df: DataFrame, label: str, attribute: str, name: str | None = None) -> DataFrame:
    """Pearson chi-square of ``label`` against ``attribute`` (rows with either null are left out).

    Cell counts come from one aggregate; with ``E = row * column / total`` the
    statistic is ``sum O^2 / E - total`` over the observed cells (empty cells
    contribute nothing to that form).  ``dof = (values - 1) * (labels - 1)``;
    statistic and p-value are null when ``dof`` is 0.  The p-value is
    computed by a vectorised pandas UDF on the one-row result.
    """
    used = df.filter(F.col(label).isNotNull() & F.col(attribute).isNotNull())
    cells = used.groupBy(F.col(attribute).alias("_a"), F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("_o"))
    by_value = cells.groupBy("_a").agg(F.sum("_o").alias("_ra"))
    by_label = cells.groupBy("_y").agg(F.sum("_o").alias("_ry"))
    joined = cells.join(by_value, "_a").join(by_label, "_y")
    one = joined.agg(
        F.sum("_o").alias("n"),
        F.count_distinct("_a").alias("_na"),
        F.count_distinct("_y").alias("_ny"),
        F.sum(
            F.col("_o").cast("double") * F.col("_o").cast("double")
            / (F.col("_ra").cast("double") * F.col("_ry").cast("double"))
        ).alias("_s"),
    )
    dof = F.when((F.col("_na") > 0) & (F.col("_ny") > 0), (F.col("_na") - 1) * (F.col("_ny") - 1)).otherwise(0).cast("int")
    stat = F.greatest(F.lit(0.0), F.col("_s") * F.col("n").cast("double") - F.col("n").cast("double"))
    out = one.select(
        F.lit(name or attribute).alias("attribute"),
        F.when(dof > 0, stat).alias("statistic"),
        F.coalesce(dof, F.lit(0)).alias("dof"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out.select("attribute", "statistic", "dof", _chi2_sf(F.col("statistic"), F.col("dof")).alias("p_value"), "n")


def chi_square_tests(spark: SparkSession, df: DataFrame, label: str, attributes: Sequence[str]) -> DataFrame:
    parts = [chi_square_independence(df, label, a) for a in attributes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
