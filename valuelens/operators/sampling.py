"""Seeded splits, folds and weighted draws that do not depend on partitioning.

Every random choice is a hash of the row key salted with a seed and a
purpose string, and exact sizes come from global ranks, so a rerun (or a
recomputation after a lost executor) reproduces the same rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.hashing import seeded_hash, seeded_uniform
from valuelens.operators.ordering import ranked

SEED = 42
TEST_FRACTION = 0.25
FOLDS = 5


def class_sizes(frame: DataFrame, label: str = "churned") -> dict[int, int]:
    """Rows per label value (one small aggregate)."""
    return {r[label]: r["count"] for r in frame.groupBy(label).count().collect()}


def holdout_quotas(class_sizes: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ``ceil(f * n)`` shared by largest remainder, ties to the lower label."""
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    total = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: (total * k) // n for c, k in class_sizes.items()}
    short = total - sum(quotas.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-((total * class_sizes[c]) % n), c))
    for c in by_remainder[:short]:
        quotas[c] += 1
    return quotas


def stratified_split(
    frame: DataFrame,
    label: str = "churned",
    key: str = "customer_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_fraction * n)`` test rows, class shares kept.

    Within each class the rows with the smallest seeded hash of the key go to
    the test set.
    """
    ordered = _shuffled(frame, label, key, seed, "split")
    return ordered.withColumn("is_test", F.col("_r") <= _test_quota(ordered, label, test_fraction)).drop("_r")


def stratified_folds(
    frame: DataFrame, label: str = "churned", key: str = "customer_id", k: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` in 1..k; within each class fold sizes differ by at most one.

    The folds are those of :func:`split_with_folds`.
    """
    return _shuffled(frame, label, key, seed, "split").withColumn("fold", _fold(F.col("_r"), k)).drop("_r")


def split_with_folds(
    frame: DataFrame,
    label: str = "churned",
    key: str = "customer_id",
    test_fraction: float = TEST_FRACTION,
    k: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` and ``fold`` from one random order of each class.

    Folds are dealt in turn along that order, so they cut across the split.
    """
    ordered = _shuffled(frame, label, key, seed, "split")
    quota = _test_quota(ordered, label, test_fraction)
    return ordered.withColumns({"is_test": F.col("_r") <= quota, "fold": _fold(F.col("_r"), k)}).drop("_r")


def split_with_training_folds(
    frame: DataFrame,
    label: str = "churned",
    key: str = "customer_id",
    test_fraction: float = TEST_FRACTION,
    k: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` as :func:`stratified_split` does, and a ``fold`` of the training rows alone (test rows: null)."""
    ordered = _shuffled(frame, label, key, seed, "split")
    quota = _test_quota(ordered, label, test_fraction)
    is_test = F.col("_r") <= quota
    return ordered.withColumns({"is_test": is_test, "fold": F.when(~is_test, _fold(F.col("_r") - quota, k))}).drop("_r")


def _shuffled(frame: DataFrame, label: str, key: str, seed: int, purpose: str) -> DataFrame:
    """Add ``_r``, the place 1..n of each row in a random order of its class."""
    hashed = frame.withColumn("_h", seeded_hash(seed, purpose, F.col(key)))
    return ranked(hashed, ["_h", key], group_by=[label], rank_col="_r").drop("_h")


def _test_quota(ordered: DataFrame, label: str, test_fraction: float) -> Column:
    """How many rows of a row's class go to the test set."""
    quota = F.lit(0)
    for c, q in holdout_quotas(class_sizes(ordered, label), test_fraction).items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return quota


def _fold(rank: Column, k: int) -> Column:
    return (F.pmod(rank - 1, F.lit(k)) + 1).cast("int")


def weighted_sample(
    spark: SparkSession,
    table: DataFrame,
    weight: str,
    n: int,
    key: str = "customer_id",
    seed: int = SEED,
) -> DataFrame:
    """Draw ``n`` rows with replacement, each draw picking a row with probability ``w / sum(w)``.

    Rows with a null or non-positive weight are never drawn.  Each eligible
    row owns the interval ``[lo, hi)`` of the unit line given by the running
    weight in key order; sums run in exact decimals so the intervals do not
    depend on partitioning.  Draw ``k`` takes the uniform ``u_k`` hashed from
    ``(seed, k)`` and is matched to its interval by an equi-join on a grid
    cell of the unit line followed by ``lo <= u < hi``.  Output:
    ``draw_id`` 1..n with the drawn row's columns.
    """
    eligible = table.filter(F.col(weight).isNotNull() & (F.col(weight) > 0) & ~F.isnan(F.col(weight)))
    eligible = eligible.withColumn("_w", F.col(weight).cast("decimal(38,18)"))
    cum = ranked(
        eligible, [key], rank_col=None, running={"_cum": "_w"}, totals={"_tot": "_w"},
    )
    grid = max(1, n)
    intervals = cum.withColumns(
        {
            "_lo": (F.col("_cum") - F.col("_w")).cast("double") / F.col("_tot").cast("double"),
            "_hi": F.col("_cum").cast("double") / F.col("_tot").cast("double"),
        }
    ).withColumn(
        "_cell",
        F.explode(
            F.sequence(
                F.floor(F.col("_lo") * grid).cast("bigint"),
                F.greatest(F.floor(F.col("_lo") * grid), F.ceil(F.col("_hi") * grid) - 1).cast("bigint"),
            )
        ),
    )
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw_id").withColumn(
        "_u", seeded_uniform(seed, "draw", F.col("draw_id"))
    ).withColumn("_cell", F.floor(F.col("_u") * grid).cast("bigint"))
    matched = draws.join(intervals, on="_cell", how="inner").filter(
        (F.col("_lo") <= F.col("_u")) & (F.col("_u") < F.col("_hi"))
    )
    return matched.select("draw_id", *table.columns)
