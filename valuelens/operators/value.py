"""Customer lifetime value as a discounted perpetuity of margin, and its deciles.

``CLV = margin * annual_spend * r / max(1 + d - r, floor)`` with retention
``r = 1 - churn probability`` treated as an annual rate: the sum over years
t >= 1 of ``margin * annual_spend * (r / (1 + d))^t`` in closed form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.numeric import rank_bucket
from valuelens.operators.ordering import ranked

# Default economics: annual discount rate, contribution margin, months of spend observed.
ANNUAL_DISCOUNT = 0.12
CONTRIBUTION_MARGIN = 0.28
WINDOW_MONTHS = 18
CHURN_THRESHOLD = 0.5
DENOMINATOR_FLOOR = 0.01
VALUE_BUCKETS = 10
TOP_DECILE = 9

VALUE_COLUMNS = [
    "customer_id", "monetary", "churn_probability", "annual_spend", "retention_rate",
    "clv_usd", "churn_predicted", "clv_decile",
]


def churn_flag(probability: Column, threshold: float = CHURN_THRESHOLD) -> Column:
    """1 when the probability reaches the threshold (inclusive), else 0."""
    return F.when(probability >= F.lit(threshold), 1).otherwise(0).cast("int")


def value_columns(
    spend: Column,
    probability: Column,
    discount: Column | float = ANNUAL_DISCOUNT,
    margin: Column | float = CONTRIBUTION_MARGIN,
    window_months: int = WINDOW_MONTHS,
    floor: float = DENOMINATOR_FLOOR,
) -> dict[str, Column]:
    d = discount if isinstance(discount, Column) else F.lit(float(discount))
    m = margin if isinstance(margin, Column) else F.lit(float(margin))
    annual = spend * F.lit(12.0 / window_months)
    retention = F.lit(1.0) - probability
    denominator = F.greatest(F.lit(1.0) + d - retention, F.lit(floor))
    return {
        "annual_spend": annual,
        "retention_rate": retention,
        "clv_usd": m * annual * retention / denominator,
    }


def valid_estimates(estimates: DataFrame, probability_col: str = "churn_probability") -> DataFrame:
    """Estimates with a usable probability: non-null and inside [0, 1]."""
    p = F.col(probability_col)
    return estimates.filter(p.isNotNull() & (p >= 0) & (p <= 1) & ~F.isnan(p))


def lifetime_value(
    customers: DataFrame,
    *,
    discount: float = ANNUAL_DISCOUNT,
    margin: float = CONTRIBUTION_MARGIN,
    window_months: int = WINDOW_MONTHS,
    threshold: float = CHURN_THRESHOLD,
    floor: float = DENOMINATOR_FLOOR,
    buckets: int = VALUE_BUCKETS,
) -> DataFrame:
    """Add annual spend, retention, CLV, the churn flag and the CLV decile.

    Input: one row per customer with ``customer_id``, ``monetary`` (spend
    over the window) and ``churn_probability`` in [0, 1].  Deciles rank CLV
    ascending, ties by customer key, over all input rows; the last of the
    ``buckets`` is highest.  Other input columns are kept.
    """
    valued = customers.withColumns(
        value_columns(F.col("monetary"), F.col("churn_probability"), discount, margin, window_months, floor)
    ).withColumn("churn_predicted", churn_flag(F.col("churn_probability"), threshold))
    valued = ranked(
        valued, ["clv_usd", "customer_id"], rank_col="_v_rank", count_col="_v_n"
    )
    return valued.withColumn("clv_decile", rank_bucket("_v_rank", "_v_n", buckets)).drop("_v_rank", "_v_n")


def value_sweep(
    customers: DataFrame,
    discounts: Sequence[float],
    margins: Sequence[float],
    *,
    window_months: int = WINDOW_MONTHS,
    threshold: float = CHURN_THRESHOLD,
    floor: float = DENOMINATOR_FLOOR,
) -> DataFrame:
    """:func:`lifetime_value` under every (discount, margin) pair, deciles re-ranked per pair.

    Customers are copied and ranked once per discount only: the margin scales
    every value alike and leaves their order as it is.  Margins must be above 0.
    """
    tagged = customers.withColumn("discount", F.explode(F.array(*[F.lit(float(d)) for d in discounts])))
    spend, probability = F.col("monetary"), F.col("churn_probability")
    unit = value_columns(spend, probability, F.col("discount"), 1.0, window_months, floor)["clv_usd"]
    placed = ranked(
        tagged.withColumn("_unit", unit), ["_unit", "customer_id"], group_by=["discount"], rank_col="_v_rank", count_col="_v_n"
    )
    placed = placed.withColumns({
        "clv_decile": rank_bucket("_v_rank", "_v_n", VALUE_BUCKETS), "churn_predicted": churn_flag(probability, threshold),
        "margin": F.explode(F.array(*[F.lit(float(m)) for m in margins])),
    }).drop("_unit", "_v_rank", "_v_n")
    return placed.withColumns(value_columns(spend, probability, F.col("discount"), F.col("margin"), window_months, floor))
