"""Dividing a sum of money exactly, in whole cents, over any number of rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.operators.ordering import ranked


def apportion(df: DataFrame, weight: str, budget: Decimal, key: str = "customer_id", out: str = "budget_usd") -> DataFrame:
    """Add ``out``: the row's share of ``budget`` in proportion to ``weight``, adding up to the cent.

    Along the order of ``key`` each row gets the cents by which the rounded
    share of all rows so far grows, so it lies within a cent of its exact
    share, no row's amount depends on how the data is partitioned, and the last
    row completes the budget.  Running weights are exact decimals.  Rows whose
    weight is null, zero or negative get nothing; if all do, nothing is spent.
    Good for budgets up to 10 billion.
    """
    cents = int(budget * 100)
    kind = "decimal(38,12)"
    positive = F.when(F.col(weight) > 0, F.col(weight)).otherwise(0).cast(kind)
    along = ranked(df.withColumn("_w", positive), [key], rank_col=None, running={"_up_to": "_w"}, totals={"_all": "_w"})

    def spent(weights):
        return F.round(F.lit(float(cents)) * F.try_divide(weights.cast("double"), F.col("_all").cast("double"))).cast("decimal(20,0)")

    share = F.coalesce(spent(F.col("_up_to")) - spent(F.col("_up_to") - F.col("_w")), F.lit(0))
    return along.select(*df.columns, (share / 100).cast("decimal(18,2)").alias(out))
