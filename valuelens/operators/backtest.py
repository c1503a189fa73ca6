"""Checks of past scores against what customers did afterwards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.dates import ntz_literal, to_datetime, window_start
from valuelens.operators.churn import FEATURES, INVERSE_PENALTY, MAX_ITER, fit_logistic, fit_scaler
from valuelens.operators.evaluation import auc
from valuelens.operators.rfm import rfm_segments_multi
from valuelens.session import checkpoint_root

HORIZON_DAYS = 180


def within_horizon(as_of: str | dt.datetime, days: int = HORIZON_DAYS) -> Column:
    """Whether ``txn_date`` lies in the ``days`` from ``as_of`` on."""
    begin = to_datetime(as_of)
    return (F.col("txn_date") >= ntz_literal(begin)) & (F.col("txn_date") < ntz_literal(begin + dt.timedelta(days=days)))


def inactivity(customers: DataFrame, transactions: DataFrame, dates: Sequence[dt.datetime], days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``churned`` to rows of ``as_of`` and ``customer_id``: 1 if the customer buys nothing in the ``days`` from then on.

    Joins one row per buyer by ``customer_id``, which shuffles nothing if ``customers`` are spread by it.
    """
    buyers = transactions.groupBy("customer_id").agg(F.array(*[F.max(within_horizon(d, days)) for d in dates]).alias("_bought"))
    place = F.array_position(F.array(*[ntz_literal(d) for d in dates]), F.col("as_of")) - 1
    joined = customers.join(buyers.hint("shuffle_hash"), "customer_id", "left")
    return joined.withColumn("churned", F.when(F.get("_bought", place.cast("int")), 0).otherwise(1)).drop("_bought")


def churn_backtest(
    transactions: DataFrame,
    train_as_of: str,
    test_as_of: str,
    *,
    window_months: int = 18,
    horizon_days: int = HORIZON_DAYS,
    c: float = INVERSE_PENALTY,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Train on all customers of one date and see how the model ranks those of a later one.

    A customer churned if they buy nothing in the horizon after the date at
    which they are scored.  Features come only from purchases before that
    date; the scaler and the model only from the training date.  One row per
    date with the number of customers and churners, the AUC and the mean
    probability; the last two are null if the training labels are all alike,
    the AUC also if those of its own date are.
    """
    dates = [to_datetime(train_as_of), to_datetime(test_as_of)]
    scored = rfm_segments_multi(transactions, [(d, window_start(d, window_months)) for d in dates])
    checkpoint_root(transactions.sparkSession)
    rows = inactivity(scored, transactions, dates, horizon_days).select("as_of", *FEATURES, "churned").checkpoint()

    training = F.col("as_of") == ntz_literal(dates[0])
    no_score = F.lit(None).cast("double")
    probability = no_score
    if rows.filter(training).select("churned").distinct().count() == 2:
        scaler = fit_scaler(rows.filter(training), FEATURES)
        rows = rows.withColumns(scaler.columns())
        columns = list(scaler.columns())
        probability = fit_logistic(rows, columns, "churned", {"model": training}, c=c, max_iter=max_iter)["model"].probability()
    rows = rows.withColumn("probability", probability)
    sizes = rows.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("churned").alias("n_churned"), F.avg("probability").alias("mean_probability")
    )
    ranking = auc(rows, "probability", "churned", group_by=["as_of"]).select("as_of", F.col("auc_roc").alias("auc"))
    both = transactions.sparkSession.createDataFrame([(d,) for d in dates], "as_of timestamp_ntz")
    found = both.join(sizes, "as_of", "left").join(ranking, "as_of", "left")
    count = {name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_customers", "n_churned")}
    return found.select(F.to_date("as_of").alias("as_of"), *count.values(), "auc", "mean_probability").orderBy("as_of")


def value_backtest(valued: DataFrame, transactions: DataFrame, as_of: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """What the customers of each value decile spent in the horizon after they were valued.

    Later purchases become one row per customer before the join, so busy
    accounts cost no more than others.  Customers who bought nothing stay in
    their decile's numbers; buyers who were not valued count nowhere.
    """
    later = transactions.filter(within_horizon(as_of, horizon_days)).groupBy("customer_id").agg(F.sum("amount_usd").alias("_spend"))
    joined = valued.select("customer_id", "clv_decile", "clv_usd").join(later.withColumn("_bought", F.lit(1)), "customer_id", "left")
    deciles = joined.groupBy("clv_decile").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("clv_usd").alias("avg_clv"),
        F.count("_bought").alias("n_buyers"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("decimal(28,2)").alias("later_spend"),
    )
    # One row per decile is left, so this window is tiny.
    total = F.sum("later_spend").over(Window.partitionBy()).cast("double")
    share = F.when(total != 0, F.col("later_spend").cast("double") / total)
    return deciles.withColumn("spend_share", share).orderBy("clv_decile")
