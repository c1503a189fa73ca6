"""Tables that other teams build on: the customer master, segment history and the model's training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.dates import window_start
from valuelens.operators.backtest import inactivity
from valuelens.operators.churn import FEATURES
from valuelens.operators.periods import SegmentHistory
from valuelens.operators.rfm import DEFAULT_SCHEME, ScoringScheme, purchase_summary_multi, rfm_segments, rfm_segments_multi, score_rfm
from valuelens.operators.value import VALUE_BUCKETS, lifetime_value, valid_estimates
from valuelens.plans import common, inputs
from valuelens.plans.segments import month_starts
from valuelens.session import fresh_dir
from valuelens.sources.customers import clean_customers, validate_customers
from valuelens.sources.monthly import DatedTable
from valuelens.sources.purchases import as_transactions

MASTER_COLUMNS = [
    "customer_id", "region", "channel", "churned", "frequency", "monetary", "recency_days", "RFM_total", "segment",
    "churn_probability", "clv_usd", "churn_predicted", "clv_decile",
]


def customer_master(
    spark: SparkSession,
    data_dir: str,
    scheme: ScoringScheme = DEFAULT_SCHEME,
    value_buckets: int = VALUE_BUCKETS,
    root: str | None = None,
) -> DataFrame:
    """One published row per registered customer, from purchases that pass the quarantine.

    Fails on a null or repeated ``customer_id``.  Writes accepted and rejected
    purchases (with their reason) to ``<root>/purchases`` and the customers to
    ``<root>/customers``; the number of rejected rows per reason is logged.
    Scores are null without an accepted purchase in the window, value is also
    null without a usable churn estimate.
    """
    root = root or fresh_dir(spark, "tables", "customer_master")
    register = common.customers(spark, data_dir)
    validate_customers(register)
    judged = inputs.purchase_quarantine(spark, data_dir, f"{root}/purchases")
    accepted = as_transactions(judged.filter("reason IS NULL"))
    scored = rfm_segments(accepted, common.AS_OF, common.WINDOW_MONTHS, scheme)
    known = register.select("customer_id")
    estimates = valid_estimates(common.estimates(spark, data_dir)).select("customer_id", "churn_probability")
    usable = scored.select("customer_id", "monetary").join(known, "customer_id", "left_semi").join(estimates, "customer_id")
    valued = lifetime_value(usable, buckets=value_buckets).select("customer_id", "clv_usd", "churn_predicted", "clv_decile")
    master = clean_customers(register).join(scored, "customer_id", "left").join(estimates, "customer_id", "left")
    master.join(valued, "customer_id", "left").select(*MASTER_COLUMNS).write.parquet(f"{root}/customers")
    return spark.read.parquet(f"{root}/customers")


def churn_training_panel(
    spark: SparkSession, data_dir: str, first: str = "2024-01-01", last: str = "2024-12-01", root: str | None = None
) -> DataFrame:
    """Every buyer's features at each month start, from what was recorded by then, and whether they then stopped buying.

    Months that the table below ``root`` holds already are left as they are,
    later ones are added.  All missing months are computed in one pass.
    """
    table = DatedTable(spark, root or fresh_dir(spark, "tables", "churn_panel"))
    held = set(table.dates())
    dates = [d for d in month_starts(first, last) if d.date() not in held]
    if dates:
        purchases = common.purchases(spark, data_dir).select("customer_id", "txn_date", "amount_usd", "recorded_at")
        windows = [(d, window_start(d, common.WINDOW_MONTHS)) for d in dates]
        # The summary is spread by customer, so outcomes are joined to it before it is written and scored.
        summary = inactivity(purchase_summary_multi(purchases, windows, recorded="recorded_at"), purchases, dates)
        rows = score_rfm(summary, ["as_of"], keep=["churned"]).withColumn("as_of", F.to_date("as_of"))
        table.add(rows.select("as_of", "customer_id", *FEATURES, "churned"), [d.date() for d in dates])
    return table.read().select("as_of", "customer_id", *FEATURES, "churned")


def segment_history(
    spark: SparkSession, data_dir: str, first: str = "2024-01-01", last: str = "2025-06-01", root: str | None = None
) -> DataFrame:
    """Each customer's segments as periods of validity over month starts.

    With a ``root`` that holds a history, the months after its newest date
    close and open periods; ended periods stay as they are.
    """
    history = SegmentHistory(DatedTable(spark, root or fresh_dir(spark, "tables", "segment_history")))
    held, dates = history.table.dates(), month_starts(first, last)
    transactions = common.transactions(spark, data_dir)
    if not held:
        windows = [(d, window_start(d, common.WINDOW_MONTHS)) for d in dates]
        segments = rfm_segments_multi(transactions, windows).select("customer_id", F.to_date("as_of").alias("as_of"), "segment")
        history.start(segments, [d.date() for d in dates])
    for date in dates:
        if held and date.date() > held[-1]:
            history.add_date(rfm_segments(transactions, date, common.WINDOW_MONTHS), date.date())
    return history.read()
