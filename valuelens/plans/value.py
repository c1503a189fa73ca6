"""Lifetime-value jobs driven by the outside churn estimates."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.dates import month_start, to_datetime
from valuelens.operators import backtest, reports
from valuelens.operators.budget import apportion
from valuelens.operators.evaluation import auc
from valuelens.operators.value import VALUE_COLUMNS, value_columns, value_sweep
from valuelens.plans import common
from valuelens.plans.segments import segment_moves
from valuelens.session import fresh_dir, shared_dir
from valuelens.sources.warehouse import KeyedTable, read_snapshot, write_snapshot

log = logging.getLogger(__name__)

CAMPAIGN_BUDGET = Decimal("1000000.00")
DISCOUNTS = (0.0, 0.06, 0.12, 0.18)
MARGINS = (0.20, 0.28, 0.35)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV, churn flag and value decile per scored customer with a usable estimate."""
    return common.valued(spark, data_dir).select(*VALUE_COLUMNS)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV of predicted churners and the predicted churn rate."""
    return reports.value_at_risk(common.valued(spark, data_dir))


def decile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean CLV, mean churn probability and total CLV per value decile."""
    return reports.decile_summary(common.valued(spark, data_dir))


def equity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total customer equity held by the top two value deciles."""
    return reports.equity_concentration(common.valued(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers predicted to churn, with their value."""
    return reports.at_risk_customers(common.valued(spark, data_dir)).select(*VALUE_COLUMNS)


def top_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in the top two value deciles."""
    return reports.top_value_customers(common.valued(spark, data_dir)).select(*VALUE_COLUMNS)


def top_customers_by_value(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most valuable customers."""
    return reports.top_customers_by_value(common.valued(spark, data_dir), k)


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention list: top-two-decile customers predicted to churn, with segment and recency."""
    rows = reports.top_value_customers(reports.at_risk_customers(common.valued(spark, data_dir, with_segment=True)))
    return rows.select("customer_id", "clv_usd", "churn_probability", "clv_decile", "segment", "recency_days")


def value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV and value at risk per RFM segment."""
    return reports.value_by_segment(common.valued(spark, data_dir, with_segment=True))


def value_by_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV, value at risk and flagged share per cleaned region and channel."""
    cust = common.customers(spark, data_dir).select("customer_id", "region", "channel")
    joined = common.valued(spark, data_dir).join(cust, "customer_id", "inner")
    return reports.value_by_region_channel(joined)


def value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV, value at risk and predicted churn rate per first-purchase cohort month.

    A customer's cohort is the calendar month of their first dated purchase
    in the whole log.  The per-customer minimum is combined map-side, so
    the shuffle carries one row per customer and task, and the join with the
    valued customers is keyed by customer on both sides.
    """
    dated = common.transactions(spark, data_dir).filter(
        F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull()
    )
    first = dated.groupBy("customer_id").agg(month_start(F.min("txn_date")).alias("cohort_month"))
    joined = common.valued(spark, data_dir).join(first, "customer_id", "inner")
    return reports.value_by_cohort(joined)


def value_report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV, value at risk and flagged share by cleaned region, channel and segment, with every subtotal."""
    cust = common.customers(spark, data_dir).select("customer_id", "region", "channel")
    joined = common.valued(spark, data_dir, with_segment=True).join(cust, "customer_id", "inner")
    return reports.value_with_subtotals(reports.cleaned_groups(joined))


def value_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV and value at risk, as of year end, of the customers who moved between segments since mid-year."""
    return reports.value_migration(segment_moves(spark, data_dir), common.valued(spark, data_dir))


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each value decile of year end spent in the following 180 days."""
    return backtest.value_backtest(common.valued(spark, data_dir), common.transactions(spark, data_dir), common.AS_OF)


def campaign_budget(spark: SparkSession, data_dir: str, budget: Decimal = CAMPAIGN_BUDGET) -> DataFrame:
    """A marketing budget divided over the customers of the top two value deciles, in proportion to their value."""
    top = reports.top_value_customers(common.valued(spark, data_dir)).select("customer_id", "clv_decile", "clv_usd")
    return apportion(top, "clv_usd", budget)


def clv_discount_sensitivity(
    spark: SparkSession, data_dir: str, discounts=DISCOUNTS, margins=MARGINS
) -> DataFrame:
    """Equity, value at risk and top share for every discount and margin pair."""
    swept = value_sweep(common.estimated_customers(spark, data_dir), discounts, margins)
    return reports.sensitivity_summary(swept).orderBy("discount", "margin")


def approx_clv_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate CLV decile boundaries from a mergeable quantile sketch, without ranking anyone."""
    spend = common.estimated_customers(spark, data_dir)
    clv = value_columns(F.col("monetary"), F.col("churn_probability"))["clv_usd"]
    q = [k / 10 for k in range(1, 10)]
    edges = spend.agg(F.percentile_approx(clv, q, accuracy).alias("e"))
    return edges.select(F.posexplode("e").alias("pos", "clv_usd")).select(
        (F.col("pos") + 1).cast("int").alias("k"), "clv_usd"
    )


def estimate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the outside estimates rank the observed churn label (AUC, ties half)."""
    cust = common.customers(spark, data_dir).filter(F.col("churned").isNotNull()).select("customer_id", "churned")
    est = common.estimates(spark, data_dir).filter(F.col("churn_probability").isNotNull())
    joined = cust.join(est.select("customer_id", "churn_probability"), "customer_id", "inner")
    out = auc(joined, "churn_probability", "churned")
    return out.select("auc_roc", "n", F.col("n_positive").alias("n_churned"))


def customer_value_snapshot(
    spark: SparkSession, data_dir: str, table_path: str | None = None, as_of: str = common.AS_OF
) -> DataFrame:
    """Write the valued customers as the snapshot of their as-of date, replacing only that date."""
    path = table_path or shared_dir(spark, "tables", "customer_value_snapshot")
    as_of_date = to_datetime(as_of).date()
    rows = common.valued(spark, data_dir).select(F.lit(as_of_date).alias("as_of_date"), *VALUE_COLUMNS)
    write_snapshot(rows, path, "as_of_date")
    return read_snapshot(spark, path, "as_of_date", as_of_date).select("as_of_date", *VALUE_COLUMNS)


def merge_estimates(table: KeyedTable, estimates: DataFrame, known: DataFrame) -> dict[str, int]:
    """Upsert usable estimates of known customers; a later ``scored_at`` already held wins.

    Known customers that the table lacks are added, with nulls if they have no
    usable estimate.  Merging a set again changes nothing.  Returns counts of estimates rejected for an unknown key or an unusable probability.
    """
    p = F.col("churn_probability")
    usable = p.isNotNull() & (p >= 0) & (p <= 1) & ~F.isnan(p)
    flagged = estimates.join(known.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
    counts = flagged.agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_key"),
        F.count_if(F.col("_known").isNotNull() & ~F.coalesce(usable, F.lit(False))).alias("unusable_probability"),
    ).first().asDict()
    scored = estimates.filter(usable).select("customer_id", "churn_probability", "scored_at")
    updates = known.select("customer_id").join(scored, "customer_id", "left")

    def combine(rows: DataFrame) -> DataFrame:
        later = F.col("old_scored_at").isNull() | (F.col("scored_at") >= F.col("old_scored_at"))
        newer = F.col("churn_probability").isNotNull() & later
        return rows.select(
            "customer_id",
            F.when(newer, F.col("churn_probability")).otherwise(F.col("old_churn_probability")).alias("churn_probability"),
            F.when(newer, F.col("scored_at")).otherwise(F.col("old_scored_at")).alias("scored_at"),
        )

    table.merge(updates, combine)
    return counts


def churn_scores_upsert(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the outside estimates into a per-customer score table and return it.

    The table holds every customer, with null scores until a usable estimate
    comes.  It is a fresh one unless ``table_root`` names a kept table, which
    takes in each newer set of estimates and the customers added since.
    """
    table = KeyedTable(spark, table_root or fresh_dir(spark, "tables", "churn_scores"))
    cust = common.customers(spark, data_dir).select("customer_id")
    counts = merge_estimates(table, common.estimates(spark, data_dir), cust)
    log.info("churn_scores_upsert: rejected %s", counts)
    return table.read()
