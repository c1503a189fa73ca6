"""Inputs and defaults shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.rfm import purchase_summary, rfm_segments
from valuelens.operators.value import lifetime_value, valid_estimates
from valuelens.sources.customers import read_customers
from valuelens.sources.purchases import as_transactions, read_purchases
from valuelens.sources.tables import read_table

AS_OF = "2024-12-31"
WINDOW_MONTHS = 18


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, data_dir)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_transactions(read_purchases(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, data_dir)


def estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_estimates")


def segments(spark: SparkSession, data_dir: str, as_of: str = AS_OF, window_months: int = WINDOW_MONTHS) -> DataFrame:
    return rfm_segments(transactions(spark, data_dir), as_of, window_months)


def estimated_customers(spark: SparkSession, data_dir: str, with_segment: bool = False) -> DataFrame:
    """Spend and outside churn estimate of every customer who has both; ``with_segment`` also ranks and scores them."""
    if with_segment:
        spend = segments(spark, data_dir).select("customer_id", "monetary", "segment", "recency_days")
    else:
        summary = purchase_summary(transactions(spark, data_dir), AS_OF, WINDOW_MONTHS)
        spend = summary.filter("frequency >= 1").select("customer_id", "monetary")
    est = valid_estimates(estimates(spark, data_dir)).select("customer_id", "churn_probability")
    return spend.join(est, "customer_id", "inner")


def valued(spark: SparkSession, data_dir: str, with_segment: bool = False, **params) -> DataFrame:
    """Customers with a dated purchase and a usable outside churn estimate, valued."""
    return lifetime_value(estimated_customers(spark, data_dir, with_segment), **params)
