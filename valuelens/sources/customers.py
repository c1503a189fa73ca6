"""The customer register: validation of the label and cleaning of typed labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.labels import CHANNELS, REGIONS, canonical_label
from valuelens.sources.tables import read_table

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ["customer_id", "loyalty_score", "churned", "region", "channel", "signup_ts"]


class InvalidInput(ValueError):
    """The input violates a rule the pipeline depends on."""


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def validate_customers(customers: DataFrame) -> dict[str, int]:
    """Fail on a null or repeated key or a label other than 0, 1 or null.

    One aggregate pass (plus a keyed count for repeats); returns the counts.
    """
    stats = customers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_keys"),
        F.count_if(F.col("churned").isNotNull() & ~F.col("churned").isin(0, 1)).alias("bad_labels"),
        F.count_if(F.col("churned").isNull()).alias("unlabelled"),
    ).first()
    if stats["null_keys"]:
        raise InvalidInput(f"customers: {stats['null_keys']} rows have a null customer_id")
    if stats["bad_labels"]:
        raise InvalidInput(f"customers: {stats['bad_labels']} rows have a churn label other than 0, 1 or null")
    repeated = (
        customers.groupBy("customer_id").count().filter(F.col("count") > 1).limit(1).count()
    )
    if repeated:
        raise InvalidInput("customers: customer_id is repeated")
    return {"rows": stats["rows"], "unlabelled": stats["unlabelled"]}


def labelled_customers(customers: DataFrame, report: dict | None = None) -> DataFrame:
    """Customers with a 0/1 label, all columns unchanged, after validating the table.

    Unlabelled rows are left out; their count is logged and stored in
    ``report["unlabelled"]`` when a dict is given.
    """
    counts = validate_customers(customers)
    log.info("labelled_customers: %d unlabelled rows left out", counts["unlabelled"])
    if report is not None:
        report.update(counts)
    return customers.filter(F.col("churned").isNotNull())


def clean_customers(customers: DataFrame, unknown: str | None = None) -> DataFrame:
    """Canonical ``region`` and ``channel``; other columns unchanged.

    Unmatched, empty and null labels become ``unknown`` (null by default).
    """
    return customers.withColumns(
        {
            "region": canonical_label("region", REGIONS, unknown),
            "channel": canonical_label("channel", CHANNELS, unknown),
        }
    )


def cleaning_report(customers: DataFrame) -> DataFrame:
    """How many region and channel labels cleaning changed, and how many became null."""
    out = []
    for col, allowed in (("region", REGIONS), ("channel", CHANNELS)):
        clean = canonical_label(col, allowed)
        out += [
            F.count_if(F.col(col).isNotNull() & clean.isNotNull() & (clean != F.col(col))).alias(f"{col}_changed"),
            F.count_if(F.col(col).isNotNull() & clean.isNull()).alias(f"{col}_nulled"),
        ]
    return customers.agg(*out)
