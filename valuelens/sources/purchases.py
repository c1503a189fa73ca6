"""The purchase log: typed ingestion, observation window and the raw schema."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.functions.dates import ntz_literal, to_datetime, window_start
from valuelens.sources.tables import read_table

log = logging.getLogger(__name__)

# Columns of the raw purchase log as the tills post it.
PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.TimestampNTZType()),
        T.StructField("amount_usd", T.DecimalType(18, 2)),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("receipt_ref", T.StringType()),
    ]
)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]
TRANSACTION_COLUMNS = ["customer_id", "txn_date", "amount_usd"]


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _check_castable(df: DataFrame, column: str, target: T.DataType) -> None:
    if column not in df.columns:
        raise ValueError(f"input lacks required column {column!r}")
    source = df.schema[column].dataType
    numeric = (T.NumericType,)
    temporal = (T.TimestampType, T.TimestampNTZType, T.DateType)
    ok = (
        source == target
        or (isinstance(target, numeric) and isinstance(source, numeric))
        or (isinstance(target, temporal) and isinstance(source, temporal + (T.StringType,)))
    )
    if not ok:
        raise TypeError(f"column {column!r} of type {source.simpleString()} cannot become {target.simpleString()}")


def as_transactions(
    purchases: DataFrame,
    key: str = "customer_id",
    timestamp: str = "txn_date",
    amount: str = "amount_usd",
    report: dict | None = None,
) -> DataFrame:
    """Typed transaction table ``(customer_id, txn_date, amount_usd)``.

    Checks that the key, timestamp and amount columns exist and can be cast,
    keeps every row with a non-null key (repeats, null dates and amounts,
    orphan keys included) and leaves values unchanged.  When ``report`` is a
    dict, the number of rows left out for a null key is stored in it under
    ``"null_key_rows"`` (this runs a count).
    """
    _check_castable(purchases, key, T.LongType())
    _check_castable(purchases, timestamp, T.TimestampNTZType())
    _check_castable(purchases, amount, T.DecimalType(18, 2))
    typed = purchases.select(
        F.col(key).cast("bigint").alias("customer_id"),
        F.col(timestamp).cast("timestamp_ntz").alias("txn_date"),
        F.col(amount).cast("decimal(18,2)").alias("amount_usd"),
    )
    if report is not None:
        report["null_key_rows"] = typed.filter(F.col("customer_id").isNull()).count()
        log.info("transactions: %d rows left out for a null key", report["null_key_rows"])
    return typed.filter(F.col("customer_id").isNotNull())


def in_window(col: str, as_of: str | dt.datetime, window_months: int):
    """Predicate ``start <= col < as_of`` for an observation window ending at ``as_of``."""
    return (F.col(col) >= ntz_literal(window_start(as_of, window_months))) & (
        F.col(col) < ntz_literal(to_datetime(as_of))
    )


def observation_window(
    transactions: DataFrame, as_of: str | dt.datetime = "2024-12-31", window_months: int = 18
) -> DataFrame:
    """Purchases dated inside ``[as_of - window_months, as_of)``; repeats kept, null dates dropped."""
    return transactions.filter(F.col("customer_id").isNotNull() & in_window("txn_date", as_of, window_months))
