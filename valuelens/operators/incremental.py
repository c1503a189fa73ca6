"""Maintaining the RFM feature table from daily batches of newly logged purchases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import ntz_literal, to_datetime, whole_days_between, window_start
from valuelens.sources.warehouse import KeyedTable


def batch_id_of(day: dt.date) -> str:
    return f"day-{day.isoformat()}"


def pending_days(purchases: DataFrame, table: KeyedTable, day_col: str = "recorded_at") -> list[dt.date]:
    """Calendar days of the log not yet applied to ``table``, oldest first (one row per day reaches the driver)."""
    applied = table.applied_batches()
    days = [r[0] for r in purchases.select(F.to_date(day_col).alias("d")).distinct().collect() if r[0] is not None]
    return sorted(d for d in days if batch_id_of(d) not in applied)


def _batch_features(rows: DataFrame, as_of: dt.datetime, window_months: int) -> DataFrame:
    start = window_start(as_of, window_months)
    d = F.col("txn_date")
    scoped = rows.filter(
        F.col("customer_id").isNotNull() & (d.isNull() | ((d >= ntz_literal(start)) & (d < ntz_literal(as_of))))
    )
    return scoped.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_purchase"),
        F.count("txn_date").alias("frequency"),
        F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("monetary_exact"),
    )


def apply_daily_batches(
    purchases: DataFrame,
    table: KeyedTable,
    as_of: str | dt.datetime = "2024-12-31",
    window_months: int = 18,
    days: Sequence[dt.date] | None = None,
    days_per_commit: int | None = None,
) -> int:
    """Merge the purchases logged on each pending day into the feature table; returns days applied.

    A day's rows add to a customer's count and spend and may move the last
    purchase later; customers first seen are inserted.  Days are applied
    oldest first and committed in groups of ``days_per_commit`` (all pending
    days at once by default): a commit aggregates its days' rows per
    customer in one pass and publishes the merged table together with the
    ids of those days, so a replayed day is a no-op and a stopped run
    resumes at the first unapplied day.
    """
    as_of_ts = to_datetime(as_of)
    todo = sorted(days) if days is not None else pending_days(purchases, table)
    todo = [d for d in todo if batch_id_of(d) not in table.applied_batches()]
    step = days_per_commit or max(1, len(todo))
    applied = 0
    for i in range(0, len(todo), step):
        group = todo[i : i + step]
        rows = purchases.filter(F.to_date("recorded_at").isin(group))
        updates = _batch_features(rows, as_of_ts, window_months)

        def combine(r: DataFrame) -> DataFrame:
            last = F.greatest(F.col("last_purchase"), F.col("old_last_purchase"))
            monetary = (F.coalesce(F.col("old_monetary_exact"), F.lit(0)) + F.col("monetary_exact")).cast("decimal(28,2)")
            return r.select(
                "customer_id",
                last.alias("last_purchase"),
                (F.coalesce(F.col("old_frequency"), F.lit(0)) + F.col("frequency")).cast("bigint").alias("frequency"),
                monetary.cast("double").alias("monetary"),
                whole_days_between(last, ntz_literal(as_of_ts)).alias("recency_days"),
                monetary.alias("monetary_exact"),
            )

        table.merge(_with_placeholders(updates), combine, [batch_id_of(d) for d in group])
        applied += len(group)
    return applied


def _with_placeholders(updates: DataFrame) -> DataFrame:
    return updates.select(
        "customer_id", "last_purchase", "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
        F.lit(None).cast("bigint").alias("recency_days"),
        "monetary_exact",
    )
