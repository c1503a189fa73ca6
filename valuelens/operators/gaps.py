"""How often each customer buys: the days between purchase days, and whether they are overdue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import to_datetime


def purchase_gaps(purchases: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Median and longest gap between purchase days, days of silence up to ``as_of``, and whether that is a record.

    ``purchases`` are those of the observation window.  Rows first become
    distinct days per customer, dealt by customer and day, so even an account
    that holds a third of all rows is spread over the tasks; what is then
    gathered per customer is at most one number per day of the window.
    Customers with one purchase day have no gaps: median, longest and
    ``overdue`` are null.
    """
    days = purchases.select("customer_id", F.to_date("txn_date").alias("_day")).distinct()
    ordered = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.unix_date("_day"))).alias("_days"))
    n = F.size("_days")
    following = F.slice("_days", F.lit(2), F.greatest(n - 1, F.lit(0)))
    gaps = F.when(n > 1, F.sort_array(F.zip_with(following, F.slice("_days", F.lit(1), n - 1), lambda b, a: b - a)))
    rows = ordered.withColumn("_gaps", gaps)
    middle = F.get("_gaps", F.floor((n - 2) / 2).cast("int")) + F.get("_gaps", F.floor((n - 1) / 2).cast("int"))
    silent = F.unix_date(F.lit(to_datetime(as_of).date())) - F.element_at("_days", -1)
    longest = F.array_max("_gaps")
    return rows.select(
        "customer_id",
        n.cast("bigint").alias("purchase_days"),
        (middle / 2).alias("median_gap_days"),
        longest.cast("bigint").alias("longest_gap_days"),
        silent.cast("bigint").alias("silent_days"),
        (silent > longest).alias("overdue"),
    )
