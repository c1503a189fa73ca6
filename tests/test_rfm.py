"""RFM features, scores and segments on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from valuelens.functions.dates import window_start
from valuelens.operators.rfm import purchase_summary, purchase_summary_multi, rfm_segments
from valuelens.sources.purchases import PURCHASE_SCHEMA

D = dt.datetime


def purchases(spark, rows):
    full = [(c, t, None if a is None else Decimal(a), t or D(2025, 1, 1), None) for c, t, a in rows]
    return spark.createDataFrame(full, PURCHASE_SCHEMA).select("customer_id", "txn_date", "amount_usd")


# Both sides of every segment boundary, a recency on an edge, a repeated row (customer 3)
# and equal spends split across buckets.
HAND_ROWS = [
    (1, D(2024, 12, 30), "50.00"), (1, D(2024, 11, 1), "30.00"), (1, D(2024, 6, 15), "20.00"),
    (2, D(2024, 12, 29), "45.50"), (2, D(2024, 3, 10), "44.50"),
    (3, D(2024, 12, 28), "35.00"), (3, D(2024, 12, 28), "35.00"),
    (4, D(2024, 12, 28), "10.10"), (4, D(2024, 2, 29), "19.90"),
    (5, D(2024, 12, 28), "80.00"),
    (6, D(2024, 12, 25), "5.00"), (6, D(2024, 1, 5), "15.00"),
    (7, D(2024, 12, 24), "50.00"),
    (8, D(2024, 12, 23), "60.00"),
    (9, D(2024, 12, 22), "10.00"),
    (10, D(2024, 12, 21), "20.00"),
]
EXPECTED = {
    1: (1, 3, 100.0, 5, 5, 5, 15, "Champions"),
    2: (2, 2, 90.0, 5, 3, 5, 13, "Champions"),
    3: (3, 2, 70.0, 4, 4, 4, 12, "Loyal"),
    4: (3, 2, 30.0, 4, 4, 2, 10, "Loyal"),
    5: (3, 1, 80.0, 4, 1, 4, 9, "At-Risk"),
    6: (6, 2, 20.0, 3, 5, 1, 9, "At-Risk"),
    7: (7, 1, 50.0, 2, 1, 3, 6, "Lost"),
    8: (8, 1, 60.0, 2, 2, 3, 7, "At-Risk"),
    9: (9, 1, 10.0, 1, 2, 1, 4, "Lost"),
    10: (10, 1, 20.0, 1, 3, 2, 6, "Lost"),
}


def _collect(df):
    cols = ["recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_total", "segment"]
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_hand_worked_segments(spark):
    assert _collect(rfm_segments(purchases(spark, HAND_ROWS), "2024-12-31")) == EXPECTED


def test_many_small_ranges_give_the_same_scores(spark):
    got = _collect(rfm_segments(purchases(spark, HAND_ROWS), "2024-12-31"))
    assert got == EXPECTED


def test_row_order_and_partitioning_do_not_matter(spark):
    df = purchases(spark, HAND_ROWS).repartition(7).orderBy(F.rand(3))
    assert _collect(rfm_segments(df, "2024-12-31")) == EXPECTED


def test_recency_floors_elapsed_time(spark):
    rows = [(1, D(2024, 12, 30, 18), "1.00"), (2, D(2024, 12, 31, 6), "1.00")]
    got = {r["customer_id"]: r["recency_days"] for r in purchase_summary(purchases(spark, rows), "2025-01-01").collect()}
    assert got[1] == 1 and got[2] == 0
    got = {r["customer_id"]: r["recency_days"] for r in purchase_summary(purchases(spark, rows[:1]), "2024-12-31").collect()}
    assert got[1] == 0


def test_after_midnight_purchase_is_negative_recency(spark):
    rows = [(2, D(2024, 12, 31, 6), "1.00")]
    got = purchase_summary(purchases(spark, rows), "2024-12-31 12:00:00").first()
    assert got["recency_days"] == 0
    got = purchase_summary(purchases(spark, rows), "2025-06-30").filter("customer_id = 2").first()
    assert got["recency_days"] == 180


def test_nulls_and_undated_rows(spark):
    rows = [
        (None, D(2024, 5, 1), "9.00"),  # no key: ignored
        (1, D(2024, 5, 1), "10.00"), (1, None, "5.00"),  # undated adds to spend only
        (2, D(2024, 5, 1), None), (2, D(2024, 6, 1), None),  # no amounts: spend 0
    ]
    got = {r["customer_id"]: (r["frequency"], r["monetary"]) for r in purchase_summary(purchases(spark, rows)).collect()}
    assert got == {1: (1, 15.0), 2: (2, 0.0)}


def test_all_equal_recency_scores_five(spark):
    rows = [(i, D(2024, 12, 1), "1.00") for i in range(1, 8)]
    got = {r["R_score"] for r in rfm_segments(purchases(spark, rows)).collect()}
    assert got == {5}


def test_single_customer(spark):
    got = rfm_segments(purchases(spark, [(5, D(2024, 12, 1), "3.00")])).first()
    assert (got["R_score"], got["F_score"], got["M_score"]) == (5, 1, 1)


def test_many_dates_agree_with_single_ones_and_group_no_rows_by_date(spark):
    rows = [
        (1, D(2024, 1, 5), "10.00"), (1, D(2024, 1, 5), "10.00"), (1, D(2024, 3, 9, 18), "-2.50"), (1, None, "5.00"),
        (2, D(2024, 2, 1), None), (3, None, "7.00"), (4, None, None), (None, D(2024, 2, 1), "9.00"), (5, D(2024, 4, 1), "1.00"),
    ]
    dates = [D(2024, month, 1) for month in (1, 2, 3, 4)]
    made = purchases(spark, rows)
    got = purchase_summary_multi(made, [(d, window_start(d, 2)) for d in dates])
    assert sorted(map(repr, got.drop("as_of").collect())) == sorted(
        repr(row) for d in dates for row in purchase_summary(made, d, 2).collect()
    )
    # Customers times dates are too many groups to hold in a task.
    plan = got._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("as_of" in line.partition("functions=")[0] for line in grouped)
