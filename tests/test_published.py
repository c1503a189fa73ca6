"""Published tables that grow month by month."""

from __future__ import annotations

import datetime as dt

import pytest

from valuelens.operators import periods
from valuelens.operators.backtest import inactivity
from valuelens.operators.periods import SegmentHistory, segment_periods
from valuelens.plans import published, segments
from valuelens.sources.monthly import DatedTable

MONTHS = [dt.date(2024, m, 1) for m in range(1, 6)]
# One letter per month: the segment then, or a dot where the customer is not scored.
SEEN = {1: "aabaa", 2: "a.a..", 3: "....b", 4: "bbbbb", 5: "abab.", 6: ".aa.."}


def plain_periods(months):
    found = set()
    for customer, seen in SEEN.items():
        begin = 0
        for i in range(1, len(months) + 1):
            if i == len(months) or seen[i] != seen[begin]:
                if seen[begin] != ".":
                    found.add((customer, seen[begin], months[begin], months[i] if i < len(months) else None))
                begin = i
    return found


def seen_rows(spark, months):
    rows = [(c, MONTHS[i], s[i]) for c, s in SEEN.items() for i in range(len(months)) if s[i] != "."]
    return spark.createDataFrame(rows, "customer_id bigint, as_of date, segment string")


def test_periods(spark):
    for n in range(1, 6):
        got = {tuple(r) for r in segment_periods(seen_rows(spark, MONTHS[:n]), MONTHS[:n]).collect()}
        assert got == plain_periods(MONTHS[:n])


def test_periods_of_many_dates_without_sorting_customers(spark, monkeypatch):
    monkeypatch.setattr(periods, "_WORD_BITS", 3)
    dates = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(8)]
    held = {"A": [0, 1, 3, 4, 7], "B": [2, 5, 6]}
    rows = [(1, dates[i], s) for s, places in held.items() for i in places]
    got = segment_periods(spark.createDataFrame(rows, "customer_id int, as_of date, segment string"), dates)
    want = {("A", 0, 2), ("A", 3, 5), ("A", 7, None), ("B", 2, 3), ("B", 5, 7)}
    assert {tuple(r)[1:] for r in got.collect()} == {(s, dates[a], None if b is None else dates[b]) for s, a, b in want}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan


def test_outcomes_join_without_shuffling_rows_spread_by_customer(spark):
    dates = [dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]
    rows = spark.createDataFrame([(d, c) for d in dates for c in (1, 2, 3)], "as_of timestamp_ntz, customer_id int")
    bought = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 2, 1)), (None, dates[0]), (3, None)], "customer_id int, txn_date timestamp_ntz"
    )
    got = inactivity(rows.repartition("customer_id"), bought, dates, days=20)
    assert {(r.as_of, r.customer_id): r.churned for r in got.collect()} == {
        (d, c): int((d, c) not in {(dates[0], 1), (dates[1], 2)}) for d in dates for c in (1, 2, 3)
    }
    plan = inactivity(rows.repartition("customer_id"), bought, dates)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_history_grows_without_changing_ended_periods(spark, tmp_path):
    history = SegmentHistory(DatedTable(spark, str(tmp_path / "history")))
    history.start(seen_rows(spark, MONTHS[:2]), MONTHS[:2])
    for n in range(3, 6):
        ended = {tuple(r) for r in history.read().filter("valid_to IS NOT NULL").collect()}
        history.add_date(seen_rows(spark, MONTHS).filter(f"as_of = '{MONTHS[n - 1]}'"), MONTHS[n - 1])
        got = {tuple(r) for r in history.read().collect()}
        assert got == plain_periods(MONTHS[:n]) and ended <= got
    with pytest.raises(ValueError):
        history.add_date(seen_rows(spark, MONTHS), MONTHS[3])


def test_history_counts_match_the_monthly_snapshots(spark, sf0001, tmp_path):
    periods = published.segment_history(spark, sf0001, "2024-01-01", "2024-03-01", str(tmp_path / "h"))
    assert periods.filter("valid_to IS NULL").count() > 0
    periods = published.segment_history(spark, sf0001, "2024-01-01", "2024-05-01", str(tmp_path / "h")).collect()
    for row in segments.rfm_snapshots_monthly(spark, sf0001, "2024-01-01", "2024-05-01").collect():
        valid = [p for p in periods if p["valid_from"] <= row["as_of"] and (p["valid_to"] is None or p["valid_to"] > row["as_of"])]
        assert sum(p["segment"] == row["segment"] for p in valid) == row["n_customers"]


def test_panel_grows_by_later_months_only(spark, sf0001, tmp_path):
    root = str(tmp_path / "panel")
    first = {tuple(r) for r in published.churn_training_panel(spark, sf0001, "2024-01-01", "2024-02-01", root).collect()}
    files = {p.name for p in (tmp_path / "panel").rglob("*.parquet")}
    longer = {tuple(r) for r in published.churn_training_panel(spark, sf0001, "2024-01-01", "2024-04-01", root).collect()}
    assert first < longer and files < {p.name for p in (tmp_path / "panel").rglob("*.parquet")}
    assert longer == {tuple(r) for r in published.churn_training_panel(spark, sf0001, "2024-01-01", "2024-04-01").collect()}
