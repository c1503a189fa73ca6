"""Snapshots, keyed upserts, incremental merges, weighted draws and label cleaning."""

from __future__ import annotations

import ast
import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import duckdb_rows, mismatches
from valuelens.functions.labels import CHANNELS, REGIONS, canonical_label
from valuelens.operators.incremental import apply_daily_batches
from valuelens.operators.sampling import weighted_sample
from valuelens.plans import segments, value
from valuelens.plans.reference_sql import reference_sql
from valuelens.sources.warehouse import KeyedTable, read_snapshot, write_snapshot


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="valuelens-t-"), name)


def test_snapshot_replaces_only_its_date(spark):
    path = fresh("snap")
    schema = "as_of_date date, customer_id bigint, v double"
    write_snapshot(spark.createDataFrame([(dt.date(2024, 6, 30), 1, 1.0)], schema), path)
    write_snapshot(spark.createDataFrame([(dt.date(2024, 12, 31), 1, 2.0), (dt.date(2024, 12, 31), 2, 3.0)], schema), path)
    write_snapshot(spark.createDataFrame([(dt.date(2024, 12, 31), 1, 5.0)], schema), path)
    assert [tuple(r) for r in read_snapshot(spark, path, "as_of_date", dt.date(2024, 12, 31)).select("customer_id", "v").collect()] == [(1, 5.0)]
    assert read_snapshot(spark, path, "as_of_date", dt.date(2024, 6, 30)).count() == 1


def test_customer_value_snapshot_rerun_keeps_one_copy(spark, sf0001):
    path = fresh("value_snapshot")
    first = value.customer_value_snapshot(spark, sf0001, table_path=path).count()
    again = value.customer_value_snapshot(spark, sf0001, table_path=path).count()
    assert first == again == spark.read.parquet(path).count()


def test_keyed_merge_is_idempotent(spark):
    table = KeyedTable(spark, fresh("keyed"))
    schema = "customer_id bigint, v bigint"
    add = lambda rows: rows.select("customer_id", (F.coalesce(F.col("old_v"), F.lit(0)) + F.col("v")).alias("v"))
    assert table.merge(spark.createDataFrame([(1, 1), (2, 5)], schema), add, "b1")
    assert table.merge(spark.createDataFrame([(2, 1), (3, 7)], schema), add, "b2")
    assert not table.merge(spark.createDataFrame([(2, 1), (3, 7)], schema), add, "b2")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 6), (3, 7)]


def test_updates_replace_rows_and_show_once_published(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    schema = "customer_id bigint, v bigint"
    assert table.merge(spark.createDataFrame([(1, 1), (2, 5)], schema), batch_id="b1")
    assert table.merge(spark.createDataFrame([(2, 7), (3, None)], schema), batch_id="b2")
    assert not table.merge(spark.createDataFrame([(2, 9)], schema), batch_id="b2")
    assert {tuple(r) for r in table.read().collect()} == {(1, 1), (2, 7), (3, None)}
    version = table.write(spark.createDataFrame([(4, 4)], schema))
    assert table.read().count() == 3 and table.read(version).count() == 1
    table.publish(version, "b3")
    assert [tuple(r) for r in table.read().collect()] == [(4, 4)] and table.applied_batches() == {"b1", "b2", "b3"}


def test_carried_rows_stay_spread_over_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"))
    many = spark.range(200_000).selectExpr("id AS customer_id", "hash(id) AS v")
    table.merge(many.coalesce(1), batch_id="b1")
    table.merge(many.limit(1), batch_id="b2")
    sizes = [r["count"] for r in table.read().groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 150_000



def test_churn_scores_upsert_twice_changes_nothing(spark, sf0001):
    root = fresh("scores")
    once = sorted(tuple(r) for r in value.churn_scores_upsert(spark, sf0001, table_root=root).collect())
    twice = sorted(tuple(r) for r in value.churn_scores_upsert(spark, sf0001, table_root=root).collect())
    assert once == twice
    expected = duckdb_rows(sf0001, reference_sql()["churn_scores_upsert"])
    assert not mismatches(once, expected)


def test_churn_scores_upsert_takes_newer_sets_and_new_customers(spark, tmp_path):
    root, day = fresh("scores"), lambda n: dt.datetime(2024, 1, n)

    def upsert(name, customers, estimates):
        data = str(tmp_path / name)
        people = spark.createDataFrame([(c, None, None) for c in customers], "customer_id bigint, region string, channel string")
        people.write.parquet(f"{data}/customers.parquet")
        scores = spark.createDataFrame(estimates, "customer_id bigint, churn_probability double, scored_at timestamp_ntz")
        scores.write.parquet(f"{data}/churn_estimates.parquet")
        return sorted(tuple(r) for r in value.churn_scores_upsert(spark, data, table_root=root).collect())

    assert upsert("first", [1, 2], [(1, 0.1, day(5)), (9, 0.9, day(5))]) == [(1, 0.1, day(5)), (2, None, None)]
    newer = [(1, 0.2, day(6)), (2, 1.5, day(6)), (3, 0.3, day(6))]
    want = [(1, 0.2, day(6)), (2, None, None), (3, 0.3, day(6)), (4, None, None)]
    assert upsert("second", [1, 2, 3, 4], newer) == want
    assert upsert("older", [1, 2, 3], [(1, 0.7, day(4)), (3, None, day(7))]) == want


def test_incremental_merge_in_several_commits_equals_features(spark, sf0001):
    root = fresh("incremental")
    raw = spark.read.parquet(f"{sf0001}/purchases.parquet")
    table = KeyedTable(spark, root)
    days = sorted(r[0] for r in raw.select(F.to_date("recorded_at")).distinct().collect())
    apply_daily_batches(raw, table, days=days[:300], days_per_commit=150)
    apply_daily_batches(raw, table, days=days[:300])  # replay: nothing to do
    apply_daily_batches(raw, table)  # resume with the rest
    got = segments.rfm_incremental_merge(spark, sf0001, table_root=root).collect()
    assert not mismatches(got, duckdb_rows(sf0001, reference_sql()["rfm_features"]))


def test_weighted_draws(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 3.0), (4, None)], "customer_id bigint, w double")
    draws = weighted_sample(spark, df, "w", 10_000).persist()
    rows = draws.collect()
    assert len(rows) == 10_000 and sorted(r["draw_id"] for r in rows) == list(range(1, 10_001))
    share = {k: sum(1 for r in rows if r["customer_id"] == k) / 10_000 for k in (1, 2, 3, 4)}
    assert share[1] == 0 and share[4] == 0
    bound = 4 * (0.25 * 0.75 / 10_000) ** 0.5
    assert abs(share[2] - 0.25) < bound and abs(share[3] - 0.75) < bound
    again = weighted_sample(spark, df.repartition(3), "w", 10_000)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)


def test_label_cleaning(spark):
    # Made-up clerk spellings.
    rows = [(" east  asia ",), ("SOUTHEAST ASIA",), ("South Asia",), ("",), (None,), ("Mars",)]
    df = spark.createDataFrame(rows, "region string")
    once = [r[0] for r in df.select(canonical_label("region", REGIONS)).collect()]
    assert once == ["East Asia", "Southeast Asia", "South Asia", None, None, None]
    again = spark.createDataFrame([(v,) for v in once], "region string").select(canonical_label("region", REGIONS))
    assert [r[0] for r in again.collect()] == once
    ch = spark.createDataFrame([("in-store",), ("mobile app",)], "channel string").select(canonical_label("channel", CHANNELS))
    assert [r[0] for r in ch.collect()] == ["In-Store", "Mobile App"]


def test_quarantine_laws(spark, sf0001):
    from valuelens.plans import inputs

    rows = inputs.purchase_quarantine(spark, sf0001)
    accepted = rows.filter(F.col("reason").isNull()).drop("reason")
    assert accepted.count() == accepted.distinct().count()
    total = spark.read.parquet(f"{sf0001}/purchases.parquet").count()
    assert rows.count() == total


def test_transactions_check_schema(spark):
    from valuelens.sources.purchases import as_transactions

    bad = spark.createDataFrame([(1, "x")], "customer_id bigint, txn_date string")
    try:
        as_transactions(bad)
    except ValueError:
        pass
    else:
        raise AssertionError("a missing amount column must be rejected")
    report = {}
    ok = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), Decimal("1.00")), (None, dt.datetime(2024, 1, 1), Decimal("2.00"))],
        "customer_id bigint, txn_date timestamp_ntz, amount_usd decimal(18,2)",
    )
    assert as_transactions(ok, report=report).count() == 1 and report["null_key_rows"] == 1


def test_quarantine_tables_split_by_status(spark, sf0001, tmp_path):
    from valuelens.plans import inputs

    root = str(tmp_path / "q")
    rows = inputs.purchase_quarantine(spark, sf0001, root=root)
    accepted = spark.read.parquet(f"{root}/status=accepted")
    rejected = spark.read.parquet(f"{root}/status=quarantined")
    assert accepted.filter(F.col("reason").isNotNull()).count() == 0
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert accepted.count() + rejected.count() == rows.count()


def test_quarantine_reads_the_log_once_and_counts_reasons_as_it_writes(spark, tmp_path, caplog):
    from valuelens.plans import inputs
    from valuelens.sources.purchases import PURCHASE_SCHEMA

    at, cents = dt.datetime(2024, 1, 1), Decimal("1.00")
    rows = [(1, at, cents, at, "a")] * 3 + [(1, at, cents, at, None)] * 2 + [(9, at, cents, at, "a"), (9, None, cents, at, "a")]
    rows += [(None, None, None, at, None)] * 2 + [(2, at, None, at, "b")]
    log, register = spark.createDataFrame(rows, PURCHASE_SCHEMA), spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    plan = inputs.quarantine(log, register)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2

    want = {None: 2, "repeated": 3, "orphan": 1, "null_date": 1, "null_customer": 2, "null_amount": 1}
    for name, kept in (("some", log), ("none", log.limit(0))):
        kept.write.parquet(str(tmp_path / name / "purchases.parquet"))
        register.write.parquet(str(tmp_path / name / "customers.parquet"))
        with caplog.at_level("INFO", "valuelens.plans.inputs"):
            got = inputs.purchase_quarantine(spark, str(tmp_path / name)).groupBy("reason").count().collect()
        assert {r["reason"]: r["count"] for r in got} == (want if name == "some" else {})
        logged = ast.literal_eval(caplog.messages[-1].partition(": ")[2])
        assert logged == ({("quarantined" if r else "accepted", r): n for r, n in want.items()} if name == "some" else {})


def test_skew_split_join_matches_a_plain_join(spark):
    from valuelens.operators.joins import skew_split_join

    # Key 7 holds most rows, key 9 has no match and one row has a null key.
    left = spark.createDataFrame(
        [(7, i) for i in range(60)] + [(k, 100 + k) for k in range(1, 6)] + [(9, 200), (None, 300)],
        "k bigint, v bigint",
    )
    right = spark.createDataFrame([(k, f"r{k}") for k in range(1, 8)], "k bigint, name string")
    for how in ("left", "inner"):
        got = sorted(skew_split_join(left, right, "k", how, max_heavy_keys=2).collect(), key=lambda r: r["v"])
        want = sorted(left.join(right, "k", how).collect(), key=lambda r: r["v"])
        assert [r.asDict() for r in got] == [r.asDict() for r in want]


def test_heavy_keys_are_the_hottest_and_bounded(spark):
    from valuelens.operators.joins import heavy_keys

    rows = [(None, 0)] * 50 + [(3, 0)] * 40 + [(1, 0)] * 10 + [(2, 0)] * 10 + [(k, 0) for k in range(10, 30)]
    left = spark.createDataFrame(rows, "k bigint, v int")
    assert heavy_keys(left, "k", 3) == [3, 1, 2]
    assert len(heavy_keys(left, "k", 1000)) == 23
