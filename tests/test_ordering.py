"""Rank buckets and distributed ranks against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from valuelens.functions.numeric import rank_bucket
from valuelens.operators.ordering import bucket_from, bucket_starts, ranked


def python_bucket(r: int, n: int, q: int) -> int:
    return 1 if n == 1 else max(1, -(-((r - 1) * q) // (n - 1)))


def test_bucket_examples(spark):
    df = spark.createDataFrame([(r, 7) for r in range(1, 8)] + [(64, 91), (1, 1)], "r bigint, n bigint")
    got = [row[0] for row in df.select(rank_bucket("r", "n", 5)).collect()[:7]]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    tail = df.select(rank_bucket("r", "n", 10)).collect()
    assert tail[7][0] == 7 and tail[8][0] == 1


def test_bucket_formula_matches_exact_ceiling(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(3000):
        n = rng.randint(1, 5000)
        pairs.append((rng.randint(1, n), n))
    df = spark.createDataFrame(pairs, "r bigint, n bigint")
    for q in (5, 10):
        got = [row[0] for row in df.select(rank_bucket("r", "n", q)).collect()]
        assert got == [python_bucket(r, n, q) for r, n in pairs]


def test_ranks_and_running_sums_match_pandas(spark):
    rng = random.Random(7)
    rows = [(rng.choice([0, 1, 2]), rng.randint(0, 20), i, rng.randint(-5, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, v int, k bigint, w bigint").repartition(5)
    for ranges in (None, 3, 60):
        out = ranked(
            df, ["v", "k"], group_by=["g"], rank_col="rank", count_col="n",
            running={"cum": "w"}, totals={"tot": "w"}, ranges=ranges,
        ).toPandas()
        ref = pd.DataFrame(rows, columns=["g", "v", "k", "w"]).sort_values(["g", "v", "k"])
        ref["rank"] = ref.groupby("g").cumcount() + 1
        ref["cum"] = ref.groupby("g")["w"].cumsum()
        ref["n"] = ref.groupby("g")["k"].transform("count")
        ref["tot"] = ref.groupby("g")["w"].transform("sum")
        merged = out.merge(ref, on="k", suffixes=("", "_ref"))
        assert len(merged) == 600
        for c in ("rank", "cum", "n", "tot"):
            assert (merged[c] == merged[f"{c}_ref"]).all(), (ranges, c)


def test_default_settings_use_no_single_partition(spark):
    rows = [(0 if i % 3 else 1, i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v bigint, k bigint")
    out = ranked(df, ["v", "k"], group_by=["g"], rank_col="rank")
    got = sorted((r["g"], r["rank"]) for r in out.collect())
    assert got == sorted([(0, i) for i in range(1, 2001)] + [(1, i) for i in range(1, 1001)])
    assert "SinglePartition" not in out._jdf.queryExecution().executedPlan().toString()


def test_two_thousand_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    out = ranked(df, ["v"], rank_col="rank", running={"sum": "v"}, ranges=2000).toPandas()
    assert (out["rank"] == out["v"] + 1).all()
    assert (out["sum"] == out["v"] * (out["v"] + 1) // 2).all()


def test_null_groups_are_kept(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, 5)], "g int, k int")
    got = ranked(df, ["k"], group_by=["g"], count_col="n").collect()
    assert {(r["g"], r["k"], r["rank"], r["n"]) for r in got} == {(None, 1, 1, 2), (None, 2, 2, 2), (1, 5, 1, 1)}


def test_hot_date_spreads_over_partitions_whatever_the_clock(spark):
    """Dates without a zone are cut by value, so a local clock other than UTC changes nothing."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = F.lit("2024-12-31").cast("timestamp_ntz").alias("as_of")
        out = ranked(spark.range(4000).select(day, "id"), ["id"], group_by=["as_of"], ranges=8)
        parts = out.groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) > 4
        assert out.filter(F.col("rank") != F.col("id") + 1).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_empty_input(spark):
    assert ranked(spark.createDataFrame([], "k int"), ["k"], count_col="n").collect() == []


@pytest.mark.parametrize("rows", [1, 2, 4, 7, 30_000])
def test_bucket_starts_agree_with_ranks(spark, rows):
    """Made-up values with many ties, in a group of ``rows`` rows beside a group of three."""
    made = spark.range(rows).select(F.lit("a").alias("g"), (F.col("id") * 7919 % 30011).alias("k"), (F.col("id") * 31 % 13).alias("v"))
    made = made.union(spark.createDataFrame([("b", 5, 1), ("b", 4, 1), ("b", 9, 0)], made.schema))
    made = made.withColumn("w", (F.col("k") * 37 % 5003 / 100 - 20).cast("decimal(18,2)")).checkpoint()
    starts = bucket_starts(made, ["v", "w"], "k", 5, group_by=["g"])
    got = made.join(starts, "g").select("g", "k", *[bucket_from(F.col(f"starts_{c}"), c, "k", 5).alias(c) for c in "vw"])
    for c in "vw":
        place = Window.partitionBy("g").orderBy(c, "k")
        wanted = made.select("g", "k", rank_bucket(F.row_number().over(place), F.count("k").over(Window.partitionBy("g")), 5))
        assert got.select("g", "k", c).exceptAll(wanted).isEmpty() and got.count() == rows + 3
