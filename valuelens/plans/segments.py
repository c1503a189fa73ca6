"""RFM feature, score and segment jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.dates import add_months, ntz_literal, to_datetime, window_start
from valuelens.functions.numeric import rank_bucket
from valuelens.operators import gaps, reports
from valuelens.operators.ordering import ordinal_rank as rank_rows
from valuelens.operators.rfm import (
    FEATURE_COLUMNS,
    QUANTILES,
    SCORE_BUCKETS,
    ScoringScheme,
    compare_schemes,
    purchase_summary,
    recency_score as recency_score_expr,
    rfm_segments_multi,
)
from valuelens.operators.incremental import apply_daily_batches
from valuelens.plans import common
from valuelens.session import fresh_dir
from valuelens.sources.purchases import observation_window
from valuelens.sources.warehouse import KeyedTable


def _scored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = purchase_summary(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)
    return summary.filter(F.col("frequency") >= 1)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last purchase, count, spend and recency per customer with an in-scope purchase."""
    summary = purchase_summary(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)
    return summary.select(*FEATURE_COLUMNS)


def recency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact inner quintile edges of recency, flagged when an edge repeats another edge or an extreme."""
    scored = _scored_summary(spark, data_dir)
    quantiles = [0.0, *QUANTILES, 1.0]
    row = scored.agg(F.percentile(F.col("recency_days"), quantiles).alias("q")).first()
    values = list(row["q"]) if row and row["q"] is not None else []
    out = []
    for k in range(1, len(quantiles) - 1):
        if not values:
            break
        e = float(values[k])
        others = [float(v) for j, v in enumerate(values) if j != k]
        out.append((k, e, e in others))
    return spark.createDataFrame(out, "k int, edge_days double, repeated boolean")


def approx_recency_edges(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate inner quintile edges from a mergeable quantile sketch (rank error about 1 / accuracy)."""
    scored = _scored_summary(spark, data_dir)
    edges = scored.agg(F.percentile_approx("recency_days", list(QUANTILES), accuracy).alias("e"))
    return edges.select(F.posexplode("e").alias("pos", "edge_days")).select(
        (F.col("pos") + 1).cast("int").alias("k"), F.col("edge_days").cast("bigint")
    )


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency score 1-5 per scored customer (5 most recent)."""
    scored = _scored_summary(spark, data_dir).persist()
    row = scored.agg(F.percentile(F.col("recency_days"), list(QUANTILES)).alias("e")).first()
    edges = row["e"] if row and row["e"] is not None else [0.0] * len(QUANTILES)
    return scored.select("customer_id", "recency_days", recency_score_expr(edges, F.col("recency_days")).alias("R_score"))


def _rank_score(spark: SparkSession, data_dir: str, value: str, order: str, out_col: str) -> DataFrame:
    scored = _scored_summary(spark, data_dir).persist()
    ranked_rows = rank_rows(scored, order, "customer_id", rank_col="_r", count_col="_n")
    return ranked_rows.select("customer_id", value, rank_bucket("_r", "_n", SCORE_BUCKETS).alias(out_col))


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency score 1-5 from the ordinal rank of purchase counts (ties by customer key)."""
    return _rank_score(spark, data_dir, "frequency", "frequency", "F_score")


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary score 1-5 from the ordinal rank of the exact decimal spend (ties by customer key)."""
    return _rank_score(spark, data_dir, "monetary", "monetary_exact", "M_score")


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global rank of scored customers by exact spend, ties by key, with the population size."""
    scored = _scored_summary(spark, data_dir).persist()
    ranked_rows = rank_rows(scored, "monetary_exact", "customer_id", rank_col="rank", count_col="n_scored")
    return ranked_rows.select("customer_id", "monetary", "rank", "n_scored")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features, scores, total and segment per scored customer."""
    return common.segments(spark, data_dir).drop("monetary_exact")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers per segment."""
    return reports.segment_distribution(common.segments(spark, data_dir))


def _segments_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = common.customers(spark, data_dir).select("customer_id", "region", "channel", "churned")
    return common.segments(spark, data_dir).join(cust, "customer_id", "inner")


def segments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment counts and spend per cleaned region and channel (orphan keys drop out)."""
    return reports.segments_by_region(_segments_with_customers(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per RFM segment over labelled customers."""
    joined = _segments_with_customers(spark, data_dir).filter(F.col("churned").isNotNull())
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("churned").cast("bigint").alias("n_churned"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )


def churn_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate per cleaned region and sign-up channel over the whole register."""
    cleaned = reports.cleaned_groups(common.customers(spark, data_dir))
    return reports.churn_rate_by(cleaned, ["region", "channel"])


def _windows(as_ofs: list[dt.datetime], months: int = common.WINDOW_MONTHS) -> list[tuple[dt.datetime, dt.datetime]]:
    return [(a, window_start(a, months)) for a in as_ofs]


SCHEMES = (
    ScoringScheme(4, ((11, "Champions"), (9, "Loyal"), (6, "At-Risk"))),
    ScoringScheme(),
    ScoringScheme(10, ((26, "Champions"), (19, "Loyal"), (12, "At-Risk"))),
)


def segment_scheme_comparison(
    spark: SparkSession, data_dir: str, schemes: Sequence[ScoringScheme] = SCHEMES, distinct_edges: bool = False
) -> DataFrame:
    """How well the segments of several scoring schemes separate churners.

    ``distinct_edges`` fails where recency has too few distinct values for a
    scheme's buckets.
    """
    summary = purchase_summary(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)
    labels = common.customers(spark, data_dir).filter(F.col("churned").isNotNull()).select("customer_id", "churned")
    segments = compare_schemes(summary, schemes, distinct_edges).join(labels, "customer_id")
    return segments.groupBy("score_buckets", "segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("churned").cast("bigint").alias("n_churned"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    ).orderBy("score_buckets", "segment")


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's usual and longest time between purchase days, and whether they are silent for longer now."""
    window = observation_window(common.transactions(spark, data_dir), common.AS_OF, common.WINDOW_MONTHS)
    return gaps.purchase_gaps(window, common.AS_OF)


def segment_moves(spark: SparkSession, data_dir: str, before: str = "2024-06-30", after: str = common.AS_OF) -> DataFrame:
    """Each customer's segment at two as-of dates ('None' when unscored)."""
    b, a = to_datetime(before), to_datetime(after)
    both = rfm_segments_multi(common.transactions(spark, data_dir), _windows([b, a]))
    at = {name: F.max(F.when(F.col("as_of") == ntz_literal(d), F.col("segment"))) for name, d in (("before", b), ("after", a))}
    return both.groupBy("customer_id").agg(
        *[F.coalesce(segment, F.lit("None")).alias(f"segment_{name}") for name, segment in at.items()]
    )


def segment_migration(
    spark: SparkSession, data_dir: str, before: str = "2024-06-30", after: str = common.AS_OF
) -> DataFrame:
    """How customers move between segments from one as-of date to another ('None' when unscored)."""
    moves = segment_moves(spark, data_dir, before, after)
    return moves.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("n_customers"))


def month_starts(first: str, last: str) -> list[dt.datetime]:
    start, end = to_datetime(first), to_datetime(last)
    out, cur = [], start
    while cur <= end:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


def rfm_snapshots_monthly(
    spark: SparkSession, data_dir: str, first: str = "2024-01-01", last: str = "2025-06-01"
) -> DataFrame:
    """Segment sizes at each month start, each date scored over its own customers, in one pass."""
    as_ofs = month_starts(first, last)
    seg = rfm_segments_multi(common.transactions(spark, data_dir), _windows(as_ofs))
    return (
        seg.groupBy(F.to_date("as_of").alias("as_of"), "segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("as_of", "segment")
    )


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, table_root: str | None = None, days_per_commit: int | None = None
) -> DataFrame:
    """Maintain the RFM feature table by merging each logged day's purchases; returns the table.

    A fresh table is used unless ``table_root`` names an existing one, in
    which case only days not yet applied are merged.
    """
    table = KeyedTable(spark, table_root or fresh_dir(spark, "tables", "rfm_features_incremental"))
    apply_daily_batches(common.purchases(spark, data_dir), table, common.AS_OF, common.WINDOW_MONTHS,
                        days_per_commit=days_per_commit)
    return table.read().select(*FEATURE_COLUMNS)
