"""Recency / frequency / monetary features, 1-5 scores and segments.

``purchase_summary`` aggregates the purchase log per customer for one as-of
date (or for several in a single pass); ``score_rfm`` adds the three quintile
scores, their total and the segment.  Recency is scored on interpolated
quintile edges of its value (ties share a score); frequency and spend are
scored on their ordinal rank, ties broken by customer key, so equal values
can fall in different buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import ntz_literal, to_datetime, whole_days_between, window_start
from valuelens.functions.numeric import rank_bucket
from valuelens.operators.ordering import bucket_from, bucket_starts, ranked
from valuelens.session import fresh_dir

# Lower bounds of RFM_total for each segment, best first; anything lower is "Lost".
SEGMENT_BOUNDS = ((13, "Champions"), (10, "Loyal"), (7, "At-Risk"))
LOWEST_SEGMENT = "Lost"
SEGMENTS = tuple(name for _, name in SEGMENT_BOUNDS) + (LOWEST_SEGMENT,)
SCORE_BUCKETS = 5


def inner_quantiles(buckets: int) -> tuple[float, ...]:
    return tuple(j / buckets for j in range(1, buckets))


QUANTILES = inner_quantiles(SCORE_BUCKETS)


@dataclass(frozen=True)
class ScoringScheme:
    """How many buckets each score has, and the lowest total of each segment, best first."""

    buckets: int = SCORE_BUCKETS
    bounds: tuple[tuple[int, str], ...] = SEGMENT_BOUNDS

    def scores(self, edges: Column | Sequence[float]) -> dict[str, Column]:
        """The three scores, their total and the segment of rows from :func:`rank_customers`."""
        r = recency_score(edges, F.col("recency_days"), self.buckets)
        f, m = (rank_bucket(rank, "_n", self.buckets) for rank in ("_f_rank", "_m_rank"))
        total = (r + f + m).cast("int")
        return {"R_score": r, "F_score": f, "M_score": m, "RFM_total": total, "segment": segment_of(total, self.bounds)}


DEFAULT_SCHEME = ScoringScheme()

FEATURE_COLUMNS = ["customer_id", "last_purchase", "frequency", "monetary", "recency_days"]
SEGMENT_COLUMNS = FEATURE_COLUMNS + ["R_score", "F_score", "M_score", "RFM_total", "segment"]


def _aggregates() -> list[Column]:
    return [
        F.max("txn_date").alias("last_purchase"),
        F.count("txn_date").alias("frequency"),
        F.coalesce(F.sum("amount_usd"), F.lit(0).cast("decimal(28,2)")).alias("monetary_exact"),
    ]


def _finish(agg: DataFrame, as_of_col: Column) -> DataFrame:
    return agg.withColumns(
        {
            "monetary": F.col("monetary_exact").cast("double"),
            "recency_days": whole_days_between(F.col("last_purchase"), as_of_col),
        }
    )


def purchase_summary(
    transactions: DataFrame, as_of: str | dt.datetime = "2024-12-31", window_months: int = 18
) -> DataFrame:
    """Per customer with an in-scope purchase: last purchase, count, total spend, recency.

    In scope: a non-null key and a date in ``[as_of - window_months, as_of)``
    or no date at all.  Undated rows add to spend but not to the count.
    ``monetary_exact`` keeps the exact decimal total for ranking.  The
    aggregation is combined map-side, so a hot key costs one row per task
    before the shuffle.
    """
    as_of_ts = to_datetime(as_of)
    start = window_start(as_of_ts, window_months)
    scoped = transactions.filter(
        F.col("customer_id").isNotNull()
        & (
            F.col("txn_date").isNull()
            | ((F.col("txn_date") >= ntz_literal(start)) & (F.col("txn_date") < ntz_literal(as_of_ts)))
        )
    )
    agg = scoped.groupBy("customer_id").agg(*_aggregates())
    return _finish(agg, ntz_literal(as_of_ts)).select(*FEATURE_COLUMNS, "monetary_exact")


def purchase_summary_multi(
    transactions: DataFrame, windows: Sequence[tuple[dt.datetime, dt.datetime]], recorded: str | None = None
) -> DataFrame:
    """:func:`purchase_summary` for several ``(as_of, window_start)`` pairs in one pass.

    Each purchase is marked with the as-of dates whose window holds it
    (undated rows with all of them).  A customer's purchases with equal marks
    are summed, and these few sums are gathered per customer and added up for
    each date.  So what is shuffled does not grow with the number of dates, and
    a task holds one customer's dates at a time.  With ``recorded``, the column
    that says when a row reached the log, each date sees only the rows recorded
    before it.  The ``as_of`` column is a TIMESTAMP_NTZ.
    """
    d = F.col("txn_date")
    # One CASE per as-of date (plain expressions keep the projection in generated code).
    known = [F.lit(True) if recorded is None else F.col(recorded) < ntz_literal(a) for a, _ in windows]
    marks = F.concat(
        *[
            F.when(k & (d.isNull() | ((d >= ntz_literal(s)) & (d < ntz_literal(a)))), "1").otherwise("0")
            for (a, s), k in zip(windows, known)
        ]
    )
    no_spend = F.lit(0).cast("decimal(38,2)")
    spend = F.coalesce(F.sum("amount_usd").cast("decimal(38,2)"), no_spend)
    summed = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", marks.alias("_marks"))
        .agg(F.max("txn_date").alias("last"), F.count("txn_date").alias("dated"), spend.alias("spend"))
        .filter(F.col("_marks").contains("1"))
        .repartition("customer_id")
    )
    gathered = summed.groupBy("customer_id").agg(F.collect_list(F.struct("_marks", "last", "dated", "spend")).alias("_sums"))

    def marked(place: int) -> Column:
        return F.filter("_sums", lambda part: F.substring(part["_marks"], place, 1) == "1")

    def features(date: Column) -> Column:
        return F.struct(
            date["as_of"].alias("as_of"),
            F.array_max(date["sums"]["last"]).alias("last_purchase"),
            F.aggregate(date["sums"]["dated"], F.lit(0).cast("bigint"), lambda total, more: total + more).alias("frequency"),
            F.aggregate(date["sums"]["spend"], no_spend, lambda total, more: total + more).cast("decimal(28,2)").alias("monetary_exact"),
        )

    dates = F.array(*[F.struct(ntz_literal(a).alias("as_of"), marked(i).alias("sums")) for i, (a, _) in enumerate(windows, 1)])
    bought = F.filter(dates, lambda date: F.size(date["sums"]) > 0)
    agg = gathered.select("customer_id", F.inline(F.transform(bought, features)))
    return _finish(agg, F.col("as_of")).select("as_of", *FEATURE_COLUMNS, "monetary_exact")


def segment_of(total: Column, bounds: Sequence[tuple[int, str]] = SEGMENT_BOUNDS) -> Column:
    expr = None
    for bound, name in bounds:
        cond = total >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_SEGMENT))


class RepeatedEdges(ValueError):
    """Recency has too few distinct values for as many buckets."""


def recency_edges(
    scored: DataFrame, group_by: Sequence[str] = (), buckets: int = SCORE_BUCKETS, distinct: bool = False
) -> DataFrame:
    """Inner quantile edges of ``recency_days`` (exact, linearly interpolated) per group.

    Spark's exact ``percentile`` keeps one counter per distinct value and
    combines partially before the shuffle; recency in days has few values.
    With ``distinct`` this fails if an edge repeats another one, the minimum
    or the maximum, which would leave a score unused.
    """
    quantiles = [0.0, *inner_quantiles(buckets), 1.0]
    found = scored.groupBy(*group_by).agg(F.percentile(F.col("recency_days"), quantiles).alias("_all"))
    if distinct and not found.filter(F.size(F.array_distinct("_all")) < len(quantiles)).isEmpty():
        raise RepeatedEdges(f"the edges of {buckets} recency buckets are not all distinct")
    return found.select(*group_by, F.slice("_all", 2, buckets - 1).alias("edges"))


def recency_score(edges: Column | Sequence[float], recency: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """``buckets`` minus the number of inner edges strictly below recency."""
    score = F.lit(buckets)
    for i in range(buckets - 1):
        edge = edges[i] if isinstance(edges, Column) else F.lit(float(edges[i]))
        score = score - F.when(edge < recency, 1).otherwise(0)
    return score.cast("int")


def rank_customers(summary: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Customers with a dated purchase, ranked by frequency and by spend; every scheme scores these ranks. Eager."""
    dated = summary.filter(F.col("frequency") >= 1)
    scored = ranked(dated, ["frequency", "customer_id"], group_by=group_by, rank_col="_f_rank", count_col="_n")
    return ranked(scored, ["monetary_exact", "customer_id"], group_by=group_by, rank_col="_m_rank")


def score_rfm(
    summary: DataFrame,
    group_by: Sequence[str] = (),
    scheme: ScoringScheme = DEFAULT_SCHEME,
    distinct_edges: bool = False,
    stored: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Scores, total and segment for customers with at least one dated purchase.

    With ``group_by`` (for example an as-of column) edges, ranks and buckets
    are computed within each group.  ``distinct_edges`` fails on repeated
    recency edges instead of leaving scores unused.  Eager: stores the
    customers once below the shared folder, unless ``summary`` is ``stored``
    already, and finds where each score begins.  ``keep`` names other columns
    to carry along.
    """
    group_by = list(group_by)
    out = summary.filter(F.col("frequency") >= 1).select(*group_by, *FEATURE_COLUMNS, "monetary_exact", *keep)
    if not stored:
        path = fresh_dir(summary.sparkSession, "scored")
        out.write.parquet(path)
        out = summary.sparkSession.read.parquet(path)
    edges = recency_edges(out, group_by, scheme.buckets, distinct_edges)
    starts = bucket_starts(out, ["frequency", "monetary_exact"], "customer_id", scheme.buckets, group_by=group_by)
    bounds = edges.join(starts, group_by) if group_by else edges.crossJoin(starts)
    bounds = bounds.checkpoint()
    out = out.join(F.broadcast(bounds), group_by) if group_by else out.crossJoin(F.broadcast(bounds))
    f, m = (bucket_from(F.col(f"starts_{v}"), v, "customer_id", scheme.buckets) for v in ("frequency", "monetary_exact"))
    r = recency_score(F.col("edges"), F.col("recency_days"), scheme.buckets)
    # Step by step, so that each score is worked out once per row and not again for every bound of the total.
    out = out.withColumns({"R_score": r, "F_score": f, "M_score": m})
    out = out.withColumn("RFM_total", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int"))
    return out.withColumn("segment", segment_of(F.col("RFM_total"), scheme.bounds)).select(*group_by, *SEGMENT_COLUMNS, "monetary_exact", *keep)


def compare_schemes(summary: DataFrame, schemes: Sequence[ScoringScheme], distinct_edges: bool = False) -> DataFrame:
    """The segment of every customer under each scheme, as ``customer_id``, ``score_buckets``, ``segment``.

    Customers are ranked once for all schemes.
    """
    rows = rank_customers(summary)
    segments = []
    for scheme in schemes:
        row = recency_edges(rows, (), scheme.buckets, distinct_edges).first()
        scores = scheme.scores((row and row["edges"]) or [0.0] * (scheme.buckets - 1))
        segments.append(F.struct(F.lit(scheme.buckets).alias("score_buckets"), scores["segment"].alias("segment")))
    return rows.select("customer_id", F.inline(F.array(*segments)))


def rfm_segments(
    transactions: DataFrame,
    as_of: str | dt.datetime = "2024-12-31",
    window_months: int = 18,
    scheme: ScoringScheme = DEFAULT_SCHEME,
    distinct_edges: bool = False,
) -> DataFrame:
    """Features, scores, total and segment per scored customer at one as-of date."""
    summary = purchase_summary(transactions, as_of, window_months)
    return score_rfm(summary, scheme=scheme, distinct_edges=distinct_edges)


def rfm_segments_multi(
    transactions: DataFrame,
    windows: Sequence[tuple[dt.datetime, dt.datetime]],
) -> DataFrame:
    """:func:`rfm_segments` at several as-of dates, each date scored over its own customers."""
    summary = purchase_summary_multi(transactions, windows)
    return score_rfm(summary, group_by=["as_of"])
