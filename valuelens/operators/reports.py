"""Portfolio reports over valued customers: risk, deciles, concentration, breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.labels import CHANNELS, REGIONS, canonical_label
from valuelens.functions.numeric import round_half_even
from valuelens.operators.value import TOP_DECILE

UNKNOWN = "Unknown"


def _flagged_value() -> Column:
    return F.coalesce(F.sum(F.when(F.col("churn_predicted") == 1, F.col("clv_usd"))), F.lit(0.0))


def value_at_risk(valued: DataFrame) -> DataFrame:
    """Total CLV of predicted churners (0 when nobody is flagged) and the flagged share."""
    return valued.agg(
        _flagged_value().alias("value_at_risk"),
        F.try_divide(F.sum("churn_predicted").cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "predicted_churn_rate"
        ),
        F.coalesce(F.sum("churn_predicted"), F.lit(0)).cast("bigint").alias("n_flagged"),
        F.count(F.lit(1)).alias("n_valued"),
    )


def decile_summary(valued: DataFrame, places: int = 2) -> DataFrame:
    """Per CLV decile: customers, mean CLV, mean churn probability and total CLV, rounded."""
    return (
        valued.groupBy("clv_decile")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.avg("clv_usd").alias("avg_clv"),
            F.avg("churn_probability").alias("avg_churn_prob"),
            F.sum("clv_usd").alias("total_clv"),
        )
        .select(
            "clv_decile",
            "n_customers",
            round_half_even("avg_clv", places).alias("avg_clv"),
            round_half_even("avg_churn_prob", places).alias("avg_churn_prob"),
            round_half_even("total_clv", places).alias("total_clv"),
        )
        .orderBy("clv_decile")
    )


def equity_concentration(valued: DataFrame, top_decile: int = TOP_DECILE) -> DataFrame:
    """CLV of the top deciles, total CLV and the top share (null when the total is 0)."""
    top = F.coalesce(F.sum(F.when(F.col("clv_decile") >= top_decile, F.col("clv_usd"))), F.lit(0.0))
    total = F.coalesce(F.sum("clv_usd"), F.lit(0.0))
    return valued.agg(top.alias("top_clv"), total.alias("total_clv")).withColumn(
        "top_share",
        F.when(F.col("total_clv") == 0, F.lit(None).cast("double")).otherwise(
            F.col("top_clv") / F.col("total_clv")
        ),
    )


def at_risk_customers(valued: DataFrame) -> DataFrame:
    """Customers predicted to churn."""
    return valued.filter(F.col("churn_predicted") == 1)


def top_value_customers(valued: DataFrame, top_decile: int = TOP_DECILE) -> DataFrame:
    """Customers in the top CLV deciles (deciles assigned before this filter)."""
    return valued.filter(F.col("clv_decile") >= top_decile)


def top_customers_by_value(valued: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest CLVs, ties by ascending key, numbered 1..k.

    ``orderBy`` + ``limit`` plans as a distributed top-k (each task keeps its
    own best k), so no task sorts the whole table.
    """
    top = valued.orderBy(F.col("clv_usd").desc(), F.col("customer_id").asc()).limit(k)
    from pyspark.sql import Window

    numbered = top.withColumn(
        "value_rank", F.row_number().over(Window.orderBy(F.col("clv_usd").desc(), F.col("customer_id").asc()))
    )
    return numbered.select(
        F.col("value_rank").cast("int"), "customer_id", "clv_usd", "churn_probability", "clv_decile"
    )


def value_by_segment(valued_with_segment: DataFrame) -> DataFrame:
    """Per RFM segment: customers, flagged customers, total CLV and value at risk."""
    return valued_with_segment.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum("churn_predicted"), F.lit(0)).cast("bigint").alias("n_flagged"),
        F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
        _flagged_value().alias("value_at_risk"),
    )


def value_by_cohort(valued_with_cohort: DataFrame) -> DataFrame:
    """Per first-purchase cohort month: customers, flagged share, total and mean CLV, value at risk."""
    return (
        valued_with_cohort.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.coalesce(F.sum("churn_predicted"), F.lit(0)).cast("bigint").alias("n_flagged"),
            F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
            F.avg("clv_usd").alias("avg_clv"),
            _flagged_value().alias("value_at_risk"),
            (F.sum("churn_predicted") / F.count(F.lit(1))).cast("double").alias("predicted_churn_rate"),
        )
        .orderBy("cohort_month")
    )


def cleaned_groups(df: DataFrame) -> DataFrame:
    """Region and channel cleaned to canonical names, ``Unknown`` when null or unmatched."""
    return df.withColumns(
        {
            "region": canonical_label("region", REGIONS, UNKNOWN),
            "channel": canonical_label("channel", CHANNELS, UNKNOWN),
        }
    )


def value_by_region_channel(valued_with_customer: DataFrame) -> DataFrame:
    """Per cleaned region and channel: customers, total CLV, value at risk, flagged share."""
    return (
        cleaned_groups(valued_with_customer)
        .groupBy("region", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
            _flagged_value().alias("value_at_risk"),
            (F.sum("churn_predicted") / F.count(F.lit(1))).cast("double").alias("predicted_churn_rate"),
        )
    )


def value_with_subtotals(valued: DataFrame, by: Sequence[str] = ("region", "channel", "segment")) -> DataFrame:
    """Customers, CLV, value at risk and flagged share for every combination of the ``by`` columns and every subtotal.

    A column that a subtotal runs over reads ``All``.  All groupings are added
    up in one pass, each combined map-side.
    """
    totals = valued.cube(*by).agg(
        *[F.grouping(c).alias(f"_all_{c}") for c in by],
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
        _flagged_value().alias("value_at_risk"),
        (F.sum("churn_predicted") / F.count(F.lit(1))).cast("double").alias("predicted_churn_rate"),
    )
    shown = [F.when(F.col(f"_all_{c}") == 1, F.lit("All")).otherwise(F.col(c)).alias(c) for c in by]
    return totals.filter("n_customers > 0").select(*shown, "n_customers", "total_clv", "value_at_risk", "predicted_churn_rate")


def value_migration(moves: DataFrame, valued: DataFrame) -> DataFrame:
    """Customers, valued customers, CLV and value at risk per move between segments."""
    joined = moves.join(valued.select("customer_id", "clv_usd", "churn_predicted"), "customer_id", "left")
    return joined.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("clv_usd").alias("n_valued"),
        F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
        _flagged_value().alias("value_at_risk"),
    )


def sensitivity_summary(swept: DataFrame, top_decile: int = TOP_DECILE) -> DataFrame:
    """Per (discount, margin): total CLV, value at risk and top-decile share."""
    out = swept.groupBy("discount", "margin").agg(
        F.coalesce(F.sum("clv_usd"), F.lit(0.0)).alias("total_clv"),
        _flagged_value().alias("value_at_risk"),
        F.coalesce(F.sum(F.when(F.col("clv_decile") >= top_decile, F.col("clv_usd"))), F.lit(0.0)).alias("_top"),
    )
    return out.withColumn(
        "top_share",
        F.when(F.col("total_clv") == 0, F.lit(None).cast("double")).otherwise(F.col("_top") / F.col("total_clv")),
    ).drop("_top")


def segment_distribution(segments: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Customers per segment (largest first), optionally per group."""
    return (
        segments.groupBy(*group_by, "segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy(*group_by, F.col("n_customers").desc(), "segment")
    )


def segments_by_region(segments_with_customer: DataFrame) -> DataFrame:
    """Segment counts and spend per cleaned region and sign-up channel."""
    return (
        cleaned_groups(segments_with_customer)
        .groupBy("region", "channel", "segment")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("monetary").alias("total_monetary"))
    )


def churn_rate_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Observed churn rate per group: all rows, labelled rows, mean label."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("churned").alias("n_labelled"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )
