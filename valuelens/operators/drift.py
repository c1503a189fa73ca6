"""How far the distribution of features has moved between two populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.operators.ordering import ranked


def feature_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature both means and the largest distance between the two cumulative distributions.

    Rows are counted per feature and distinct value before anything is sorted;
    running counts along the values then give both cumulative shares at every
    value (the Kolmogorov-Smirnov distance, ties included).  A mean or the
    distance is null where a population it needs has no rows.  One row per
    feature, always.
    """
    spark = baseline.sparkSession
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    both = baseline.select(F.lit(1).alias("_b"), F.lit(0).alias("_c"), values).unionByName(
        current.select(F.lit(0).alias("_b"), F.lit(1).alias("_c"), values)
    )
    counts = both.groupBy("feature", "x").agg(F.sum("_b").alias("_b"), F.sum("_c").alias("_c"))
    along = ranked(
        counts, ["x"], group_by=["feature"], rank_col=None,
        running={"_b_le": "_b", "_c_le": "_c"}, totals={"_b_all": "_b", "_c_all": "_c"},
    )
    share = {side: F.try_divide(F.col(f"_{side}_le").cast("double"), F.col(f"_{side}_all").cast("double")) for side in "bc"}

    def mean(side: str):
        return F.try_divide(F.sum(F.col("x") * F.col(f"_{side}")), F.sum(f"_{side}").cast("double"))

    found = along.groupBy("feature").agg(
        mean("b").alias("baseline_mean"), mean("c").alias("current_mean"), F.max(F.abs(share["b"] - share["c"])).alias("drift")
    )
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(found, "feature", "left")
