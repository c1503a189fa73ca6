"""A key lookup join that survives a hot key on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HEAVY_KEYS = 1000


def heavy_keys(left: DataFrame, key: str, max_heavy_keys: int = MAX_HEAVY_KEYS) -> list:
    """The ``max_heavy_keys`` non-null keys holding the most rows of ``left``.

    One job: per-key counts (combined map-side) and a distributed top-k, so
    only ``max_heavy_keys`` keys reach the driver.
    """
    counts = left.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(key)).limit(max_heavy_keys)
    return [r[0] for r in top.select(key).collect()]


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    max_heavy_keys: int = MAX_HEAVY_KEYS,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` (at most one row per key) without a hot task.

    The ``max_heavy_keys`` keys with the most left rows are heavy: their left
    rows are spread over as many parts as a shuffle has partitions, and their
    right rows are repeated for each part.  Every other key holds no more rows
    than any heavy key, hence at most ``1 / max_heavy_keys`` of the table, so a
    key holding a third of the table never lands in one task.  Rows with a null
    key match nothing and are spread too.  ``heavy`` gives the keys where they
    are known, or found more cheaply than from ``left``.
    """
    heavy = heavy_keys(left, key, max_heavy_keys) if heavy is None else heavy
    if not heavy:
        return left.join(right, key, how)
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_heavy = F.col(key).isin(list(heavy))
    part = F.when(F.col(key).isNull() | is_heavy, F.pmod(F.xxhash64(*left.columns), F.lit(parts)).cast("int")).otherwise(0)
    every_part = F.explode(F.when(is_heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    return left.withColumn("_part", part).join(right.withColumn("_part", every_part), [key, "_part"], how).drop("_part")
