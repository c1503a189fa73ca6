"""Numeric helpers: rank buckets and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_bucket(rank: Column | str, n: Column | str, q: int) -> Column:
    """Bucket 1..q of an ordinal rank ``r`` among ``n`` rows.

    ``max(1, ceil((r - 1) * q / (n - 1)))``, and 1 when ``n = 1``; evaluated
    in exact integer arithmetic.  Unlike ``ntile`` the first and last ranks
    always land in buckets 1 and q.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    m = F.col(n) if isinstance(n, str) else n
    r, m = r.cast("bigint"), m.cast("bigint")
    ceil_div = ((r - 1) * F.lit(q) + m - 2).cast("bigint")
    bucket = F.greatest(F.lit(1).cast("bigint"), F.floor(ceil_div / (m - 1)).cast("bigint"))
    return F.when(m <= 1, F.lit(1)).otherwise(bucket).cast("int")


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round by scaling then rounding half to even on the scaled double.

    1.015 gives 1.01 and 2.675 gives 2.68, as the scaled binary values fall
    below and above the half.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
