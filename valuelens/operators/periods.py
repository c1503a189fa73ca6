"""A customer's segment over time, kept as periods of validity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.sources.monthly import DatedTable

PERIOD_COLUMNS = ["customer_id", "segment", "valid_from", "valid_to"]
# Dates whose marks share one number.
_WORD_BITS = 62


def segment_periods(segments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Unbroken runs of the same segment over successive ``dates``.

    ``segments`` has a row ``customer_id, as_of, segment`` for each date at
    which a customer is scored.  ``valid_to`` is the first date after the run,
    null if the run includes the last date.  A customer's dates with the same
    segment are gathered as bits before they are shuffled, and runs are read
    off the bits, so nothing is sorted.
    """
    last = len(dates) - 1
    place = F.array_position(F.array(*[F.lit(d) for d in dates]), F.col("as_of")) - 1
    words = range(last // _WORD_BITS + 1)
    bits = [F.when(F.floor(place / _WORD_BITS) == w, F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % _WORD_BITS).cast("int"))) for w in words]
    held = segments.groupBy("customer_id", "segment").agg(*[F.coalesce(F.bit_or(b), F.lit(0)).alias(f"_bits_{w}") for w, b in zip(words, bits)])

    def holds(i: int) -> Column:
        if not 0 <= i <= last:
            return F.lit(False)
        return F.col(f"_bits_{i // _WORD_BITS}").bitwiseAND(F.lit(1 << i % _WORD_BITS)) != 0

    after = [*dates[1:], None]
    starts = [F.when(holds(i) & ~holds(i - 1), F.lit(d)) for i, d in enumerate(dates)]
    ends = [F.when(holds(i) & ~holds(i + 1), F.struct(F.lit(d).cast("date").alias("to"))) for i, d in enumerate(after)]
    runs = F.arrays_zip(F.array_compact(F.array(*starts)).alias("valid_from"), F.array_compact(F.array(*ends)).alias("end"))
    listed = held.select("customer_id", "segment", F.explode(runs).alias("run"))
    return listed.select("customer_id", "segment", F.col("run.valid_from").alias("valid_from"), F.col("run.end.to").alias("valid_to"))


class SegmentHistory:
    """The periods of all customers, extended month by month.

    Each date's write holds the periods that ended then and those still open;
    ended ones are never written again.
    """

    def __init__(self, table: DatedTable):
        self.table = table

    def start(self, segments: DataFrame, dates: Sequence[dt.date]) -> None:
        """Fill an empty history with the segments of all ``dates``."""
        periods = segment_periods(segments, dates)
        self.table.add(periods.withColumn("as_of", F.lit(dates[-1])), [dates[-1]])

    def add_date(self, segments: DataFrame, as_of: dt.date) -> None:
        """Close and open periods for the segments (``customer_id, segment``) of a date after all others."""
        newest = self.table.dates()[-1]
        if as_of <= newest:
            raise ValueError(f"{as_of} is not after {newest}")
        held = self.read().filter("valid_to IS NULL").select("customer_id", F.col("segment").alias("_held"), "valid_from")
        both = held.join(segments.select("customer_id", "segment"), "customer_id", "full")
        stays = F.col("_held").eqNullSafe(F.col("segment"))
        ended = both.filter(F.col("_held").isNotNull() & ~stays).select(
            "customer_id", F.col("_held").alias("segment"), "valid_from", F.lit(as_of).alias("valid_to")
        )
        current = both.filter(F.col("segment").isNotNull()).select(
            "customer_id", "segment", F.when(stays, F.col("valid_from")).otherwise(F.lit(as_of)).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
        )
        self.table.add(ended.unionByName(current).withColumn("as_of", F.lit(as_of)), [as_of])

    def read(self) -> DataFrame:
        """All ended periods, and those open at the newest date."""
        newest = self.table.dates()[-1]
        return self.table.read().filter(F.col("valid_to").isNotNull() | (F.col("as_of") == F.lit(newest))).select(*PERIOD_COLUMNS)
