"""Global ranks and running totals without funnelling rows into one task.

A window with an ``orderBy`` and no ``partitionBy`` sends every row to a
single task.  Here Spark range-partitions and sorts the rows by the full key
instead, so a hot group spreads over many tasks.  The sorted rows are written
once to the shared checkpoint folder together with their partition and
position.  One small row per group and partition then says how many rows, and
what sums, come before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.session import checkpoint_root

_PLACE, _PART = "_place", "_part"
# monotonically_increasing_id holds the partition above this many bits of row position.
_POSITION_BITS = 33
# Rows near a bucket's first rank that are put in order to find it: this share of a group to each side, tried in turn.
_MARGINS = (0.001, 0.03, 1.0)
_SMALL_GROUP = 10_000


def ranked(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    group_by: Sequence[str] = (),
    rank_col: str | None = "rank",
    count_col: str | None = None,
    running: dict[str, str] | None = None,
    totals: dict[str, str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ascending ordinal ranks and running sums within each group.

    ``order_by`` must be unique within a group (end it with the row key);
    nulls come first, and rows with a null group form a group of their own.
    ``rank_col`` receives 1..n per group, ``count_col`` the group size n,
    ``running`` maps output names to columns summed over all rows up to and
    including the current one, and ``totals`` maps output names to columns
    summed over the whole group.  Use integer or decimal columns for sums so
    that the result does not depend on where partitions end.

    ``ranges`` sets the number of sorted partitions; by default it is the
    session's number of shuffle partitions, which adaptive execution lowers
    for small inputs.  Eager: the sort runs and is checkpointed here.
    """
    running, totals, group_by = dict(running or {}), dict(totals or {}), list(group_by)
    sums = {c: f"_sum_{i}" for i, c in enumerate(sorted({*running.values(), *totals.values()}))}
    keys = [*group_by, *order_by]
    checkpoint_root(df.sparkSession)
    spread = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    placed = spread.sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn(_PART, F.shiftright(_PLACE, _POSITION_BITS))

    parts = placed.groupBy(*group_by, _PART).agg(
        F.min(_PLACE).alias("_first"), F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(a) for c, a in sums.items()]
    )
    # One row per group and partition: few, however many rows a group has.
    group = Window.partitionBy(*group_by)
    earlier = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *[F.col(g).alias(f"_group_{i}") for i, g in enumerate(group_by)],
        F.col(_PART).alias("_range"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(group).alias("_size"),
        *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_before{a}") for a in sums.values()],
        *[F.sum(a).over(group).alias(f"_total{a}") for a in sums.values()],
    )
    same = [F.col(g).eqNullSafe(F.col(f"_group_{i}")) for i, g in enumerate(group_by)]
    joined = placed.join(offsets, reduce(Column.__and__, same, F.col(_PART) == F.col("_range")))

    so_far = Window.partitionBy(*group_by, _PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = {}
    if rank_col:
        added[rank_col] = (F.col("_before") + F.col(_PLACE) - F.col("_first") + 1).cast("bigint")
    if count_col:
        added[count_col] = F.col("_size").cast("bigint")
    for name, source in running.items():
        added[name] = F.col(f"_before{sums[source]}") + F.coalesce(F.sum(source).over(so_far), F.lit(0))
    for name, source in totals.items():
        added[name] = F.col(f"_total{sums[source]}")
    kept = [F.col(c) for c in df.columns if c not in added]
    return joined.select(*kept, *[value.alias(name) for name, value in added.items()])


def ordinal_rank(
    df: DataFrame,
    value: str,
    key: str = "customer_id",
    *,
    group_by: Sequence[str] = (),
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """Ascending rank 1..n by ``value``, ties broken by ascending ``key``; every rank used once."""
    return ranked(df, [value, key], group_by=group_by, rank_col=rank_col, count_col=count_col)


def bucket_starts(
    df: DataFrame, values: Sequence[str], key: str, buckets: int, *, group_by: Sequence[str] = ()
) -> DataFrame:
    """Where the rank buckets of :func:`rank_bucket` begin, without sorting all rows.

    Rows are ranked within each group by a value (an integer or decimal), ties
    by the whole number ``key``.  The result has a row per group with a column
    ``starts_<value>`` for each of ``values``: the first ``(value, key)`` of
    buckets 2 and up; null entries stand for buckets that a group of one row
    lacks.  Approximate quantiles say where to look, then only the rows close by
    are ordered, and counting those below makes the result exact.  Reads ``df``
    several times, so it should be stored.  Eager.
    """
    checkpoint_root(df.sparkSession)
    group_by = list(group_by)
    names = [f"_g{i}" for i in range(len(group_by))]
    rows = df.select(*[F.col(g).alias(n) for g, n in zip(group_by, names)], F.col(key).alias("_key"), *values)
    spans = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"), F.min("_key").alias("_low"), F.max("_key").alias("_high")).checkpoint()

    def beside(small: DataFrame, big: DataFrame) -> DataFrame:
        same = [big[n].eqNullSafe(small[n]) for n in names]
        joined = big.join(F.broadcast(small), reduce(Column.__and__, same)) if same else big.crossJoin(F.broadcast(small))
        return joined.drop(*[small[n] for n in names])

    # A number that grows with (value, key): whole units of the value plus the key's place between 0 and 1.
    place = (F.col("_key").cast("double") - F.col("_low")) / (F.col("_high").cast("double") - F.col("_low") + 1)
    scale = {v: df.schema[v].dataType.scale if isinstance(df.schema[v].dataType, T.DecimalType) else 0 for v in values}
    placed = beside(spans, rows).withColumns({f"_at_{v}": F.rint(F.col(v).cast("double") * 10.0 ** scale[v]) + place for v in values})
    kinds = {v: df.schema[v].dataType.simpleString() for v in values}
    wanted = [(v, j) for v in values for j in range(1, buckets)]
    for margin in _MARGINS:
        near = [min(1.0, max(0.0, j / buckets + side * margin)) for j in range(1, buckets) for side in (-1, 1)]
        near = placed.groupBy(*names).agg(*[F.percentile_approx(f"_at_{v}", near, 10_000).alias(f"_near_{v}") for v in values])
        close = beside(near.checkpoint(), placed)
        whole = (F.col("_n") <= _SMALL_GROUP) | F.lit(margin >= 1)
        at = {(v, j): (f"`_at_{v}`", f"`_near_{v}`[{2 * j - 2}]", f"`_near_{v}`[{2 * j - 1}]") for v, j in wanted}
        close = close.withColumn("_whole", whole)
        counts = ", ".join(f"count_if(NOT _whole AND {here} < {low})" for here, low, _ in at.values())
        labels = ", ".join(f"'{v} {j}'" for v, j in wanted)
        below = close.groupBy(*names).agg(F.expr(f"map_from_arrays(array({labels}), array({counts}))").alias("_below"))
        marks = ", ".join(
            f"CASE WHEN _whole OR {here} BETWEEN {low} AND {high} "
            f"THEN struct('{v} {j}' AS _what, {j} AS _j, CAST(`{v}` AS DECIMAL(38, 6)) AS _value) END"
            for (v, j), (here, low, high) in at.items()
        )
        found = close.select(*names, "_n", "_key", F.expr(f"explode(array({marks}))").alias("_mark")).filter("_mark IS NOT NULL")
        found = found.select(*names, "_n", "_key", "_mark.*")
        order = Window.partitionBy(*names, "_what").orderBy("_value", "_key")
        ranks = beside(below.checkpoint(), found.withColumn("_r", F.row_number().over(order)))
        first = F.floor(F.col("_j") * (F.col("_n") - 1) / buckets) + 2
        starts = ranks.filter(F.col("_r") + F.col("_below")[F.col("_what")] == first).groupBy(*names).agg(
            F.map_from_entries(F.collect_list(F.struct("_what", F.struct("_value", "_key")))).alias("_starts")
        ).checkpoint()
        complete = starts.agg(F.sum(F.size("_starts"))).first()[0] or 0
        if complete == len(wanted) * spans.filter("_n > 1").count():
            break
    every = spans.join(F.broadcast(starts), reduce(Column.__and__, [spans[n].eqNullSafe(starts[n]) for n in names], F.lit(True)), "left")
    return every.select(
        *[spans[n].alias(g) for g, n in zip(group_by, names)],
        # In the columns' own types, so that comparing a row with them converts nothing.
        *[F.expr(f"array({', '.join(_first_row(v, j, kinds[v]) for j in range(1, buckets))})").alias(f"starts_{v}") for v in values],
    )


def _first_row(value: str, bucket: int, kind: str) -> str:
    found = f"_starts['{value} {bucket}']"
    return f"CASE WHEN {found} IS NOT NULL THEN struct(CAST({found}._value AS {kind}) AS _value, {found}._key AS _key) END"


def bucket_from(starts: Column, value: str, key: str, buckets: int) -> Column:
    """The rank bucket of a row, given the ``starts`` of its group."""
    here = F.struct(F.col(value).alias("_value"), F.col(key).alias("_key"))
    # A short expression over the array, since HotSpot never compiles the long methods that one comparison per bucket gives.
    return (F.size(F.filter(F.slice(starts, 1, buckets - 1), lambda first: first <= here)) + 1).cast("int")
