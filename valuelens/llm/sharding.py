"""Spreading documents over shards of near-equal size through fixed virtual slots.

A document's slot is a hash of its id and never changes.  Only the map from
slots to shards is edited: it has one row per slot whatever the corpus size,
is stored as numbered versions, and a rebalancing moves as few slots as it
can.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.text import text_or_empty
from valuelens.sources.warehouse import list_names

VIRTUAL_SLOTS = 8192
ROW_OVERHEAD = 8
MAP_SCHEMA = "virtual_slot int, shard int, slot_bytes bigint"


def virtual_slot(key: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_key(docs: DataFrame) -> Column:
    """The document's id, or a hash of it if it is no whole number; rows without one are spread by their text."""
    whole = isinstance(docs.schema["doc_id"].dataType, T.IntegralType)
    own = F.col("doc_id") if whole else F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id"))
    return F.coalesce(own, F.xxhash64(text_or_empty()))


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus a fixed overhead per row; a null text has no bytes."""
    return (F.octet_length(text_or_empty(text)) + ROW_OVERHEAD).cast("bigint")


def slot_sizes(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot: at most ``slots`` rows reach the driver."""
    sizes = docs.groupBy(virtual_slot(slot_key(docs), slots).alias("s")).agg(
        F.sum(record_size()).alias("b"), F.count(F.lit(1)).alias("n")
    )
    found = {r.s: (r.b, r.n) for r in sizes.collect()}
    return {s: found.get(s, (0, 0)) for s in range(slots)}


def assign_slots(sizes: Mapping[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slots go first, each to the shard with the fewest bytes."""
    heap = [(0, 0, shard) for shard in range(shards)]
    out = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        filled, n, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (filled + sizes[slot], n + 1, shard))
    return out


def rebalance(current: Mapping[int, int], sizes: Mapping[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map so that no shard is over the mean by more than ``tolerance``, if moves can do it.

    Slots move one at a time from the fullest shard to the emptiest, the
    largest slot that still narrows the gap first.  Slots of shards beyond
    ``shards`` are reassigned first.
    """
    out = dict(current)
    held: dict[int, set[int]] = {s: set() for s in range(shards)}
    load = dict.fromkeys(range(shards), 0)
    homeless = []
    for slot, shard in out.items():
        if shard in held:
            held[shard].add(slot)
            load[shard] += sizes[slot]
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        shard = min(load, key=lambda s: (load[s], s))
        out[slot] = shard
        held[shard].add(slot)
        load[shard] += sizes[slot]
    mean = sum(load.values()) / shards
    while True:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        if load[full] <= mean * (1 + tolerance) and load[empty] >= mean * (1 - tolerance):
            return out
        movable = [s for s in held[full] if 0 < sizes[s] < gap]
        if not movable:
            return out
        slot = min(movable, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        out[slot] = empty


class SlotMap:
    """The slot-to-shard map, stored below ``root`` as one Parquet folder per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        """The versions stored, oldest first."""
        names = list_names(self.spark, self.root)
        return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))

    def write(self, version: int, assigned: Mapping[int, int], sizes: Mapping[int, int]) -> None:
        rows = [(slot, assigned[slot], sizes[slot]) for slot in sorted(assigned)]
        self.spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{self.root}/version={version}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(f"{self.root}/version={version}")


def shard_documents(docs: DataFrame, shards: int, root: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Place every document in one of ``shards`` shards with near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, position, virtual_slot``;
    ``position`` numbers the rows of a shard from 0 without gaps, ordered by
    slot, document and checksum.  The slot map below ``root`` is edited: its
    newest version is rebalanced for today's sizes and number of shards, and
    stored as the next one.  Without any version a first map is made.

    A null text has no bytes and checksum 0.  Rows without a ``doc_id`` are
    placed by their text, and repeated rows like any other.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    stored = SlotMap(spark, root)
    versions = stored.versions()
    if versions:
        # One row per slot, whatever the size of the corpus.
        current = {r["virtual_slot"]: r["shard"] for r in stored.read(versions[-1]).collect()}
        slots = len(current)
    found = slot_sizes(docs, slots)
    sizes = {s: b for s, (b, _) in found.items()}
    assigned = rebalance(current, sizes, shards) if versions else assign_slots(sizes, shards)
    stored.write(versions[-1] + 1 if versions else 0, assigned, sizes)
    ahead = dict.fromkeys(range(shards), 0)
    offsets = []
    for slot in sorted(assigned):
        offsets.append((slot, assigned[slot], ahead[assigned[slot]]))
        ahead[assigned[slot]] += found[slot][1]
    table = spark.createDataFrame(offsets, "virtual_slot int, shard int, ahead bigint")
    rows = docs.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).cast("bigint").alias("text_crc32"),
        virtual_slot(slot_key(docs), slots).alias("virtual_slot"),
    )
    # One row per slot, so the map is always small enough to broadcast.
    placed = rows.join(F.broadcast(table), "virtual_slot")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return placed.select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("ahead") + F.row_number().over(in_slot) - 1).cast("bigint").alias("position"),
        "virtual_slot",
    )
