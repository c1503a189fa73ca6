"""Removing long passages that occur more than once, by ranking ever narrower ranges of them.

Texts are byte strings, and a passage is repeated when its ``length`` bytes
also start anywhere else.  Ranking every byte position would move many times
the corpus, so positions stand for ranges of passages: the content of a
passage itself names the position (the least hash in it) that speaks for it.

Spark then sorts positions by pairs of ranks: that of the bytes which all
passages of a range share, and that of all bytes which they cover.  Ranges
whose shared bytes are unique hold no repeat and go; ranges that are covered
alike elsewhere are repeats from end to end.  The rest is cut into narrower
ranges, which share longer strings, and ranked again, until a range is one
passage and the shared bytes reach the full length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.batches import pieces
from valuelens.llm.text import text_or_empty
from valuelens.session import checkpoint_root, fresh_dir

PASSAGE_BYTES = 400
# Passages that one position speaks for, in each pass; the last pass looks at single ones.
RANGE_WIDTHS = (128, 16, 1)
_PIECE_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_VALUES = np.random.default_rng(11).integers(1 << 63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_RANGE = "doc bigint, version bigint, at int, nearest int, furthest int"
RANKED = f"{_RANGE}, shared bigint, covered bigint"


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class SubstringRanks:
    """Ranks of any substrings of ``data``, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray, which: int):
        size = 1 << max(16, int(len(data)).bit_length())
        base = _BASES[which]
        self.back = _powers(pow(base, -1, 1 << 64), size)
        terms = _VALUES[which][data] * _powers(base, size)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start])


def speaking_positions(data: np.ndarray, ends: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Positions ``at`` and the first and last passage start that each speaks for.

    ``data`` holds texts that end at ``ends``.  A passage is spoken for by the
    leftmost of its ``width`` first positions with the least hash of the
    ``length - width + 1`` bytes that follow.
    """
    shared = length - width + 1
    n = len(data) - shared + 1
    empty = np.empty(0, np.int64)
    if n < width:
        return empty, empty, empty
    ranks = SubstringRanks(data, 0)
    least = _mix((ranks.sums[shared:] - ranks.sums[:-shared]) * ranks.back[:n])
    at, step = np.arange(n, dtype=np.int32), 1
    while step < width:
        left = least[:-step] <= least[step:]
        at = np.where(left, at[:-step], at[step:])
        least = np.where(left, least[:-step], least[step:])
        step *= 2
    starts = np.concatenate([[0], ends[:-1]])
    inside = np.zeros(len(at) + 1, np.int64)
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(at)]]) - 1
    used = inside[first]
    return at[first[used]].astype(np.int64), first[used], last[used]


def cut_ranges(at: np.ndarray, nearest: np.ndarray, furthest: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut ranges of distances at multiples of ``width``; gives source rows and new ends."""
    low, high = nearest // width, furthest // width
    count = high - low + 1
    source = np.repeat(np.arange(len(at)), count)
    block = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + low[source]
    return source, np.maximum(nearest[source], block * width), np.minimum(furthest[source], block * width + width - 1)


def rank_ranges(
    data: np.ndarray, at: np.ndarray, nearest: np.ndarray, furthest: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of the shared and of the covered bytes of each range.

    A range holds the passages that start ``nearest`` to ``furthest`` bytes
    before ``at``.  Shared bytes are taken for the whole block of ``width``
    distances, so that ranges cut short by the end of a text still compare.
    """
    block = nearest // width
    first, second = SubstringRanks(data, 0), SubstringRanks(data, 1)
    shared = first.of(at - block * width, at - block * width - (width - 1) + length)
    covered = second.of(at - furthest, at - nearest + length)
    ends = (furthest * 1024 + nearest).astype(np.uint64)
    return _mix(shared + block.astype(np.uint64)).view(np.int64), _mix(covered ^ ends).view(np.int64)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of bytes, with their starts and ends."""
    parts = texts.cast(pa.binary()).to_pylist()
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], ends[:-1]]), ends


def _rank_all(texts: DataFrame, length: int, width: int) -> DataFrame:
    """First pass: every passage of every text belongs to one range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                data, starts, ends = _joined(piece.column("text"))
                at, first, last = speaking_positions(data, ends, length, width)
                row = np.searchsorted(ends, at, "right")
                near, far = at - last, at - first
                shared, covered = rank_ranges(data, at, near, far, length, width)
                yield _ranked(piece, row, at - starts[row], near, far, shared, covered)

    return texts.mapInArrow(run, RANKED)


def _ranked(piece: pa.RecordBatch, row: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    ids = [piece.column(c).take(pa.array(row)) for c in ("doc", "version")]
    kinds = [pa.int32()] * 3 + [pa.int64()] * 2
    values = [pa.array(c).cast(k) for c, k in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays([*ids, *values], ["doc", "version", "at", "nearest", "furthest", "shared", "covered"])


def _rank_open(texts: DataFrame, left: DataFrame, length: int, width: int) -> DataFrame:
    """Later passes: only the ranges that are ``left`` are cut and ranked."""
    wanted = left.groupBy("doc", "version").agg(F.collect_list(F.struct("at", "nearest", "furthest")).alias("ranges"))
    rows = texts.join(wanted.hint("shuffle_hash"), ["doc", "version"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                data, starts, _ = _joined(piece.column("text"))
                ranges = piece.column("ranges")
                row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
                at, near, far = (c.to_numpy().astype(np.int64) for c in ranges.flatten().flatten())
                source, near, far = cut_ranges(at, near, far, width)
                row, at = row[source], at[source]
                shared, covered = rank_ranges(data, at + starts[row], near, far, length, width)
                yield _ranked(piece, row, at, near, far, shared, covered)

    return rows.mapInArrow(run, RANKED)


def repeated_ranges(texts: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc, version, start, end`` of byte ranges that repeated passages cover; they may overlap."""
    spark = texts.sparkSession
    found, left = None, None
    for width in RANGE_WIDTHS:
        ranked = _rank_all(texts, length, width) if left is None else _rank_open(texts, left, length, width)
        path = fresh_dir(spark, "ranges")
        ranked.write.parquet(path)
        ranked = spark.read.parquet(path)
        twice = ranked.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shared")
        path = fresh_dir(spark, "ranges")
        ranked.join(twice, "shared").write.parquet(path)
        ranked = spark.read.parquet(path)
        # One range stands for all that cover the same bytes, so copies do not multiply.
        kinds = ranked.groupBy("shared", "covered").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "version", "at", "nearest", "furthest")).alias("one")
        )
        repeats = ranked.join(kinds.filter("n > 1").select("shared", "covered"), ["shared", "covered"])
        spans = repeats.select(
            "doc", "version", (F.col("at") - F.col("furthest")).alias("start"), (F.col("at") - F.col("nearest") + length).alias("end")
        )
        found = spans if found is None else found.unionByName(spans)
        if width > 1:
            # Where some range is still alone, its passages may recur inside any other of the group.
            alone = kinds.filter("n = 1").select("shared").distinct()
            left = kinds.join(alone, "shared", "left_semi").select("one.*")
    return found


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([new[1:], [True]])]


RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept``: what is removed from each text, and the bytes that stay.

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else, in the same text or another, is removed; all copies go.  ``spans``
    are the removed runs in UTF-8 bytes, end exclusive.  ``kept`` may cut
    through a character of several bytes.

    Null text is empty and texts under ``length`` bytes stay whole.  Rows
    without a ``doc_id`` are compared like others.  Repeated rows are copies
    of one another.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = text_or_empty()
    texts = docs.select(
        F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc"), F.xxhash64("doc_id", text).alias("version"),
        F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
    )
    long = texts.drop("doc_id").filter(F.octet_length("text") >= length)
    spans = repeated_ranges(long, length).groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    rows = texts.join(spans.hint("shuffle_hash"), ["doc", "version"], "left").select("doc_id", "text", "found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = text.as_buffer().to_pybytes() if len(text.as_buffer() or b"") else b""
                spans, kept = [], data
                if found.is_valid:
                    starts, ends = _merge(*(c.to_numpy() for c in found.values.flatten()))
                    spans = [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]
                    edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), spans, kept))
            sizes, spans, kept = zip(*out) if out else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "spans", "kept"])

    return rows.mapInArrow(run, RESULT)
