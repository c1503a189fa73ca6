"""Finding benchmark passages in documents with an FM-index per training shard.

A shard is a bounded piece of the documents.  Its words are numbered by the
benchmark's vocabulary; only stretches in which every pair of neighbours
also stands in the benchmark can hold a phrase, so only those are indexed.
All benchmark phrases are searched backwards at once through the ranks of a
wavelet matrix, occurrences are located by sampled suffix positions, and
overlapping ones merge into the spans to remove.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.batches import pieces
from valuelens.llm.text import text_or_empty
from valuelens.session import fresh_dir
from valuelens.sources.warehouse import remove_own_dir

PHRASE_WORDS = 10
# Searching for a block's phrases takes about 90 times its bytes of memory in each task.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
SAMPLE_RATE = 8
_PAIR_BITS = 22
# A-Z in lower case, digits and all bytes of non-ASCII characters stay; the rest parts words.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _pair_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


class Phrases:
    """The distinct phrases of some benchmark items, as rows of word numbers (0: no word)."""

    def __init__(self, items: Sequence[tuple[int, bytes | None]], length: int = PHRASE_WORDS):
        self.length = length
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for i in range(max(1, len(ids) - length + 1) if ids else 0):
                owners.setdefault(ids[i : i + length], set()).add(item)
        self.owners = [sorted(found) for found in owners.values()]
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), length), np.int64)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for row, phrase in zip(self.rows, owners):
            row[: len(phrase)] = phrase
            ids = np.array(phrase, np.int64)
            self.pairs[_pair_slot(ids[:-1], ids[1:])] = True
        self.shortest = int(self.sizes.min()) if len(owners) else 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, width = len(text), 1
    while True:
        following = np.full(n, -1, np.int64)
        following[: n - width] = rank[width:]
        key = rank * (n + 1) + following + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Counts of a symbol before a position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before each ``position``."""
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            position = np.where(one, zeros + before[position], position - before[position])
        return position - start


class FMIndex:
    """Searches many phrases at once in a text of word numbers (0 parts stretches)."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text + 1, [0]])  # the end sorts before all else and occurs once
        order = suffix_array(text)
        self.last = text[order - 1]
        top = int(text.max())
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, max(1, top.bit_length()))
        self.top = top
        self.sampled = order % SAMPLE_RATE == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last suffix of each phrase, words taken from the end."""
        low = np.zeros(len(rows), np.int64)
        high = np.full(len(rows), len(self.last), np.int64)
        for step in range(rows.shape[1]):
            active = np.flatnonzero((sizes > step) & (low < high))
            symbol = rows[active, sizes[active] - 1 - step] + 1
            known = symbol <= self.top
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active] = self.starts[symbol] + self.ranks.rank(symbol, low[active])
            high[active] = self.starts[symbol] + self.ranks.rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled one."""
        found = np.zeros(len(suffixes), np.int64)
        rest, at, steps = np.arange(len(suffixes)), suffixes.copy(), 0
        while len(rest):
            hit = self.sampled[at]
            found[rest[hit]] = self.samples[self.sample_rank[at[hit]]] + steps
            rest, at = rest[~hit], at[~hit]
            symbol = self.last[at]
            at = self.starts[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return found


def _candidate_stretches(ids: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, int]]:
    """Maximal stretches of benchmark words whose neighbours also neighbour there."""
    known = ids > 0
    linked = known[:-1] & known[1:]
    linked[linked] = phrases.pairs[_pair_slot(ids[:-1][linked], ids[1:][linked])]
    breaks = np.flatnonzero(~linked) + 1
    edges = np.concatenate([[0], breaks, [len(ids)]])
    for i in np.flatnonzero(np.diff(edges) >= phrases.shortest):
        if known[edges[i]]:
            yield int(edges[i]), int(edges[i + 1])


def find_phrases(texts: Sequence[bytes | None], phrases: Phrases) -> tuple[list[int], dict[int, np.ndarray], dict[int, set[int]]]:
    """Words per text, and for texts with occurrences a flag per word and the items found."""
    counts, parts, homes, size = [], [], [], 0
    for row, text in enumerate(texts):
        words = words_of(text)
        counts.append(len(words))
        if not words or not phrases.shortest:
            continue
        ids = np.fromiter(map(phrases.numbers.get, words, [0] * len(words)), np.int64, len(words))
        for start, end in _candidate_stretches(ids, phrases):
            parts += [ids[start:end], np.zeros(1, np.int64)]
            homes.append((size, row, start))
            size += end - start + 1
    flags: dict[int, np.ndarray] = {}
    items: dict[int, set[int]] = {}
    if not parts:
        return counts, flags, items
    index = FMIndex(np.concatenate(parts))
    low, high = index.search(phrases.rows, phrases.sizes)
    phrase = np.repeat(np.arange(len(low)), high - low)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    positions = index.locate(low[phrase] + within)
    home = np.searchsorted([h[0] for h in homes], positions, "right") - 1
    for p, at, h in zip(phrase.tolist(), positions.tolist(), home.tolist()):
        offset, row, start = homes[h]
        first = start + at - offset
        flags.setdefault(row, np.zeros(counts[row], bool))[first : first + int(phrases.sizes[p])] = True
        items.setdefault(row, set()).update(phrases.owners[p])
    return counts, flags, items


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of flagged words, end exclusive."""
    edge = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return [{"start": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def _character_spans(text: bytes, flags: np.ndarray) -> list[dict[str, int]]:
    """Code-point spans from the first to the last character of each run of flagged words."""
    data = np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32
    edge = np.diff(np.concatenate([[False], data, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [
        {"start": int(characters[starts[run["start"]]]), "end": int(characters[ends[run["end"] - 1]])}
        for run in _runs(flags)
    ]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
RESULT = [
    T.StructField("n_words", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("hit_words", SPANS),
    T.StructField("hit_spans", SPANS),
]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, bytes | None]]]:
    """The benchmark's items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = None if row.text is None else row.text.encode()
        block.append((row.item_id, text))
        size += len(text or b"")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, bytes | None]], length: int) -> DataFrame:
    """Search one block; findings of earlier blocks in ``docs`` are united with its own."""
    names = [f.name for f in RESULT]
    again = all(n in docs.columns for n in names)
    carried = [f for f in docs.schema.fields if f.name not in names]
    schema = T.StructType([*carried, *RESULT])
    arrow = [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))] * 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(block, length)
        for batch in batches:
            for piece in pieces(batch, "text", SHARD_BYTES):
                texts = piece.column("text").cast(pa.binary()).to_pylist()
                counts, flags, items = find_phrases(texts, phrases)
                if again:
                    for row, earlier in enumerate(piece.column("hit_words").to_pylist()):
                        for span in earlier:
                            flags.setdefault(row, np.zeros(counts[row], bool))[span["start"] : span["end"]] = True
                    for row, earlier in enumerate(piece.column("item_ids").to_pylist()):
                        items.setdefault(row, set()).update(earlier)
                rows = range(len(texts))
                found = [
                    counts,
                    [sorted(i for i in items.get(r, ()) if i is not None) for r in rows],
                    [_runs(flags[r]) if r in flags else [] for r in rows],
                    [_character_spans(texts[r], flags[r]) if r in flags else [] for r in rows],
                ]
                columns = [piece.column(f.name) for f in carried]
                columns += [pa.array(values, kind) for values, kind in zip(found, arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``hit_words`` and ``hit_spans`` to each document.

    A phrase is ``length`` consecutive words of an item; a shorter item is
    one phrase.  ``hit_words`` holds the runs of word numbers inside any
    occurrence, ``hit_spans`` the same runs in code points (end exclusive),
    and ``item_ids`` the items found, in order.

    Null or empty texts and items have no words.  Items without an
    ``item_id`` are searched like others but not listed.  Repeated rows are
    treated alike, and input columns named like the results are replaced.
    An empty benchmark finds nothing; an empty table gives an empty result.
    A benchmark of more than one block is searched block by block; what one
    block found is written before the next is searched, so that a task never
    holds the phrases of two.
    """
    spark, result = docs.sparkSession, docs.drop(*[f.name for f in RESULT])
    searched, written = False, None
    for block in benchmark_blocks(benchmark):
        if searched:
            earlier, written = written, fresh_dir(spark, "benchmark-findings")
            result.write.parquet(written)
            result = spark.read.parquet(written)
            if earlier:
                remove_own_dir(spark, earlier)
        result = _search_block(result, block, length)
        searched = True
    return result if searched else _search_block(result, [], length)


def n_hit_words() -> Column:
    return F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])


def text_without_spans() -> Column:
    """The text with ``hit_spans`` cut out; a line break stands where each was."""
    text, spans = text_or_empty(), F.col("hit_spans")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda x: x["end"]))
    ends = F.concat(F.transform(spans, lambda x: x["start"]), F.array(F.char_length(text)))
    pieces_left = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda x: F.substr(text, x["a"] + 1, x["b"] - x["a"]))
    return F.when(F.size(spans) == 0, F.col("text")).otherwise(F.array_join(pieces_left, "\n"))
