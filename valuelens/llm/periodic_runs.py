"""Passages that repeat one phrase over and over, found as maximal periodic runs of words.

A run's period shows as a Lyndon word: read from the right place, the phrase
is smaller than all its own endings.  For both orders of the words, the
longest Lyndon word at every position is a candidate.  Suffix trees of the
passage and of its reversal tell in constant time how far the text keeps the
candidate's period to the right and to the left, which gives every run.

Within a run each word also stands one period before.  Trees are built only
over the stretches where words recur that closely for long enough to be a run
together with what surrounds them; elsewhere there can be none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from valuelens.llm.batches import add_text_columns
from valuelens.llm.suffix_tree import SuffixTree

MIN_WORDS = 24
MIN_REPEATS = 3
# Periods up to this are looked for together, then from each power of two to the next.
SHORT_PERIOD = 8

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in a sequence of numbers, as rows of start, length and smallest period in that order.

    A run is a stretch that keeps its period and cannot be extended by a
    neighbour; it has ``min_words`` elements and ``min_repeats`` (2 at least)
    times its period at least.
    """
    n = len(words)
    ranks = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(ranks)
    roots = [_next_smaller(place) for place in (tree.place, tree.falling(ranks))]
    begin = np.tile(np.arange(n), 2)
    period = np.concatenate(roots) - begin
    possible = period * min_repeats <= n
    begin, period = begin[possible], period[possible]
    after = tree.agree(begin, begin + period)
    del tree
    before = SuffixTree(ranks[::-1]).agree(n - begin, n - begin - period)
    found = np.stack([begin - before, before + period + after, period], 1)
    long_enough = (found[:, 1] >= min_words) & (found[:, 1] >= min_repeats * period)
    return np.unique(found[long_enough], axis=0)


def _next_smaller(place: np.ndarray) -> np.ndarray:
    """For each position the next one with a smaller value, or the end."""
    values = place.tolist()
    following = np.full(len(values), len(values), np.int64)
    waiting: list[int] = []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            following[waiting.pop()] = i
        waiting.append(i)
    return following


def _promising(codes: np.ndarray, document: np.ndarray, first: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches that hold every possible run with a neighbour on each side, as begin and end.

    ``first`` has the beginning of each document and the end of the last.
    """
    n = len(codes)
    order = np.lexsort((codes, document))
    again = (np.diff(codes[order]) == 0) & (np.diff(document[order]) == 0)
    distance = np.full(n, np.iinfo(np.int64).max)
    distance[order[1:][again]] = np.diff(order)[again]

    edges = np.zeros(n + 1, np.int64)
    period = SHORT_PERIOD
    longest = int(np.diff(first).max(initial=0))
    while True:
        # All words of a run but the first period's recur within it; these periods are over half of ``period``.
        needed = max(min_words - period, (min_repeats - 1) * period // 2 + 1 if period > SHORT_PERIOD else 1)
        # A document's first word is never a repetition, so that no stretch spans two documents.
        close = np.diff(np.concatenate([[0], distance <= period, [0]]).astype(np.int8))
        begins, ends = np.flatnonzero(close == 1), np.flatnonzero(close == -1)
        enough = ends - begins >= needed
        begins, ends = begins[enough], ends[enough]
        own = document[begins]
        np.add.at(edges, np.maximum(begins - period - 1, first[own]), 1)
        np.add.at(edges, np.minimum(ends + 1, first[own + 1]), -1)
        if period * min_repeats >= longest:
            break
        period *= 2
    covered = np.cumsum(edges[:-1]) > 0
    breaks = np.ones(n + 1, bool)
    breaks[1:n] = (covered[1:] != covered[:-1]) | (document[1:] != document[:-1])
    places = np.flatnonzero(breaks).tolist()
    return ((a, b) for a, b in zip(places, places[1:]) if covered[a])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add the periodic ``runs`` of each text and what is left when each phrase stays once.

    Words are what stands between ASCII white space, numbered from 0.
    ``runs`` holds start, length and period by start, then period;
    ``collapsed`` has the words that no run contains after its first period,
    joined by single spaces.  Null and empty texts have no runs and an empty
    ``collapsed``.  Repeated rows are treated alike, an empty table gives an
    empty result; other columns are kept unless they have one of these names.
    A task holds about 1 KB per word of the longest promising stretch.
    """

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            words = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
            first = np.cumsum([0, *map(len, words)])
            codes = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
            document = np.repeat(np.arange(len(words)), np.diff(first))
            found: list[list[tuple[int, int, int]]] = [[] for _ in words]
            dropped: dict[int, np.ndarray] = {}
            for begin, end in _promising(codes, document, first, min_words, min_repeats) if len(codes) else ():
                own = int(document[begin])
                opens, closes = begin == first[own], end == first[own + 1]
                for at, length, period in runs_of(codes[begin:end], min_words, min_repeats).tolist():
                    # What touches the border of a stretch goes on outside and is no whole run.
                    if (at or opens) and (at + length < end - begin or closes):
                        at += int(begin - first[own])
                        found[own].append((at, length, period))
                        gone = dropped.setdefault(own, np.zeros(len(words[own]), bool))
                        gone[at + period : at + length] = True
            for own, gone in dropped.items():
                words[own] = [word for word, out in zip(words[own], gone.tolist()) if not out]
            rows = [[dict(zip(RUN.names, run)) for run in sorted(runs, key=lambda r: (r[0], r[2]))] for runs in found]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
            return [pa.array(rows, kind), pc.cast(pa.array([b" ".join(w) for w in words], pa.binary()), pa.string())]

        return compute

    return add_text_columns(docs, [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())], start)
