"""Corpora in pieces, each with a dictionary of its own, and what Spark knows of all entries joined back.

A task cuts its rows into pieces of a few megabytes of text.  For each piece
it writes one row per document, which names things (words, pairs of tokens)
by small numbers, and one row per distinct thing.  Spark groups and joins the
latter over the whole corpus; a thing costs one row per piece however often it
occurs.  The results then meet the documents of their piece in one task, so
no task ever holds more than a piece (or a single longer document).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.batches import pieces
from valuelens.session import fresh_dir

PIECE = "_piece"
# Number of a distinct thing within its piece; null in the rows of documents.
ENTRY = "_entry"
# Pieces of one task are numbered below this many bits.
_PIECE_BITS = 32
# U+2581, which marker-based tokenizers write for a space.
MARK = "▁".encode()


def plain_names(docs: DataFrame, others: Sequence[str]) -> DataFrame:
    """``text`` and the ``others`` under names that no working column has."""
    return docs.select("text", *[F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(others)])


def write_pieces(
    docs: DataFrame,
    added: Sequence[T.StructField],
    entry: Sequence[T.StructField],
    start: Callable[[], Callable[[pa.Array], tuple[Sequence[pa.Array], Sequence[pa.Array]]]],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Run ``start()`` once per task and its result on the texts of each piece.

    That gives the ``added`` columns, one value per document, and the
    ``entry`` columns, one value per distinct thing in the order of its
    number.  Both are written once to the shared folder, so that later steps
    see the same pieces whatever executors are lost, and come back as two
    tables.  Columns of ``docs`` other than ``text`` are kept.
    """
    carried = [f for f in docs.schema.fields if f.name != "text"]
    shapes = [*carried, *added, *entry]
    schema = T.StructType([T.StructField(PIECE, T.LongType()), T.StructField(ENTRY, T.IntegerType()), *shapes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, number = start(), TaskContext.get().partitionId() << _PIECE_BITS
        for batch in batches:
            for piece in pieces(batch, "text"):
                per_document, per_entry = compute(piece.column("text"))
                kept = [piece.column(f.name) for f in carried]
                n, m = piece.num_rows, len(per_entry[0])
                yield _rows(number, pa.nulls(n, pa.int32()), [*kept, *per_document, *(pa.nulls(n, a.type) for a in per_entry)])
                absent = [pa.nulls(m, a.type) for a in [*kept, *per_document]]
                yield _rows(number, pa.array(np.arange(m, dtype=np.int32)), [*absent, *per_entry])
                number += 1

    def _rows(number: int, entries: pa.Array, columns: list[pa.Array]) -> pa.RecordBatch:
        every = pa.array(np.full(len(entries), number, np.int64))
        return pa.RecordBatch.from_arrays([every, entries, *columns], schema.names)

    path = fresh_dir(docs.sparkSession, name)
    docs.mapInArrow(run, schema).write.parquet(path)
    written = docs.sparkSession.read.schema(schema)
    documents = written.parquet(path).filter(F.col(ENTRY).isNull()).select(PIECE, *[f.name for f in [*carried, *added]])
    return documents, written.parquet(path).filter(F.col(ENTRY).isNotNull()).select(PIECE, ENTRY, *[f.name for f in entry])


def join_pieces(
    documents: DataFrame,
    entries: DataFrame,
    dropped: Sequence[str],
    added: Sequence[T.StructField],
    compute: Callable[[pa.Table, pa.Table], Sequence[pa.Array]],
) -> DataFrame:
    """Bring the documents of each piece together with its entries, sorted by number, and add columns.

    ``compute`` gets both as Arrow tables and returns the ``added`` columns;
    the ``dropped`` ones are left out.
    """
    kept = [f for f in documents.schema.fields if f.name not in (PIECE, *dropped)]
    names = [f.name for f in [*kept, *added]]

    def run(rows: pa.Table, own: pa.Table) -> pa.Table:
        # A piece without entries arrives as an empty table, in which there is nothing to sort.
        own = own.sort_by(ENTRY) if own.num_rows else own
        return pa.Table.from_arrays([*(rows.column(f.name) for f in kept), *compute(rows, own)], names)

    return documents.groupBy(PIECE).cogroup(entries.groupBy(PIECE)).applyInArrow(run, T.StructType([*kept, *added]))


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of ``values`` as lists."""
    return pa.ListArray.from_arrays(pa.array(starts(lengths), pa.int32()), pa.array(values))


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each stretch begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of a column of lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths


def pick_lists(values: np.ndarray, lengths: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``picked``, one after another, and their lengths."""
    chosen = lengths[picked]
    shift = starts(lengths)[:-1][picked] - starts(chosen)[:-1]
    return values[np.repeat(shift, chosen) + np.arange(chosen.sum())], chosen


class MarkedWords:
    """The words of a piece, each with the spaces before it, as numbers into the distinct ones.

    Every non-empty text gets one space in front.  A word begins at a space
    whose preceding character is surely not white space, so byte-level and
    marker-based tokenizers alike never build a token across the border of two
    words.  Texts without such spaces are one long word.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        marked = pc.binary_join_element_wise(pa.scalar(b" "), texts, pa.scalar(b""))
        self.texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, marked)
        sizes = pc.binary_length(self.texts).to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(self.texts.to_pylist()), np.uint8)
        opens = np.zeros(len(data), bool)
        opens[starts(sizes)[:-1][sizes > 0]] = True
        opens[_borders(data)] = True
        begins = np.flatnonzero(opens)
        self.counts = np.diff(np.searchsorted(begins, starts(sizes)))
        offsets = np.append(begins, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        self.distinct, self.codes = coded.dictionary, coded.indices.to_numpy()


def _borders(data: np.ndarray) -> np.ndarray:
    """Positions of the spaces after a character that is surely not white space."""
    if len(data) < 3:
        return np.empty(0, np.int64)
    last, before = data[1:-1], data[:-2]
    # White space beyond ASCII, and U+2581 that stands for a space, end in a byte after one of these.
    doubtful = np.isin(before, np.array([0x80, 0x81, 0x96, 0x9A, 0xC2], np.uint8))
    visible = ((last > 32) & (last < 127)) | ((last >= 128) & ~doubtful)
    return np.flatnonzero((data[2:] == 32) & visible) + 2


class WordEncoder:
    """Token ids of marked words; ``sizes`` has the bytes that each id stands for.

    ``encode`` takes a text that begins with a space.  Words go through it in
    runs, as one text whose ids fall apart at the words' borders.  A word after
    which no border is certain, or too long a one, goes alone, as does a text's
    own marker character, which counts other bytes than it has.
    """

    RUN, LONG = 2_000, 4_096

    def __init__(self, encode: Callable[[str], Sequence[int]], encode_alone: Callable[[str], Sequence[int]], sizes: np.ndarray):
        self.encode, self.encode_alone, self.sizes = encode, encode_alone, sizes

    def lists(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, one after another, and their numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        joined = np.frombuffer(b"".join(words) + b" ", np.uint8)
        certain = np.zeros(len(joined), bool)
        certain[_borders(joined)] = True
        together = certain[ends] & (lengths <= self.LONG)
        together &= np.fromiter((MARK not in word for word in words), bool, len(words))

        values, counts = [], np.zeros(len(words), np.int64)
        joint = np.flatnonzero(together)
        for first in range(0, len(joint), self.RUN):
            own = joint[first : first + self.RUN]
            ids = np.asarray(self.encode(b"".join([words[k] for k in own.tolist()]).decode()), np.int32)
            last = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths[own])) + 1
            counts[own] = np.diff(last, prepend=0)
            values.append(ids)
        alone = np.flatnonzero(~together)
        for k in alone.tolist():
            ids = np.asarray(self.encode_alone(words[k].decode()), np.int32)
            counts[k] = len(ids)
            values.append(ids)
        # Back into the order of the words.
        order = np.argsort(np.concatenate([joint, alone]), kind="stable")
        done = np.concatenate(values) if values else np.empty(0, np.int32)
        return pick_lists(done, counts[np.concatenate([joint, alone])], order)


class WordMemory:
    """Encodes the distinct words of one piece after another, and each again only after ``most`` others."""

    def __init__(self, encoders: Sequence[WordEncoder], most: int = 300_000):
        self.encoders, self.most = encoders, most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.lists = [(np.empty(0, np.int32), np.empty(0, np.int64)) for _ in self.encoders]

    def ids(self, words: MarkedWords) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per encoder the ids of every word of the piece, one after another, and their numbers."""
        if len(self.known) > self.most:
            self._forget()
        distinct = words.distinct.to_pylist()
        new = [word for word in distinct if word not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        added = [encoder.lists(new) for encoder in self.encoders]
        self.lists = [tuple(map(np.concatenate, zip(*pair))) for pair in zip(self.lists, added)]
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
        return [pick_lists(*own, place) for own in self.lists]
