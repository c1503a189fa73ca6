"""SentencePiece encoding through a table of distinct words.

The model writes spaces as markers (U+2581) and has no piece with a marker
after another character, so no piece crosses from one marked word into the
next.  Spark counts the marked words of the corpus, and each common one is
segmented once.  Texts are then numbers into the distinct words of their
piece of the corpus; ids come from the table, or for rare words from
segmenting them there, and are put back by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from valuelens.llm.batches import add_text_columns, pieces
from valuelens.llm.piecewise import MarkedWords, WordEncoder, flat, list_array, pick_lists, starts

MARK = "▁"
# Bounds of the table of common words: how many, and how long each.
TABLE_WORDS = 500_000
TABLE_WORD_BYTES = 48


def read_model(path: str) -> bytes:
    """The model file's content, which travels with the tasks so that executors need no file.

    Only models that treat words apart are taken: an own mark in front of the
    text, spaces kept as they are, and no piece with a mark after another
    character.
    """
    with open(path, "rb") as file:
        model = file.read()
    processor = load(model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    kept = processor.decode(processor.encode("  two  words ")) == "  two  words "
    if not kept or any(MARK in name.lstrip(MARK) for name in names):
        raise ValueError(f"{path} has pieces that cross from one word into the next, or changes white space")
    return model


def load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id: its text with markers as spaces, or the one byte it names."""
    ids = range(processor.get_piece_size())
    names = [processor.id_to_piece(i) for i in ids]
    return [bytes([int(n[3:-1], 16)]) if processor.is_byte(i) else n.replace(MARK, " ").encode() for i, n in zip(ids, names)]


def word_encoder(processor: SentencePieceProcessor) -> WordEncoder:
    """Segments marked words.  The processor sets the first marker itself; a word that is one space is that marker alone."""
    alone = [processor.piece_to_id(MARK)]
    sizes = np.fromiter(map(len, piece_bytes(processor)), np.int64)
    return WordEncoder(lambda text: processor.encode(text[1:]), lambda word: processor.encode(word[1:]) or alone, sizes)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each marked ``word`` occurs, save those met once in a piece of the corpus and very long ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = MarkedWords(piece.column("text"))
                times = np.bincount(words.codes, minlength=len(words.distinct))
                short = pc.binary_length(words.distinct).to_numpy(zero_copy_only=False) <= TABLE_WORD_BYTES
                own = np.flatnonzero((times > 1) & short)
                columns = [words.distinct.take(pa.array(own)), pa.array(times[own])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "times"])

    counted = docs.select("text").mapInArrow(count, "word binary, times bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def word_table(docs: DataFrame, model: bytes) -> pa.Table:
    """The common words of the corpus with their ids, each segmented once.

    A common word makes up at least one in ``TABLE_WORDS`` of all that were
    counted, which bounds the size of the table however large the corpus is.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(load(model))
        for batch in batches:
            ids = list_array(*encoder.lists(batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), ids], ["word", "ids"])

    counted = count_words(docs).persist()
    total = counted.agg(F.sum("times")).first()[0] or 0
    common = counted.filter(F.col("times") * TABLE_WORDS >= total).select("word")
    table = common.mapInArrow(segment, "word binary, ids array<int>").toArrow()
    counted.unpersist()
    return table


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``ids``: the token ids of ``text``, with the begin and end ids around them.

    They equal those of encoding the whole text at once.  Null or empty text
    has the two outer ids alone.  Repeated rows are encoded each, an empty
    table gives an empty result, and all other columns are kept except one
    named ``ids``.  Eager: one pass over the texts collects the common words,
    whose table (at most ``TABLE_WORDS`` words) is sent to every executor.
    """
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, model))

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        processor = load(model)
        encoder = word_encoder(processor)
        common = table.value.column("word").combine_chunks()
        values, lengths = flat(table.value.column("ids"))
        outer = np.array([processor.bos_id(), processor.eos_id()], np.int32)

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = MarkedWords(texts)
            # Where each distinct word stands in the table; the others follow in their own order.
            place = pc.index_in(words.distinct, common)
            lacking = pc.is_null(place)
            more, more_lengths = encoder.lists(words.distinct.filter(lacking).to_pylist())
            place = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64)
            place[lacking.to_numpy(zero_copy_only=False)] = len(common) + np.arange(len(more_lengths))
            known, sizes = np.concatenate([values, more, outer]), np.concatenate([lengths, more_lengths, [1, 1]])
            # The outer ids are two more words, before and after those of each document.
            ends, n = np.cumsum(words.counts), len(sizes)
            framed = np.insert(place[words.codes], np.stack([ends - words.counts, ends], 1).ravel(), np.tile([n - 2, n - 1], len(ends)))
            ids, per_word = pick_lists(known, sizes, framed)
            return [list_array(ids, np.diff(starts(per_word)[starts(words.counts + 2)]))]

        return compute

    return add_text_columns(docs, [T.StructField("ids", T.ArrayType(T.IntegerType()))], start)


def decode_ids(encoded: DataFrame, model: bytes, column: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the ids in ``column`` stand for (null or none: empty)."""
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(model)
        for batch in batches:
            texts = pa.array([processor.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(column)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids as little-endian 32-bit numbers and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load(model)
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                own = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                decoded = processor.decode(own.tolist())
                rows.append((len(own), _sha256(own.astype("<u4").tobytes()), _sha256(decoded.encode())))
            counts, ids_sha256, decoded_sha256 = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha256, pa.string()),
                 pa.array(decoded_sha256, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    key = encoded.select("doc_id").schema.fields
    digests = [T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return encoded.select("doc_id", "ids").mapInArrow(run, T.StructType([*key, T.StructField("n_tokens", T.LongType()), *digests]))


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
