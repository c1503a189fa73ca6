"""Byte-pair encoding that remembers passages which documents share.

A rolling hash over the bytes proposes cuts where the content says so, so a
passage that several documents share gives the same chunks in each.  Each cut
is moved to the nearest places before and after it that no token can span, so
chunks encode as they do within the whole text and need no repair.  A task
encodes a chunk once and looks it up afterwards; its memory is bounded, and
other tasks encode the chunk again.  Texts without such places are encoded
whole.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from valuelens.llm.batches import add_text_columns, pieces

# How byte-level tokenizers of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASH_BYTES = 16
MEAN_CHUNK_BYTES = 1024
CACHE_BYTES = 16 << 20
# Ids that are decoded at a time, of about four bytes each.
PIECE_IDS = 1 << 20
# Merging by ranks alone turns quadratic in a chunk of one word longer than this.
LONG_CHUNK_BYTES = 16_384


def _rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the ``HASH_BYTES`` bytes that begin at each position (zeros follow the end)."""
    h = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    width, factor = 1, 0x85EBCA6B
    while width < HASH_BYTES:
        shifted = np.zeros_like(h)
        shifted[:-width] = h[width:]
        h = h * np.uint32(factor) + shifted
        factor = factor * factor % (1 << 32)
        width *= 2
    return h ^ (h >> np.uint32(15))


def _certain_boundaries(data: np.ndarray) -> np.ndarray:
    """Positions of a space between visible ASCII and an ASCII letter.

    No token spans such a place: within tokens, spaces only come first or
    among other white space.
    """
    if len(data) < 3:
        return np.empty(0, np.int64)
    letter = ((data[2:] | 32) - np.uint8(97)) < 26
    return np.flatnonzero((data[1:-1] == 32) & letter & (data[:-2] > 32) & (data[:-2] < 127)) + 1


def cut_points(text: bytes) -> list[int]:
    """Ends of the pieces to encode apart: chunk interiors and the seams around each cut."""
    data = np.frombuffer(text, np.uint8)
    size = len(data)
    if size < MEAN_CHUNK_BYTES // 4:
        return [size]
    cuts = np.flatnonzero(_rolling_hash(data) % np.uint32(MEAN_CHUNK_BYTES) == 0)
    safe = _certain_boundaries(data)
    if not len(cuts) or not len(safe):
        return [size]
    after = np.searchsorted(safe, cuts, "left")
    before = np.searchsorted(safe, cuts, "right") - 1
    seams = np.concatenate([safe[before[before >= 0]], safe[after[after < len(safe)]]])
    return [*np.unique(seams).tolist(), size]


class ChunkEncoder:
    """Encodes texts chunk by chunk, remembering the chunks met before up to a fixed memory."""

    def __init__(self, model: str, table: list[bytes], added: dict[str, int], cache_bytes: int = CACHE_BYTES):
        self.model, self.cache_bytes = model, cache_bytes
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0
        apart = set(added.values())
        ranks = {token: i for i, token in enumerate(table) if i not in apart}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The whole tokenizer, loaded for the first long chunk: it takes more memory than all else here."""
        return _load(self.model)

    def _encode_chunk(self, chunk: bytes) -> np.ndarray:
        text = chunk.decode()
        if len(chunk) > LONG_CHUNK_BYTES:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if self.held > self.cache_bytes:
            self.known, self.held = {}, 0
        for text in texts:
            start, parts = 0, []
            for end in cut_points(text):
                chunk = text[start:end]
                start = end
                ids = self.known.get(chunk)
                if ids is None:
                    ids = self.known[chunk] = self._encode_chunk(chunk)
                    self.held += len(chunk) + ids.nbytes + 200
                parts.append(ids)
            yield np.concatenate(parts)


def _load(model: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_model(path: str) -> str:
    """The tokenizer file's content, which travels with the tasks so that executors need no file.

    Only plain byte-level BPE models are taken: no normalizer, no added
    leading space, and ids in the order of the merges.
    """
    with open(path, encoding="utf-8") as file:
        model = file.read()
    parts = json.loads(model)
    vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
    ranked = all(vocabulary["".join(pair)] == 256 + i for i, pair in enumerate(pairs))
    splits = parts["pre_tokenizer"] or {}
    if not ranked or parts["normalizer"] or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level BPE model whose ids follow its merge order")
    return model


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` under the tokenizer ``model`` (a file's content).

    The ids equal those of encoding the whole text at once.  Null or empty
    text gives no ids.  All other columns are carried along except one named
    ``ids``.  An empty table gives an empty result.
    """
    tokenizer = _load(model)
    table, added = token_bytes(tokenizer), {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = ChunkEncoder(model, table, added)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = list(encoder.encode([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]

        return compute

    return add_text_columns(docs, [T.StructField("ids", T.ArrayType(T.IntegerType()))], start)


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes each token id stands for.

    Byte-level vocabularies write printable bytes as themselves and number
    the others from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    tokens = (tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size()))
    return [added[i] if i in added else bytes(byte_of[c] for c in t or "") for i, t in enumerate(tokens)]


class TextDecoder:
    """Turns token ids back into text, as the tokenizer's own decoder does with special tokens kept.

    ``table`` has the bytes of each id, so tasks need no tokenizer.
    """

    def __init__(self, table: list[bytes]):
        self.table = table

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.table[i] for i in ids]).decode(errors="replace")


def decode_ids(encoded: DataFrame, model: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the token ids in ``column`` stand for (none: empty)."""
    kept, table = encoded.drop("decoded"), token_bytes(_load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(table)
        for batch in batches:
            for piece in pieces(batch, column, PIECE_IDS):
                texts = pa.array([decoder.decode(ids.as_py() or []) for ids in piece.column(column)], pa.string())
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "decoded"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip_digests(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the comma-joined ids and of the decoded text."""
    table = token_bytes(_load(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = TextDecoder(table)
        decimal = [str(i) for i in range(len(decoder.table))]
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                own = ids.values.to_numpy().tolist() if ids.is_valid else []
                joined = ",".join([decimal[i] for i in own])
                rows.append((len(own), _sha256(joined), _sha256(decoder.decode(own))))
            counts, ids_sha256, decoded_sha256 = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha256, pa.string()),
                 pa.array(decoded_sha256, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
