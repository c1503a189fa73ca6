"""Which tokens of two tokenizers stand for the same stretch of text, and how common each link is.

Per piece of the corpus the tokens of all documents lie in flat Arrow arrays:
lists are flattened, each token keeps the number of its document, and running
sums of token sizes, counted from the document's start, give the byte at which
each token ends.  A hash join on document and end finds the places where both
tokenizers end a token; they cut the text into groups, within which every
token of one side is linked to every token of the other.  Each piece counts
its linked pairs per document, Spark adds the counts up, and the totals return
to the documents of each piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from valuelens.llm import bpe, marked_pieces
from valuelens.llm.piecewise import (
    ENTRY, PIECE, MarkedWords, WordEncoder, WordMemory, flat, join_pieces, list_array, plain_names, starts, write_pieces,
)

# Token ids as text.
DECIMAL = pa.array([str(i) for i in range(1 << 17)])
JOINED_TOKENS = 500_000
NUMBERS = T.ArrayType(T.IntegerType())
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_side(model: str) -> tuple[WordEncoder, list[bytes]]:
    """Encoder of the byte-level tokenizer, with special tokens' strings as plain text, and the bytes of each id."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    table = bpe.token_bytes(tokenizer)
    special = tokenizer.get_added_tokens_decoder()
    ranks = {token: i for i, token in enumerate(table) if i not in special}
    fast = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return WordEncoder(lambda text: fast.encode_to_numpy(text, disallowed_special=()), lambda word: tokenizer.encode(word, add_special_tokens=False).ids, _sizes(table)), table


def marker_side(model: bytes) -> tuple[WordEncoder, list[bytes]]:
    """Encoder of the marker-based tokenizer, and the bytes of each id: its text with markers as spaces, or the one it names."""
    processor = marked_pieces.load(model)
    table = marked_pieces.piece_bytes(processor)
    return marked_pieces.word_encoder(processor), table


def _sizes(table: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, table), np.int64, len(table))


@dataclass
class Tokens:
    """The tokens of a piece's documents on one side, in order."""

    ids: np.ndarray
    per_document: np.ndarray
    sizes: np.ndarray
    table: pa.Array

    def texts(self) -> pa.Array:
        """Each document's tokens joined."""
        spelled = pc.take(self.table, pa.array(self.ids))
        lists = pa.ListArray.from_arrays(pa.array(starts(self.per_document), pa.int32()), spelled)
        return pc.binary_join(lists, b"")

    def only(self, documents: np.ndarray) -> Tokens:
        """Without the tokens of the documents that are not marked."""
        kept = np.repeat(documents, self.per_document)
        return Tokens(self.ids[kept], np.where(documents, self.per_document, 0), self.sizes, self.table)

    def ends(self) -> pa.Table:
        """Where every token ends, as its document and the bytes from the document's start, and its place."""
        lists = list_array(self.ids, self.per_document)
        document, token = pc.list_parent_indices(lists), pc.list_flatten(lists)
        total = pc.cumulative_sum(pc.take(pa.array(self.sizes), token))
        sums = np.concatenate([[0], total.to_numpy()])
        before = pc.take(pa.array(sums[starts(self.per_document)[:-1]]), document)
        key = pc.add(pc.multiply(document.cast(pa.int64()), 1 << 32), pc.subtract(total, before))
        return pa.table({"document_end": key, "place": np.arange(len(self.ids))})


class Tokenizers:
    """Turns the words of a piece into the tokens of several tokenizers."""

    def __init__(self, *sides: tuple[WordEncoder, list[bytes]]):
        self.memory = WordMemory([encoder for encoder, _ in sides])
        self.tables = [(_sizes(table), pa.array(table, pa.binary())) for _, table in sides]

    def tokens(self, words: MarkedWords) -> list[Tokens]:
        """The tokens of all documents, one result per tokenizer."""
        first = starts(words.counts)
        found = zip(self.memory.ids(words), self.tables)
        return [Tokens(ids, np.diff(starts(per_word)[first]), *table) for (ids, per_word), table in found]


def _groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token on both sides, numbered through the piece."""
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    ends_a, ends_b = a.ends(), b.ends()
    first_a, first_b = starts(a.per_document), starts(b.per_document)
    # Documents are joined in blocks whose hash table fits the processor's cache.
    borders = [*np.flatnonzero(np.diff(first_a // JOINED_TOKENS)).tolist(), len(a.per_document)]
    for begin, end in zip([0, *borders], borders):
        own_a = ends_a.slice(first_a[begin], first_a[end] - first_a[begin])
        own_b = ends_b.slice(first_b[begin], first_b[end] - first_b[begin])
        shared = own_a.join(own_b, "document_end", join_type="inner", right_suffix="_b", use_threads=False)
        last_a[shared.column("place").to_numpy()] = 1
        last_b[shared.column("place_b").to_numpy()] = 1
    return np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b


def _links(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Number of links per document and id pair, sorted, with the pair's place in the array of distinct pairs.

    Most groups are one token on each side.  In the others, repeats of a token
    are counted before the sides are joined.
    """
    n = int(group_a[-1]) + 1 if len(group_a) else 0
    single = (np.bincount(group_a, minlength=n) == 1) & (np.bincount(group_b, minlength=n) == 1)
    document = np.zeros(n, np.int64)
    document[group_a] = np.repeat(np.arange(len(a.per_document)), a.per_document)
    sides = []
    for tokens, group in ((a, group_a), (b, group_b)):
        others = ~single[group]
        key = (group[others] << 32) | tokens.ids[others]
        counted = pa.table({"key": key}).group_by("key", use_threads=False).aggregate([([], "count_all")])
        keys = counted.column("key").to_numpy()
        sides.append(pa.table({"group": keys >> 32, "id": keys & 0xFFFFFFFF, "times": counted.column("count_all")}))
    several = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    column = {name: several.column(name).to_numpy() for name in several.column_names}
    ones = a.ids[single[group_a]].astype(np.int64) << 32 | b.ids[single[group_b]]
    pairs = pa.array(np.concatenate([ones, column["id"] << 32 | column["id_b"]])).dictionary_encode()
    where = np.concatenate([document[single], document[column["group"]]])
    links = np.concatenate([np.ones(len(ones), np.int64), column["times"] * column["times_b"]])
    both = pa.table({"key": where << 32 | pairs.indices.to_numpy(), "links": links})
    return both.group_by("key", use_threads=False).aggregate([("links", "sum")]).sort_by("key"), pairs.dictionary.to_numpy()


def group_text(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    n = int(group_a[-1]) + 1 if len(group_a) else 0
    halves = [
        pc.binary_join(pa.ListArray.from_arrays(pa.array(starts(np.bincount(group, minlength=n)), pa.int32()),
                                                pc.take(DECIMAL, pa.array(tokens.ids))), ",")
        for tokens, group in ((a, group_a), (b, group_b))
    ]
    firsts = np.searchsorted(starts(np.bincount(group_a, minlength=n)), starts(a.per_document))
    groups = pc.binary_join_element_wise(*halves, "|")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), groups), ";")


def align_tokens(docs: DataFrame, byte_model: str, marker_model: bytes) -> DataFrame:
    """Align the tokens of every ``text`` under a byte-level and a marker-based tokenizer.

    The models are file contents (``bpe.read_model``, ``marked_pieces.read_model``).
    The byte-level one encodes the text with a space in front, as the other
    adds one itself.  Adds the number of tokens ``n_a`` and ``n_b``, of groups
    and of links; ``groups_sha256`` over :func:`group_text`; ``count_sum``, over
    all links the number of rows of ``docs`` that hold their id pair linked; and
    ``n_best``, the links whose count is the highest that their byte-level
    token has.  ``text`` itself is left out.

    Texts that are null, empty or not spelled alike by both (a text with the
    marker character itself) have no tokens: zeros and an empty string.
    Repeated rows count each, an empty table gives an empty result, and other
    columns are kept unless they have the name of an added one.
    """
    result = [*MEASURES, "groups_sha256", "n_best", "count_sum"]
    others = [c for c in docs.columns if c not in ("text", *result)]
    measures = [T.StructField(name, T.LongType()) for name in MEASURES]
    added = [*measures, T.StructField("groups_sha256", T.StringType()), T.StructField("_pairs", NUMBERS), T.StructField("_times", NUMBERS)]
    entry = [T.StructField("_a", T.IntegerType()), T.StructField("_b", T.IntegerType()), T.StructField("_held", T.LongType())]

    def start() -> Callable[[pa.Array], tuple[list[pa.Array], list[pa.Array]]]:
        tokenizers = Tokenizers(byte_side(byte_model), marker_side(marker_model))

        def compute(texts: pa.Array) -> tuple[list[pa.Array], list[pa.Array]]:
            words = MarkedWords(texts)
            a, b = tokenizers.tokens(words)
            alike = pc.and_(pc.equal(a.texts(), words.texts), pc.equal(b.texts(), words.texts)).to_numpy(zero_copy_only=False)
            a, b = a.only(alike), b.only(alike)
            group_a, group_b = _groups(a, b)
            links, pairs = _links(a, b, group_a, group_b)
            keys, times = (links.column(c).to_numpy() for c in ("key", "links_sum"))
            document, codes = keys >> 32, keys & 0xFFFFFFFF
            per_document = np.bincount(document, minlength=len(texts))
            n_groups = _distinct_per_document(group_a, a.per_document)
            n_links = np.bincount(document, times, minlength=len(texts)).astype(np.int64)
            digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in group_text(a, b, group_a, group_b).to_pylist()]
            return (
                [*map(pa.array, (a.per_document, b.per_document, n_groups, n_links)), pa.array(digests, pa.string()),
                 list_array(codes.astype(np.int32), per_document), list_array(times.astype(np.int32), per_document)],
                [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)),
                 pa.array(np.bincount(codes, minlength=len(pairs)))],
            )

        return compute

    documents, entries = write_pieces(plain_names(docs, others), added, entry, start, "token-links")
    totals = entries.groupBy("_a", "_b").agg(F.sum("_held").alias("_count"))
    # One row per token of the byte-level vocabulary, however large the corpus.
    highest = totals.groupBy("_a").agg(F.max("_count").alias("_highest"))
    rated = totals.join(F.broadcast(highest), "_a").select("_a", "_b", "_count", (F.col("_count") == F.col("_highest")).alias("_best"))
    known = entries.join(rated, ["_a", "_b"]).select(PIECE, ENTRY, "_count", "_best")

    def add_up(rows: pa.Table, own: pa.Table) -> list[pa.Array]:
        codes, per_document = flat(rows.column("_pairs"))
        times, _ = flat(rows.column("_times"))
        sums = []
        for column in ("_best", "_count"):
            weight = own.column(column).cast(pa.int64()).to_numpy()[codes] if own.num_rows else codes
            total = starts(weight * times.astype(np.int64))
            sums.append(pa.array(np.diff(total[starts(per_document)])))
        return sums

    sums = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    return join_pieces(documents, known, ["_pairs", "_times"], sums, add_up).toDF(*others, *result)


def _distinct_per_document(groups: np.ndarray, per_document: np.ndarray) -> np.ndarray:
    """How many groups each document has; groups never span documents."""
    edges = np.append(groups, groups[-1] + 1 if len(groups) else 0)
    return np.diff(edges[starts(per_document)])
