"""Grouping near-duplicate documents with b-bit MinHash.

Texts are compared as sets of five-word shingles.  Each distinct set gets
384 minima: bands of six choose candidates, and the two lowest bits of every
minimum, packed into 96 bytes, estimate the similarity of a candidate pair by
counting equal bits, corrected for chance agreement.  Pairs that pass are
compared on their full sets.

A group of n copies never becomes n * n pairs.  First every set goes to one
of its buckets, twice to different ones, and is linked with one similar set
there, so that large groups grow together.  Only buckets that still hold
several components are searched for all pairs between these components, each
in the first bucket that it shares.  There the full sets are at hand, so that
only links which unite components leave the task, and never all pairs.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.llm.batches import add_text_columns, pieces
from valuelens.llm.components import add_links, relabel
from valuelens.llm.stored import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 64, 6
HASHES = BANDS * BAND_ROWS
LOW_BITS = 2
# Sets that take part in the last, full comparison get longer signatures.
LONG_HASHES = 2048
# The estimate may fall so many standard errors below the similarity asked for, so that no link is lost to it.
STANDARD_ERRORS = 5
# Where sets meet in one bucket each, it is dealt out over blocks of about so many rows.
CROWD_ROWS = 256
# Times that each set meets others in one bucket, before all pairs that are left are compared.
ROUNDS = 2
# Larger buckets are compared block by block.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1 << 21
_PIECE_BYTES = 1 << 20
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_EVEN_BITS = 0x5555555555555555
_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1 << 31, size=LONG_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(1 << 32, size=LONG_HASHES, dtype=np.uint32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


class WordHashes(dict):
    """Hashes of the words met so far."""

    LIMIT = 150_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a shorter text is one shingle."""
    found = (text or b"").translate(_LOWER).split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    if not len(hashes):
        return hashes
    width = min(SHINGLE_WORDS, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total += hashes[i : len(hashes) - width + 1 + i] * _WORD_FACTORS[i]
    return np.unique(_mix(total))


def _minima(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """The least value of each hash over each non-empty set, one column per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((hashes, len(sets)), np.uint32)
    for i in range(hashes):
        minima[i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], starts)
    return minima


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band of the first ``HASHES`` minima, one row per set."""
    keys = np.zeros((BANDS, minima.shape[1]), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]
    for row in minima[:HASHES].reshape(BANDS, BAND_ROWS, -1).transpose(1, 0, 2):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.T.view(np.int64)


def _pack(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 32 to a number, one row per set."""
    # The lowest bits of a linear hash depend on few input bits, so minima are mixed before they are cut.
    low = (_mix(minima.astype(np.uint64) + np.uint64(1)) & np.uint64(3)).reshape(-1, 32, minima.shape[1])
    shifts = np.arange(32, dtype=np.uint64) * np.uint64(LOW_BITS)
    return np.bitwise_or.reduce(low << shifts[None, :, None], axis=1).T.view(np.int64)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of each non-empty set, one row per set."""
    minima = _minima(sets, HASHES)
    return _band_keys(minima), _pack(minima)


def _rows(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """Rows of ``values`` where ``present``, null elsewhere."""
    ends = np.concatenate([[0], np.cumsum(present) * values.shape[1]]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).ravel()), mask=pa.array(~present))
    return lists


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """One number for each distinct set, null for empty ones."""
    return pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64())


def _add_from_sets(
    docs: DataFrame, schema: str, compute: Callable[[list[np.ndarray]], list[pa.Array]], max_bytes: int = _PIECE_BYTES
) -> DataFrame:
    def start() -> Callable[[pa.Array], list[pa.Array]]:
        words = WordHashes()
        return lambda texts: compute([shingle_set(t, words) for t in texts.cast(pa.binary()).to_pylist()])

    return add_text_columns(docs, T.StructType.fromDDL(schema).fields, start, max_bytes=max_bytes)


def add_nodes(docs: DataFrame) -> DataFrame:
    """Add ``node``, which identifies the text's shingle set (null: no words)."""
    return _add_from_sets(docs, "node bigint", lambda sets: [_nodes(sets)])


def add_signatures(docs: DataFrame) -> DataFrame:
    """Add ``node``, ``n_shingles``, ``bands`` and ``packed``."""

    def compute(sets: list[np.ndarray]) -> list[pa.Array]:
        sizes = np.array([len(s) for s in sets], np.int64)
        full = [s for s in sets if len(s)]
        keys, packed = signatures(full) if full else (np.empty((0, BANDS), np.int64), np.empty((0, 12), np.int64))
        return [_nodes(sets), pa.array(sizes), _rows(keys, sizes > 0), _rows(packed, sizes > 0)]

    return _add_from_sets(docs, "node bigint, n_shingles bigint, bands array<bigint>, packed array<bigint>", compute)


def add_long_signatures(sources: DataFrame) -> DataFrame:
    """``node, n_shingles, packed, bands, shingles`` of the given texts.

    These are signatures of ``LONG_HASHES``, shortened band keys and the full sets.
    """

    def compute(sets: list[np.ndarray]) -> list[pa.Array]:
        sizes = np.array([len(s) for s in sets], np.int64)
        minima = _minima(sets, LONG_HASHES) if sets else np.empty((LONG_HASHES, 0), np.uint32)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        shingles = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)))
        return [pa.array(sizes), _rows(_pack(minima), sizes > 0), _rows(_band_keys(minima).astype(np.int32), sizes > 0), shingles]

    # Long signatures outgrow short texts, so these go in smaller pieces.
    schema = "n_shingles bigint, packed array<bigint>, bands array<int>, shingles array<bigint>"
    return _add_from_sets(sources.select("node", "text"), schema, compute, _PIECE_BYTES // 8).drop("text")


def _least_matches(percent: int, hashes: int = HASHES) -> int:
    """Equal low-bit fields that a pair of the similarity asked for has at the very least."""
    by_chance = 1 / (1 << LOW_BITS)
    expected = by_chance + (1 - by_chance) * percent / 100
    return int(hashes * expected - STANDARD_ERRORS * (hashes * expected * (1 - expected)) ** 0.5)


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def confirm_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Partners of one ``a`` are dealt over many shares, and each share reads
    the text of ``a`` once, ahead of theirs.
    """
    spark = pairs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.select("a", "b", F.pmod(F.hash("b"), F.lit(shares)).alias("share"))
    firsts = dealt.select("a", "share").distinct().withColumn("b", F.lit(None).cast("bigint"))
    firsts = firsts.join(texts.withColumnRenamed("node", "a"), "a")
    seconds = dealt.join(texts.withColumnRenamed("node", "b"), "b")
    rows = firsts.select("a", "share", "b", "text").unionByName(seconds.select("a", "share", "b", "text"))
    ordered = rows.repartition("a", "share").sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = WordHashes(), np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for a, b, text in zip(*(batch.column(c) for c in ("a", "b", "text"))):
                own = shingle_set(text.as_py().encode(), words)
                if not b.is_valid:
                    first = own
                    continue
                if _similar(first, own, percent):
                    linked.append((a.as_py(), b.as_py()))
            columns = [pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return ordered.mapInArrow(run, "a bigint, b bigint")


def _numbers(batch: pa.Table, column: str) -> np.ndarray:
    """A column of lists of equal length as one row each."""
    return batch.column(column).combine_chunks().flatten().to_numpy().reshape(batch.num_rows, -1)


def _close_pairs(group: np.ndarray, batch: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of one group, but different components, that pass the estimate: two places and the equal low-bit fields."""
    root, size = (batch.column(c).to_numpy() for c in ("root", "n_shingles"))
    packed = _numbers(batch, "packed").view(np.uint64)
    hashes = packed.shape[1] * 32
    for step in range(1, len(group)):
        together = group[step:] == group[:-step]
        if not together.any():
            return
        left = np.flatnonzero(
            together & (root[step:] != root[:-step])
            & (100 * np.minimum(size[step:], size[:-step]) >= percent * np.maximum(size[step:], size[:-step]))
        )
        differs = packed[left] ^ packed[left + step]
        unequal = np.bitwise_count((differs | differs >> np.uint64(1)) & np.uint64(_EVEN_BITS)).sum(axis=1, dtype=np.int64)
        near = hashes - unequal >= _least_matches(percent, hashes)
        yield left[near], left[near] + step, hashes - unequal[near]


def _by_group(
    rows: DataFrame, columns: list[str], compare: Callable[[np.ndarray, pa.Table], np.ndarray]
) -> DataFrame:
    """Pairs ``a, b`` that ``compare`` finds in the rows of each group, given whole groups and their numbers."""
    ordered = rows.repartition(*columns).sortWithinPartitions(*columns, "node")

    def starts(table: pa.Table) -> np.ndarray:
        keys = np.column_stack([table.column(c).to_numpy() for c in columns])
        return np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])

    def found(table: pa.Table, new: np.ndarray) -> pa.RecordBatch:
        pairs = compare(np.cumsum(new), table)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if not held.num_rows:
                continue
            # The last group may go on in the next batch.
            new = starts(held)
            last = int(np.flatnonzero(new)[-1])
            if last:
                yield found(held.slice(0, last), new[:last])
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield found(held, starts(held))

    return ordered.mapInArrow(run, "a bigint, b bigint")


def _one_partner_each(members: DataFrame, bits: DataFrame, percent: int, seed: int) -> DataFrame:
    """For each set at most one that looks similar, from another component and one bucket that both are in.

    The bucket is the most crowded one, or with a ``seed`` other than 0 any
    that similar sets are likely to choose as well.  Of several partners that
    look similar enough the smallest is taken, so that groups become stars.
    """
    choice = F.struct(F.col("rows") if seed == 0 else F.lit(0), F.xxhash64("key", F.lit(seed)))
    chosen = members.groupBy("node", "root").agg(F.max_by(F.struct("key", "rows"), choice).alias("bucket"))
    block = F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col("bucket.rows") / CROWD_ROWS))
    rows = chosen.select("node", "root", "bucket.key", block.alias("block")).join(bits, "node")

    def compare(group: np.ndarray, batch: pa.Table) -> np.ndarray:
        node = batch.column("node").to_numpy()
        partner, best = np.full(len(node), -1), np.zeros(len(node), np.int64)
        # Equal fields that a pair of just the similarity asked for has on average.
        enough = HASHES * (1 + 3 * percent / 100) / 4
        for left, right, equal in _close_pairs(group, batch, percent):
            # Rows are in the order of nodes, and of partners that look similar enough later steps bring smaller ones.
            better = np.minimum(equal, enough) >= best[right]
            partner[right[better]], best[right[better]] = left[better], np.minimum(equal, enough)[better]
        some = np.flatnonzero(partner >= 0)
        return np.column_stack([node[partner[some]], node[some]])

    return _by_group(rows, ["key", "block"], compare)


def _top(above: dict[int, int], root: int) -> int:
    """The component that ``root`` is part of by now; paths are halved on the way."""
    while (higher := above.get(root, root)) != root:
        above[root] = above.get(higher, higher)
        root = higher
    return root


def links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between similar sets that unite all components which such links connect.

    ``members`` has ``key, node, root`` and ``sets`` is what ``add_long_signatures``
    gives; others are left out.  All pairs of a bucket that lie in different
    components are looked at, and those that pass the estimate are compared on
    their full sets, unless links found before have united their components.
    So a bucket gives fewer links than it has rows.  A large bucket is cut
    into blocks, and every two blocks meet once, so no task holds more than two.
    """
    here = members.select("key", "node", "root").join(sets.select("node", "n_shingles"), "node")
    crowds = here.groupBy("key").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.min("root").alias("low"), F.max("root").alias("high"),
    )
    dealt = here.join(crowds.filter("low != high").select("key", "blocks"), "key").withColumn("own", F.expr("pmod(hash(node), blocks)"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "root")

    def compare(group: np.ndarray, batch: pa.Table) -> np.ndarray:
        key, i, j, own, node, root, size = (
            batch.column(c).to_numpy() for c in ("key", "i", "j", "own", "node", "root", "n_shingles")
        )
        bands, shingles = _numbers(batch, "bands"), batch.column("shingles").combine_chunks().flatten().to_numpy()
        ends = np.cumsum(size)
        above, linked = {}, []
        for left, right, _ in _close_pairs(group, batch, percent):
            # The first bucket that two sets share speaks for the pair.
            first = (bands[left] == bands[right]).argmax(axis=1)
            mine = (bands[left, first] == key[left].astype(np.int32)) & ((i == j)[left] | (own[left] != own[right]))
            for a, b in zip(left[mine].tolist(), right[mine].tolist()):
                low, high = sorted((_top(above, int(root[a])), _top(above, int(root[b]))))
                if low != high and _similar(shingles[ends[a] - size[a] : ends[a]], shingles[ends[b] - size[b] : ends[b]], percent):
                    above[high] = low
                    linked.append((node[a], node[b]))
        return np.array(linked, np.int64).reshape(-1, 2)

    return _by_group(rows.join(sets, "node"), ["key", "i", "j"], compare)


def able_to_link(sources: DataFrame, percent: int) -> DataFrame:
    """The ``node`` of each set of which ``percent`` or more also occurs in other components.

    Other sets can have no link outside their component.  This spares pages
    with a common frame around text of their own from meeting one another.
    ``sources`` has ``node, root, text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for piece in pieces(batch, "text", _PIECE_BYTES):
                sets = [shingle_set(t, words) for t in piece.column("text").cast(pa.binary()).to_pylist()]
                sizes = [len(s) for s in sets]
                ids = [np.repeat(piece.column(c).to_numpy(), sizes) for c in ("node", "root")]
                columns = [*ids, np.repeat(sizes, sizes), np.concatenate(sets).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "root", "size", "shingle"])

    listed = sources.select("node", "root", "text").mapInArrow(run, "node bigint, root bigint, size bigint, shingle bigint")
    rows = stored(listed, "shingles")
    spread = rows.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    found = rows.join(spread.select("shingle"), "shingle").groupBy("node", "size").agg(F.count(F.lit(1)).alias("n"))
    return found.filter(F.col("n") * 100 >= F.col("size") * percent).select("node")


def link_near_duplicates(signed: DataFrame, texts: DataFrame, percent: int) -> DataFrame | None:
    """Components of similar sets as a forest ``node, root`` (see ``components``)."""
    sets = signed.filter("node IS NOT NULL").select("node", "bands").dropDuplicates(["node"])
    buckets = sets.select("node", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    # Written tables are shuffled anew for each join, so Spark can split the rows of a hot key.
    members = stored(buckets.join(stored(shared, "buckets"), "key"), "members")
    candidates = stored(members.select("node").distinct(), "candidates")
    bits = stored(
        signed.select("node", "n_shingles", "packed").join(candidates, "node", "left_semi").dropDuplicates(["node"]), "bits"
    )
    sources = stored(texts.join(candidates, "node", "left_semi").dropDuplicates(["node"]), "texts")

    forest, left = None, members.withColumn("root", F.col("node"))
    for seed in range(ROUNDS):
        pairs = stored(_one_partner_each(left, bits, percent, seed), "pairs")
        forest = add_links(forest, confirm_links(pairs, sources, percent))
        rooted = relabel(members.withColumn("root", F.col("node")), forest, "root")
        mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        left = stored(rooted.join(mixed.select("key"), "key", "left_semi"), "left")

    roots = left.select("node", "root").distinct()
    able = stored(able_to_link(sources.join(roots, "node"), percent), "able")
    sets = stored(add_long_signatures(sources.join(able, "node")), "sets")
    return add_links(forest, links_between_components(left, sets, percent))


def group_near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    Documents whose shingle sets have a similarity (intersection over union)
    of ``percent`` or more are linked; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it.

    Words are lower-cased (A-Z) and parted by ASCII white space.  Texts of
    fewer than five words are one shingle.  Null or empty texts, and rows
    without a ``doc_id``, are linked with nothing and kept.  Repeated rows
    share their component.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(add_signatures(texts).drop("text"), "signatures")
    with_text = add_nodes(texts).select("node", "text").filter("node IS NOT NULL")
    forest = link_near_duplicates(signed, with_text, percent)
    rows = signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("root"))
    rooted = stored(relabel(rows, forest, "root"), "rooted")
    groups = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return (
        rooted.join(groups.filter("n > 1").select("root", "first"), "root", "left")
        .withColumn("component_id", F.coalesce("first", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
