"""Removing lines that an earlier document already holds.

Only hashes travel: every line long enough to count becomes a row of a
128-bit key, its document and its position.  The rows are range-partitioned
by key and sorted by key, document and position, so the first occurrence of
each key is read off the stream.  A very common line is first divided into
as many shares as there are shuffle partitions; each share names its first
document, and only those go on to a second, final comparison.  The result is
one compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.text import WHITESPACE, input_columns, lower_ascii, text_or_empty, wide_hash

MIN_KEY_CHARS = 10
_KEY = ["key_a", "key_b"]


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(
        "doc_id", "version", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("position", "line")
    ).select("doc_id", "version", "position", F.btrim("line", F.lit(WHITESPACE)).alias("line"))
    return lines.filter(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "position", *wide_hash(lower_ascii(F.col("line")), "key")
    )


def _first_document(rows: DataFrame, partitions: int, keys: list[str]) -> DataFrame:
    """Add ``first_doc``: the smallest document among the rows with equal ``keys``.

    The range partitioning already brings equal keys together, so the window
    adds only the secondary sort, not another shuffle.
    """
    order = Window.partitionBy(*keys).orderBy("doc_id", "position")
    streamed = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.repartitionByRange(partitions, *keys).withColumn("first_doc", F.first("doc_id").over(streamed))


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per document that loses lines: ``doc_id, version, n_dropped, words``.

    ``words`` is a sparse bitmap: (word number, 64 bits) pairs in order, with
    all-zero words left out.  Bit ``p % 64`` of word ``p // 64`` is set when
    line ``p`` is dropped.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = _keyed_lines(docs, min_chars).withColumn("share", F.pmod(F.hash("doc_id"), F.lit(partitions)))
    in_share = _first_document(lines, partitions, [*_KEY, "share"])
    leads = in_share.filter(F.col("doc_id") == F.col("first_doc")).drop("first_doc")
    losers = in_share.filter(F.col("doc_id") > F.col("first_doc"))
    final = _first_document(leads, partitions, _KEY).filter(F.col("doc_id") > F.col("first_doc"))
    dropped = losers.select("doc_id", "version", "position").unionByName(
        final.select("doc_id", "version", "position")
    )
    return _to_bitmaps(dropped)


def _to_bitmaps(dropped: DataFrame) -> DataFrame:
    bit = F.expr("shiftleft(1L, position % 64)")
    words = dropped.groupBy("doc_id", "version", F.floor(F.col("position") / 64).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    return words.groupBy("doc_id", "version").agg(
        F.sum(F.bit_count("bits")).cast("bigint").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"),
    )


def _dense(words: Column) -> Column:
    """The sparse bitmap with its zero words put back, for constant-time lookup."""

    def with_gap(entry: Column, i: Column) -> Column:
        previous = F.when(i == 0, F.lit(-1)).otherwise(F.get(words, i - 1)["word"])
        gap = F.array_repeat(F.lit(0).cast("bigint"), (entry["word"] - previous - 1).cast("int"))
        return F.concat(gap, F.array(entry["bits"]))

    return F.flatten(F.transform(words, with_gap))


def keep_first_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Drop every line whose key stands in a document with a smaller id.

    Takes ``doc_id`` and ``text`` (other columns are carried along) and adds
    ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``.  A line's
    key is the line without surrounding white space and with A-Z lower-cased;
    keys under ``min_chars`` characters are never dropped.  All copies inside
    the smallest document stay.

    Null or empty text is one empty line.  Rows without a ``doc_id`` are
    returned unchanged and never count as holders of a line.  Rows that
    repeat a ``doc_id`` count as the same document, each keeping its own
    text.  An empty table gives an empty result.
    """
    own = ["_text", "_version", "_words", "n_lines", "n_dropped", "kept_text"]
    extra = [c for c in docs.columns if c not in own]
    version = F.xxhash64(text_or_empty())
    keys = input_columns(docs, "doc_id", "text").filter(F.col("doc_id").isNotNull())
    keys = keys.select("doc_id", version.alias("version"), text_or_empty().alias("text"))
    bitmaps = dropped_line_bitmaps(keys, min_chars).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_doc_version"), "n_dropped", F.col("words").alias("_words")
    ).alias("bitmaps")
    # Columns of the input may be named like those of the bitmaps.
    base = docs.select(*[F.col(f"`{c}`") for c in extra], version.alias("_version")).alias("docs")
    # Hash join: the small bitmaps are the build side, so the texts are never sorted.
    joined = base.join(
        bitmaps.hint("shuffle_hash"),
        (F.col("doc_id") == F.col("bitmaps._doc")) & (F.col("_version") == F.col("bitmaps._doc_version")),
        "left",
    )
    lines = F.split(text_or_empty(), "\n", -1)
    dense = _dense(F.col("_words"))
    out = joined.select(
        *[F.col(f"docs.`{c}`") for c in extra],
        (F.char_length(text_or_empty()) - F.char_length(F.replace(text_or_empty(), F.lit("\n"), F.lit(""))) + 1)
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("_words").isNotNull(), dense).alias("_words"),
    )
    kept = F.filter(
        lines,
        lambda line, i: F.coalesce(
            F.get(F.col("_words"), F.floor(i / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), i % 64)), F.lit(0)
        )
        == 0,
    )
    return out.select(
        *[F.col(f"`{c}`") for c in extra],
        "n_lines",
        "n_dropped",
        F.when(F.col("_words").isNull(), text_or_empty()).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
    )
