"""Preparing a corpus for language-model training, from raw documents to tokens.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it left and returns them with its own decisions applied; ``run``
writes every step's result below the shared folder and reads it again, so a
lost executor never costs more than one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from valuelens.llm.jobs import default_tokenizer
from valuelens.llm.stored import stored
from valuelens.session import fresh_dir
from valuelens.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, out of reach of the operators' own names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_row"))


def _unpacked(docs: DataFrame, columns: list[str], text: Column, *added: Column) -> DataFrame:
    """The ``columns`` that ``_packed`` was given, with a new text and its length in ``n_chars`` if there is one."""
    values = {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in columns:
        kind = docs.schema["_row"].dataType["n_chars"].dataType
        values["n_chars"] = F.when(text.eqNullSafe(F.col("text")), F.col("_row.n_chars")).otherwise(F.char_length(text)).cast(kind)
    return docs.select(*[values.get(c, F.col(f"_row.`{c}`")).alias(c) for c in columns], *added)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking, learned from ``labels``, puts below its cut."""
    rated = quality.rate_quality(_packed(docs), read_table(spark, data_dir, "labels"))
    return _unpacked(rated.filter("predicted = 1"), docs.columns, F.col("text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out every line that a document with a smaller id holds already."""
    return _unpacked(line_dedup.keep_first_lines(_packed(docs)), docs.columns, F.col("kept_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Ids may repeat, so rows go by id and text.  Rows that share both are
    copies too, and any one of them stays.  Rows without an id or words stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    groups = near_duplicates.group_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    keys = groups.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id.doc_id", "doc_id.hash")
    copies = keys.agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("NOT kept OR n > 1")
    copies = copies.select(F.col("doc_id").alias("id"), "hash", "kept").checkpoint()

    rows, same = _packed(docs), (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    left = rows.join(copies.hint("shuffle_hash"), same, "left_anti")
    repeated = copies.filter("kept")
    if not repeated.isEmpty():
        again = rows.join(repeated, same, "left_semi").groupBy("doc_id", F.xxhash64("text"))
        one = again.agg(F.first(F.struct("text", "_row")).alias("one"))
        left = left.unionByName(one.select("doc_id", "one.text", "one._row"))
    return _unpacked(left, docs.columns, F.col("text"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` table out of the texts."""
    found = decontamination.find_contamination(_packed(docs), read_table(spark, data_dir, "benchmark"))
    return _unpacked(found, docs.columns, decontamination.text_without_spans())


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ``ids`` and their number; ``text`` becomes what the tokens decode to.

    Encoded rows are written before they are decoded, so that each core keeps
    one Python worker with its batches in memory instead of two.
    """
    model = bpe.read_model(default_tokenizer())
    decoded = bpe.decode_ids(stored(bpe.encode_texts(_packed(docs), model), "encoded"), model)
    kept = [c for c in docs.columns if c not in ("ids", "n_tokens")]
    return _unpacked(decoded, kept, F.col("decoded"), F.col("ids"), F.size("ids").cast("bigint").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
