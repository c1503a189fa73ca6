"""The corpus jobs: each applies one operator to a folder of tables and returns a row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import (
    alignment,
    bpe,
    decontamination,
    host_rules,
    line_dedup,
    marked_pieces,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    toxicity,
)
from valuelens.session import fresh_dir
from valuelens.sources.tables import read_table

SHARDS = 24


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def first_lines_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document before and after dropping those an earlier document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.keep_first_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24 with near-equal bytes, and its place in the shard."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.shard_documents(docs, SHARDS, fresh_dir(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its host pass."""
    judged = host_rules.judge_by_host(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_failure_rate", "host_rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, accounts and secrets."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")
    # The four kinds that need no context word.
    plain = ["email", "ip", "card", "phone"]
    counts = [personal_data.count_of(spans, kind).alias(f"n_{kind}") for kind in plain]
    base = F.filter(spans, lambda x: x["kind"].isin(plain))
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"),
        F.transform(spans, lambda x: x["score"]).alias("scores"),
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and checksums of every document encoded and decoded again.

    ``tokenizer`` is the path of a tokenizer file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    model = bpe.read_model(tokenizer or default_tokenizer())
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return bpe.round_trip_digests(encoded, model)


def marked_piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and checksums of every document in SentencePiece ids, and of the text they decode to.

    ``model_path`` is a model file; by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    model = marked_pieces.read_model(model_path or default_tokenizer("piece_bpe_32k.model"))
    encoded = marked_pieces.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return marked_pieces.round_trip_digests(encoded, model)


def token_alignment(spark: SparkSession, data_dir: str, byte_model: str | None = None, marker_model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a marker-based tokenizer match in every document, and how common the links are.

    The models are paths; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    models = (
        bpe.read_model(byte_model or default_tokenizer()),
        marked_pieces.read_model(marker_model or default_tokenizer("piece_bpe_32k.model")),
    )
    return alignment.align_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), *models)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document, the one that repeats most, and checksums of all runs and of the collapsed text."""
    runs = F.col("runs")

    def more(best: Column, run: Column) -> Column:
        # Exact comparison of length / period; of equal ones the earlier stays.
        better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(better, run).otherwise(best)

    listed = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("_best", F.aggregate(runs, F.lit(None).cast(periodic_runs.RUN), more))
    return found.select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"),
        F.col("_best.start").alias("start"), F.col("_best.length").alias("length"), F.col("_best.period").alias("period"),
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of the benchmark, and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    return found.select(
        "doc_id", "n_words",
        decontamination.n_hit_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return toxicity.rate_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, and whether it passes."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    return quality.rate_quality(docs, labels).select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one that stays."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that occur elsewhere too."""
    cleaned = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
