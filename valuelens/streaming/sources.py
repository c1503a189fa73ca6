"""Reading the purchase log as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.sources.purchases import PURCHASE_SCHEMA


def purchase_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases as they land in ``landing_dir`` (files are taken oldest first)."""
    reader = spark.readStream.schema(PURCHASE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)
