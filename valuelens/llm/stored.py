"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from valuelens.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows below the shared folder and read them again.

    Like a checkpoint this cuts the lineage and survives lost executors.  As
    Spark also knows the size of a written table, it broadcasts small ones
    in later joins without shuffling either side.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
