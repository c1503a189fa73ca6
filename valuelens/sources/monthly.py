"""Tables that grow by one as-of date after another and never change what they hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.sources.warehouse import path_exists


class DatedTable:
    """Rows below ``root`` by their DATE column ``as_of``; each date is added once.

    Spark moves a date's files in when its write commits, so a stopped write
    leaves nothing that readers see, and can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def dates(self) -> list[dt.date]:
        """The dates held, in order."""
        if not path_exists(self.spark, self.root):
            return []
        found = self.spark.read.parquet(self.root).select(F.col("as_of").cast("date")).distinct().collect()
        return sorted(r[0] for r in found)

    def add(self, rows: DataFrame, dates: list[dt.date]) -> None:
        """Write the rows of ``dates``, none of which may be held already."""
        held = set(self.dates()) & set(dates)
        if held:
            raise ValueError(f"{self.root} already holds {sorted(held)}")
        rows.filter(F.col("as_of").isin(dates)).write.mode("append").partitionBy("as_of").parquet(self.root)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root).withColumn("as_of", F.col("as_of").cast("date"))
