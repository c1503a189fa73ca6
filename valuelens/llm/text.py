"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    Pure ASCII text takes Spark's fast ``lower``; only text with other
    characters goes through ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def wide_hash(value: Column, prefix: str) -> list[Column]:
    """Two 64-bit hashes with different seeds, together a 128-bit identity of ``value``."""
    return [F.xxhash64(value).alias(f"{prefix}_a"), F.xxhash64(F.lit(7), value).alias(f"{prefix}_b")]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def input_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that other columns can never clash with working names."""
    return df.select(*[F.col(f"`{n}`") for n in names])
