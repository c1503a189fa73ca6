"""Cleaning of the clerk-typed region and channel labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical customer regions.
REGIONS = ("Southeast Asia", "East Asia", "South Asia")
# Canonical sign-up channels.
CHANNELS = ("Mobile App", "Web", "In-Store")


def normalise_spacing(col: Column | str) -> Column:
    """No-break spaces to spaces, outer white space trimmed, inner runs made one space."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, "\u00a0", " ")
    c = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(c, r"\s+", " ")


def canonical_label(col: Column | str, allowed: Sequence[str], default: str | None = None) -> Column:
    """Match a label to its canonical spelling ignoring case and spacing.

    Null, empty and unmatched labels give ``default``.  Idempotent: cleaning
    a cleaned label changes nothing.
    """
    key = F.lower(normalise_spacing(col))
    expr = None
    for name in allowed:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default).cast("string"))
