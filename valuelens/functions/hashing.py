"""Seeded, partition-independent pseudo-randomness derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2**53)


def seeded_hash(seed: int, purpose: str, *cols: Column | str) -> Column:
    """64-bit hash of the key columns, salted by a seed and a purpose string.

    The value depends only on the row's key, never on partitioning or row
    order, so a job rerun after a lost executor draws the same values.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def seeded_uniform(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) from :func:`seeded_hash` (53 random bits)."""
    return F.pmod(seeded_hash(seed, purpose, *cols), F.lit(2**53)).cast("double") / F.lit(_UNIT)
