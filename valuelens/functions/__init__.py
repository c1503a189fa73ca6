"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from valuelens.functions.dates import (
    add_months,
    month_start,
    ntz_literal,
    whole_days_between,
    window_start,
)
from valuelens.functions.hashing import seeded_hash, seeded_uniform
from valuelens.functions.labels import CHANNELS, REGIONS, canonical_label, normalise_spacing
from valuelens.functions.numeric import rank_bucket, round_half_even

__all__ = [
    "CHANNELS",
    "REGIONS",
    "add_months",
    "canonical_label",
    "month_start",
    "normalise_spacing",
    "ntz_literal",
    "rank_bucket",
    "round_half_even",
    "seeded_hash",
    "seeded_uniform",
    "whole_days_between",
    "window_start",
]
