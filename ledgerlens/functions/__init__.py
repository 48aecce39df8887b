"""Scalar Column helpers shared by every operator."""

from .labels import WHITESPACE, matches_any, month_name, normalize_label, normalized_set, strip_label
from .money import pct, round_amount, safe_sum, total, variance

__all__ = [
    "WHITESPACE",
    "matches_any",
    "month_name",
    "normalize_label",
    "normalized_set",
    "strip_label",
    "pct",
    "round_amount",
    "safe_sum",
    "total",
    "variance",
]
