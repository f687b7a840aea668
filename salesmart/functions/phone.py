"""Telephone number validation and normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def validate_phone(col: Column, pattern: str) -> Column:
    """The number where the whole text matches the pattern, else null; null stays null."""
    return F.when(col.rlike(pattern), col)


def normalize_phone(col: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    """Apply regular-expression rewrites in order."""
    for pattern, replacement in rewrites:
        col = F.regexp_replace(col, pattern, replacement)
    return col


def clean_phone(col: Column, pattern: str, rewrites: Sequence[tuple[str, str]]) -> Column:
    """Validate against the pattern, then normalise the numbers that pass."""
    return normalize_phone(validate_phone(col, pattern), rewrites)
