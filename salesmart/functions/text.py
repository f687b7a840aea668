"""Text clean-up functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_characters(col: Column, pattern: str) -> Column:
    """Delete every match of a regular expression, such as stray letters or currency signs."""
    return F.regexp_replace(col, pattern, "")


def flatten_address(col: Column, separator: str = ", ") -> Column:
    """Join the lines of a multi-line address with a separator."""
    return F.regexp_replace(col, "\n", separator)


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in a mapping; other values, and nulls, pass through."""
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == F.lit(old), F.lit(new)) if expr is None
                else expr.when(col == F.lit(old), F.lit(new)))
    return expr.otherwise(col)


def is_token(col: Column, pattern: str) -> Column:
    """True where the whole value matches a token pattern; null stays null."""
    return col.rlike(pattern)


def text_to_bool(col: Column, true_token: str) -> Column:
    """True when the text equals the token exactly, false for other text, null for null."""
    return col == F.lit(true_token)


def strip_leading_zeros(col: Column) -> Column:
    """Digit text without leading zeros (one zero is kept for an all-zero value), as if read as a number."""
    return F.regexp_replace(col, r"^0+(?=\d)", "")
