"""UUID text checks and canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.parsing import fail_unparsed

CANONICAL_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
#: 32 digits with at most one hyphen after any group of four but the last, optionally in one pair of braces.
_DIGITS = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
ANY_UUID = rf"\A(?:\{{{_DIGITS}\}}|{_DIGITS})\z"


def _unbraced_lower(col: Column) -> Column:
    return F.regexp_replace(F.lower(col), r"\A\{(.*)\}\z", "$1")


def canonical_uuid(col: Column, errors: str = "raise") -> Column:
    """Lower-case 8-4-4-4-12 UUID text from any casing, with or without braces or hyphens."""
    digits = F.regexp_replace(F.lower(col), "[{}-]", "")
    hyphenated = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return fail_unparsed(col, F.when(col.rlike(ANY_UUID), hyphenated), "uuid", errors)


def uuid_form(col: Column) -> Column:
    """``canonical``, ``fixable`` (canonical after lower-casing and removing braces), ``invalid`` or null."""
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(col.rlike(CANONICAL_UUID), F.lit("canonical"))
        .when(_unbraced_lower(col).rlike(CANONICAL_UUID), F.lit("fixable"))
        .otherwise(F.lit("invalid"))
    )
