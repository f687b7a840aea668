"""Parsing text into numbers and dates, strictly (bad text stops the job) or leniently."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
PLAIN_DECIMAL_TEXT = r"\A[+-]?\d+(\.\d+)?\z"


def fail_unparsed(raw: Column, parsed: Column, what: str, errors: str = "raise") -> Column:
    """``parsed``, failing the job where ``raw`` has text but ``parsed`` is null.

    With ``errors='null'`` such values become null instead. Nulls are never failures.
    """
    if errors == "null":
        return parsed
    if errors != "raise":
        raise ValueError(f"errors must be 'raise' or 'null', not {errors!r}")
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw.cast("string"), F.lit("'"))
    # The parsed expression appears once, keeping the generated code small.
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def parse_integer_strict(col: Column, type_name: str = "int", errors: str = "raise") -> Column:
    """Integer text (leading zeros and surrounding spaces ignored) to an integer type.

    ``try_cast`` accepts exactly optional sign and digits (no fraction or exponent) and
    yields null on overflow, so other text or an out-of-range value fails.
    """
    return fail_unparsed(col, col.try_cast(type_name), type_name, errors)


def parse_decimal_strict(col: Column, type_name: str, errors: str = "raise") -> Column:
    """Decimal text to a decimal type; other text fails."""
    parsed = F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast(type_name))
    return fail_unparsed(col, parsed, type_name, errors)


def parse_number_lenient(col: Column, type_name: str = "double") -> Column:
    """A plain decimal number (optional sign, digits, optional fraction) or null.

    The shape is checked first because Spark's own cast also accepts text such as
    ``1d`` or ``NaN``.
    """
    return F.when(col.rlike(PLAIN_DECIMAL_TEXT), col.try_cast(type_name))


def date_shape(fmt: str) -> str:
    """The whole-value pattern of a date format: four-digit year, month name, one- or two-digit month and day."""
    parts = {"yyyy": r"\d{4}", "MMMM": "[A-Za-z]+", "M": r"\d{1,2}", "d": r"\d{1,2}"}
    return r"\A" + re.sub("[A-Za-z]+", lambda m: parts[m[0]], fmt) + r"\z"


def parse_mixed_dates(col: Column, formats: Sequence[str], errors: str = "raise") -> Column:
    """Dates whose format varies by row: the first format that parses wins.

    The shape is checked first because Spark also reads longer numbers, such as day 016.
    """
    parsed = F.coalesce(*[F.when(col.rlike(date_shape(fmt)), F.try_to_date(col, fmt)) for fmt in formats])
    return fail_unparsed(col, parsed, "date", errors)
