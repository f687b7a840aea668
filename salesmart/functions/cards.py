"""Payment card checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def luhn_valid(col: Column, reject_zero_check_digit: bool = False) -> Column:
    """True when the text is all digits and passes the Luhn checksum; null stays null.

    ``reject_zero_check_digit`` reproduces a stricter legacy rule under which every number
    whose check digit is 0 counts as invalid.
    """
    text = col.cast("string")
    valid = F.call_function("luhn_check", text)
    if reject_zero_check_digit:
        valid = valid & ~text.endswith("0")
    return valid
