"""Product weights: free text to kilograms, and kilograms to shipping bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.parsing import fail_unparsed

# An optional pack count "N x ", a number, an optional unit, then stray spaces or dots.
WEIGHT_TEXT = r"\A(?:(\d+) x )?(\d*\.?\d+) *([a-z]*)[ .]*\z"


def weight_to_kg(
    col: Column,
    unit_factors: Mapping[str, Decimal],
    type_name: str = "decimal(18,6)",
    errors: str = "raise",
) -> Column:
    """Kilograms = pack count x amount x unit factor; a missing unit means kilograms.

    Text of another shape, or an unknown unit, fails the job (or gives null with
    ``errors='null'``).
    """
    count = F.coalesce(F.nullif(F.regexp_extract(col, WEIGHT_TEXT, 1), F.lit("")).try_cast("decimal(10,0)"),
                       F.lit(Decimal(1)))
    amount = F.regexp_extract(col, WEIGHT_TEXT, 2).try_cast("decimal(18,6)")
    unit = F.regexp_extract(col, WEIGHT_TEXT, 3)
    factor = F.when(unit == F.lit(""), F.lit(Decimal(1)))
    for name, value in unit_factors.items():
        factor = factor.when(unit == F.lit(name), F.lit(value))
    kilograms = F.when(col.rlike(WEIGHT_TEXT), (count * amount * factor).cast(type_name))
    return fail_unparsed(col, kilograms, "weight", errors)


def weight_class(col: Column, classes: Sequence[tuple[str, Decimal | None]]) -> Column:
    """Band a weight: each band starts at its lower bound; null stays null."""
    expr = None
    for i, (label, _lower) in enumerate(classes):
        upper = classes[i + 1][1] if i + 1 < len(classes) else None
        cond = col < F.lit(upper) if upper is not None else col.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
