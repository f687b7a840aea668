"""Column functions: each takes and returns a Column and stays inside Spark's generated code."""

from salesmart.functions.cards import luhn_valid
from salesmart.functions.parsing import (
    fail_unparsed,
    parse_decimal_strict,
    parse_integer_strict,
    parse_mixed_dates,
    parse_number_lenient,
)
from salesmart.functions.phone import clean_phone, normalize_phone, validate_phone
from salesmart.functions.text import (
    flatten_address,
    is_token,
    recode,
    strip_characters,
    strip_leading_zeros,
    text_to_bool,
)
from salesmart.functions.time import calendar_date, sale_moment, seconds_between
from salesmart.functions.uuids import canonical_uuid, uuid_form
from salesmart.functions.weights import weight_class, weight_to_kg

__all__ = [
    "calendar_date",
    "canonical_uuid",
    "clean_phone",
    "fail_unparsed",
    "flatten_address",
    "is_token",
    "luhn_valid",
    "normalize_phone",
    "parse_decimal_strict",
    "parse_integer_strict",
    "parse_mixed_dates",
    "parse_number_lenient",
    "recode",
    "sale_moment",
    "seconds_between",
    "strip_characters",
    "strip_leading_zeros",
    "text_to_bool",
    "uuid_form",
    "validate_phone",
    "weight_class",
    "weight_to_kg",
]
