"""The six cleaning jobs: one raw table in, one publishable table out, as a lazy plan.

Junk rows are always filtered before any strict parse, so only text that survives the
filters can stop the job. Strict parses raise when their column is computed, which for a
published table is at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    clean_phone,
    fail_unparsed,
    flatten_address,
    luhn_valid,
    parse_decimal_strict,
    parse_integer_strict,
    parse_mixed_dates,
    parse_number_lenient,
    recode,
    strip_characters,
    text_to_bool,
    weight_class,
    weight_to_kg,
)
from salesmart.functions.text import strip_leading_zeros as without_leading_zeros
from salesmart.operators.rows import dedup_rows, filter_allowlist, filter_denylist
from salesmart.plans import rules
from salesmart.plans.schemas import (
    CARD_COLUMNS,
    DATE_COLUMNS,
    PRODUCT_COLUMNS,
    STORE_COLUMNS,
    USER_COLUMNS,
)


def user_rows_kept(raw: DataFrame) -> DataFrame:
    """Users after the row rules: country code GGB fixed, then junk country codes dropped."""
    fixed = raw.withColumn("country_code", recode(F.col("country_code"), rules.COUNTRY_CODE_FIXES))
    return filter_denylist(fixed, "country_code", pattern=rules.JUNK_TOKEN_PATTERN)


def clean_users(raw: DataFrame, errors: str = "raise", keep_index: bool = False) -> DataFrame:
    """Legacy users: junk rows dropped, dates parsed, addresses and phones tidied, keys lower-cased.

    Every surviving row is kept, including repeated user keys.
    """
    kept = user_rows_kept(raw)
    out = kept.withColumns({
        "date_of_birth": parse_mixed_dates(F.col("date_of_birth"), rules.DATE_FORMATS, errors),
        "join_date": parse_mixed_dates(F.col("join_date"), rules.DATE_FORMATS, errors),
        "address": flatten_address(F.col("address")),
        "phone_number": clean_phone(F.col("phone_number"), rules.UK_PHONE_PATTERN, rules.PHONE_REWRITES),
        "user_uuid": F.lower(F.col("user_uuid")),
    })
    return out.select(*(["index"] if keep_index else []), *USER_COLUMNS)


def card_rows_kept(raw: DataFrame) -> DataFrame:
    """Card rows of a known provider; junk and repeated header rows have none."""
    return filter_allowlist(raw, "card_provider", rules.CARD_PROVIDERS)


def card_values(kept: DataFrame, errors: str = "raise", carry: tuple[str, ...] = (),
                strip_zeros: bool = False) -> DataFrame:
    """Cleaned card values of kept rows, before deduplication; ``carry`` columns pass through."""
    number = strip_characters(F.col("card_number"), r"\?")
    if strip_zeros:
        number = without_leading_zeros(number)
    return kept.select(
        *carry,
        number.alias("card_number"),
        luhn_valid(number).alias("valid_card_number"),
        F.col("expiry_date"),
        F.col("card_provider"),
        parse_mixed_dates(F.col("date_payment_confirmed"), rules.DATE_FORMATS, errors).alias("date_payment_confirmed"),
    )


def clean_cards(raw: DataFrame, errors: str = "raise", strip_leading_zeros: bool = False) -> DataFrame:
    """Card rows from the PDF: junk dropped, ``?`` marks stripped, Luhn flagged, copies merged.

    Numbers stay digit strings so leading zeros and 19-digit numbers survive. Copies are
    merged after cleaning, so ``?123`` and ``123`` with equal other fields become one row.
    ``strip_leading_zeros`` drops leading zeros, matching keys of a system that stored the
    numbers as integers (use it on the fact's card numbers too).
    """
    values = card_values(card_rows_kept(raw), errors, strip_zeros=strip_leading_zeros)
    return dedup_rows(values).select(*CARD_COLUMNS)


def store_rows_kept(raw: DataFrame) -> DataFrame:
    """Store records whose ``lat`` is not junk; a null ``lat`` marks a real record."""
    return filter_denylist(raw, "lat", pattern=rules.JUNK_TOKEN_PATTERN)


def clean_stores(raw: DataFrame, errors: str = "raise", keep_index: bool = False) -> DataFrame:
    """Store records: junk dropped, coordinates and staff counts parsed, continents fixed."""
    kept = store_rows_kept(raw)
    out = kept.withColumns({
        "address": flatten_address(F.col("address")),
        "longitude": parse_number_lenient(F.col("longitude"), "float"),
        "latitude": parse_number_lenient(F.col("latitude"), "float"),
        "staff_numbers": parse_integer_strict(strip_characters(F.col("staff_numbers"), "[A-Za-z]"),
                                              "smallint", errors),
        "opening_date": parse_mixed_dates(F.col("opening_date"), rules.DATE_FORMATS, errors),
        "continent": recode(F.col("continent"), rules.CONTINENT_FIXES),
    })
    return out.select(*(["index"] if keep_index else []), *STORE_COLUMNS)


PRODUCT_VALUE_COLUMNS = ["product_name", "product_price", "weight", "category", "EAN", "date_added",
                         "uuid", "removed", "product_code"]


def product_rows_kept(raw: DataFrame) -> DataFrame:
    """Product rows that are not empty and belong to a known category.

    A row empty in every column has no category, so the category rule alone drops it;
    leaving out the separate all-null test lets a report read only the columns it uses.
    """
    return filter_allowlist(raw, "category", rules.PRODUCT_CATEGORIES)


def clean_products(raw: DataFrame, errors: str = "raise", strip_leading_zeros: bool = False,
                   keep_index: bool = False) -> DataFrame:
    """Product CSV rows: empty and junk rows dropped, weights in kg, prices in decimal, bands added.

    The EAN stays text as given; ``strip_leading_zeros`` drops its leading zeros, as a
    system storing EANs as integers would.
    """
    kept = product_rows_kept(raw)
    if strip_leading_zeros:
        kept = kept.withColumn("EAN", without_leading_zeros(F.col("EAN")))
    weight = weight_to_kg(F.col("weight"), rules.WEIGHT_UNIT_FACTORS, rules.WEIGHT_TYPE, errors)
    out = kept.withColumns({
        "product_price": parse_decimal_strict(strip_characters(F.col("product_price"), "£"),
                                              rules.PRICE_TYPE, errors),
        "weight": weight,
        "date_added": parse_mixed_dates(F.col("date_added"), rules.DATE_FORMATS, errors),
        "still_available": text_to_bool(F.col("removed"), rules.AVAILABLE_TOKEN),
    }).withColumn("weight_class", weight_class(F.col("weight"), rules.WEIGHT_CLASSES))
    return out.select(*(["_c0"] if keep_index else []), *PRODUCT_COLUMNS)


def clean_orders(raw: DataFrame, keep_index: bool = False, strip_leading_zeros: bool = False) -> DataFrame:
    """The orders fact: leftover columns dropped, keys lower-cased, Luhn flagged, quantity typed.

    No row is filtered; repeated rows stay repeated.
    """
    quantity = F.col("product_quantity")
    small = F.when(quantity.between(-32768, 32767), quantity.cast("smallint"))
    card = without_leading_zeros(F.col("card_number")) if strip_leading_zeros else F.col("card_number")
    return raw.select(
        *(["index"] if keep_index else []),
        F.lower(F.col("date_uuid")).alias("date_uuid"),
        F.lower(F.col("user_uuid")).alias("user_uuid"),
        card.alias("card_number"),
        luhn_valid(F.col("card_number")).alias("valid_card_number"),
        F.col("store_code"),
        F.col("product_code"),
        fail_unparsed(quantity, small, "smallint").alias("product_quantity"),
    )


def date_rows_kept(raw: DataFrame) -> DataFrame:
    """Date records of a known time period; junk and NULL rows have none."""
    return filter_allowlist(raw, "time_period", rules.TIME_PERIODS)


def date_values(kept: DataFrame, errors: str = "raise", carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed date values of kept rows, before deduplication; ``carry`` columns pass through."""
    return kept.select(
        *carry,
        F.col("timestamp"),
        parse_integer_strict(F.col("month"), "int", errors).alias("month"),
        parse_integer_strict(F.col("year"), "int", errors).alias("year"),
        parse_integer_strict(F.col("day"), "int", errors).alias("day"),
        F.col("time_period"),
        F.lower(F.col("date_uuid")).alias("date_uuid"),
    )


def clean_date_times(raw: DataFrame, errors: str = "raise") -> DataFrame:
    """Date records: junk dropped, parts as integers (impossible dates kept), copies merged."""
    return dedup_rows(date_values(date_rows_kept(raw), errors)).select(*DATE_COLUMNS)
