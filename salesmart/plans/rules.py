"""Retail business rules: the value lists, patterns and limits the cleaning jobs apply.

Generic operators take these as arguments; only this module knows the retail values.
"""

from __future__ import annotations

from decimal import Decimal

# Card providers whose rows are real card records; anything else is junk or a header row.
CARD_PROVIDERS = (
    "Diners Club / Carte Blanche",
    "American Express",
    "JCB 16 digit",
    "JCB 15 digit",
    "Maestro",
    "Mastercard",
    "Discover",
    "VISA 19 digit",
    "VISA 16 digit",
    "VISA 13 digit",
)

# Product categories of the catalogue; other values mark junk rows.
PRODUCT_CATEGORIES = (
    "toys-and-games",
    "sports-and-leisure",
    "pets",
    "homeware",
    "health-and-beauty",
    "food-and-drink",
    "diy",
)

# Time-of-day bands of the date records; other values mark junk rows.
TIME_PERIODS = ("Evening", "Morning", "Midday", "Late_Hours")

# Junk rows carry the text NULL or a ten-character token of upper-case letters and digits.
JUNK_TOKEN_PATTERN = r"\A(NULL|[A-Z0-9]{10})\z"

# Country and continent codes that are known misspellings, with their corrections.
COUNTRY_CODE_FIXES = {"GGB": "GB"}
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}

# UK telephone numbers. At most one space or hyphen stands between parts; the first digit
# group may be in brackets, with or without the national 0.
_GAP = "[ -]?"
_NATIONAL = r"\(?0\(?"
_INTERNATIONAL = rf"(?:\+44|0044|01144){_GAP}(?:\(0\){_GAP})?\(?"
_DIGIT_GROUPS = ((5, 4), (5, 5), (4, 5), (4, 3, 3), (3, 3, 3), (3, 3, 4), (2, 4, 4))
_EXTENSION = rf"{_GAP}(?:x|ext\.?|#)\d{{3,4}}"
_PAIRED_BRACKETS = r"[^()]*(?:\([^()]*\)[^()]*)*"
_NUMBERS = "|".join(
    rf"\d{{{first}}}\)?" + "".join(rf"{_GAP}\d{{{n}}}" for n in others) for first, *others in _DIGIT_GROUPS)
UK_PHONE_PATTERN = rf"\A(?={_PAIRED_BRACKETS}\z)(?:{_NATIONAL}|{_INTERNATIONAL})(?:{_NUMBERS})(?:{_EXTENSION})?\z"

# Kept numbers drop a bracketed trunk 0, start with 0 instead of +44 or +49, and hold no
# brackets, hyphens or spaces.
PHONE_REWRITES = ((r"\(0\)", ""), (r"\+4[49]", "0"), (r"[() -]", ""))

# Date formats seen in the raw sources, tried in order (Spark datetime patterns).
DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "d MMMM yyyy")

# Weight units and their factor to kilograms; a missing unit means kilograms.
WEIGHT_UNIT_FACTORS = {
    "kg": Decimal("1"),
    "g": Decimal("0.001"),
    "ml": Decimal("0.001"),
    "oz": Decimal("0.0283"),
}

# Weight bands in kilograms: (label, lower bound inclusive); the last band is open.
WEIGHT_CLASSES = (
    ("Light", None),
    ("Mid_Sized", Decimal("2")),
    ("Heavy", Decimal("40")),
    ("Truck_Required", Decimal("140")),
)

# The availability flag's true value is spelt this way in the product source.
AVAILABLE_TOKEN = "Still_avaliable"

# The online channel's store type.
WEB_STORE_TYPE = "Web Portal"

# Declared text widths of the published star; other text columns are fitted to their data.
DECLARED_WIDTHS = {
    "first_name": 255,
    "last_name": 255,
    "locality": 255,
    "store_type": 255,
    "continent": 255,
    "weight_class": 14,
}

# Published decimal types: prices in pounds and pence, weights in kilograms.
PRICE_TYPE = "decimal(12,2)"
WEIGHT_TYPE = "decimal(18,6)"
SALES_TYPE = "decimal(38,2)"
