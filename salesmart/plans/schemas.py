"""Declared schemas of the raw sources and column orders of the published star."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


RAW_SCHEMAS: dict[str, StructType] = {
    "legacy_users": StructType(
        [StructField("index", LongType())]
        + _text("first_name", "last_name", "date_of_birth", "company", "email_address", "address",
                "country", "country_code", "phone_number", "join_date", "user_uuid")
    ),
    "card_details": StructType(
        _text("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
        + [StructField("page", IntegerType())]
    ),
    "store_details": StructType(
        [StructField("index", LongType())]
        + _text("address", "longitude", "lat", "latitude", "locality", "store_code", "staff_numbers",
                "opening_date", "store_type", "country_code", "continent")
    ),
    "product_details": StructType(
        [StructField("_c0", LongType())]
        + _text("product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
                "removed", "product_code")
    ),
    "orders_table": StructType(
        [StructField("index", LongType()), StructField("level_0", LongType())]
        + _text("date_uuid", "first_name", "last_name", "user_uuid", "card_number", "store_code",
                "product_code")
        + [StructField("unnamed_1", DoubleType()), StructField("product_quantity", LongType())]
    ),
    "date_details": StructType(_text("timestamp", "month", "year", "day", "time_period", "date_uuid")),
}

# Raw table name -> published table name.
PUBLISHED_NAMES = {
    "legacy_users": "dim_users",
    "card_details": "dim_card_details",
    "store_details": "dim_store_details",
    "product_details": "dim_products",
    "orders_table": "orders_table",
    "date_details": "dim_date_times",
}

USER_COLUMNS = ["first_name", "last_name", "date_of_birth", "company", "email_address", "address",
                "country", "country_code", "phone_number", "join_date", "user_uuid"]
CARD_COLUMNS = ["card_number", "valid_card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
STORE_COLUMNS = ["address", "longitude", "latitude", "locality", "store_code", "staff_numbers",
                 "opening_date", "store_type", "country_code", "continent"]
PRODUCT_COLUMNS = ["product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
                   "still_available", "product_code", "weight_class"]
ORDER_COLUMNS = ["date_uuid", "user_uuid", "card_number", "valid_card_number", "store_code",
                 "product_code", "product_quantity"]
DATE_COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]

# Dimension table -> its primary key; the fact's foreign keys use the same names.
DIMENSION_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
