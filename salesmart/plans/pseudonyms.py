"""The star for readers who may not see personal data: users and cards under keyed hashes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.star import Star

BLOCK = 64


def _pads(spark: SparkSession, secret: str) -> Column:
    """The two padded keys of HMAC-SHA-256, as a subquery: literals would show the secret in plans and event logs."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    row = (bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))
    return spark.createDataFrame([row], "inner binary, outer binary").select(F.struct("inner", "outer")).scalar()


def pseudonym(value: Column, pads: Column) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal; null for null."""
    inner = F.unhex(F.sha2(F.concat(pads["inner"], F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(pads["outer"], inner), 256)


def pseudonymised_star(spark: SparkSession, star: Star, secret: str) -> dict[str, DataFrame]:
    """All six tables by published name, with ``user_key`` and ``card_key`` in place of user and card numbers.

    Of users only country and join date remain, of cards only the provider and whether
    the number is valid. The same secret always gives the same keys.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    pads = _pads(spark, secret)
    user_key = pseudonym(F.col("user_uuid"), pads).alias("user_key")
    card_key = pseudonym(F.col("card_number"), pads).alias("card_key")
    return star.as_published() | {
        "dim_users": star.users.select(user_key, "country_code", "join_date"),
        "dim_card_details": star.cards.select(card_key, "valid_card_number", "card_provider"),
        "orders_table": star.orders.select("date_uuid", user_key, card_key, "valid_card_number", "store_code",
                                           "product_code", "product_quantity"),
    }
