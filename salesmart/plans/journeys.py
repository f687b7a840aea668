"""Cards that paid in two stores too far apart for the time between."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import seconds_between
from salesmart.plans.measures import agreed_values, with_dates
from salesmart.plans.star import Star

EARTH_KM = 6371.0
#: Kilometres an hour that no journey exceeds.
SPEED = 900.0


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the ``longitude`` and ``latitude`` of two rows."""
    at = lambda row, name: F.radians(F.col(f"{row}.{name}"))
    half = lambda name: F.pow(F.sin((at(b, name) - at(a, name)) / 2), F.lit(2.0))
    chord = half("latitude") + F.cos(at(a, "latitude")) * F.cos(at(b, "latitude")) * half("longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_card_journeys(star: Star, speed: float = SPEED) -> DataFrame:
    """Pairs of payments with one card whose distance is more than ``speed`` allows in the time between.

    No two places are further apart than half the globe, so only payments within the hours that
    this takes are compared: those in one stretch of so many hours or the next.
    """
    places = agreed_values(star.stores, "store_code", ["longitude", "latitude"]).where("longitude is not null and latitude is not null")
    places = places.select("store_code", F.col("longitude").cast("double"), F.col("latitude").cast("double"))
    paid = with_dates(star.orders.where("card_number is not null and store_code is not null"), star.dates, ["moment"]).where(
        "moment is not null").select("card_number", "store_code", "moment").distinct().join(places, "store_code")
    stretch = math.ceil(math.pi * EARTH_KM / speed * 3600) + 1
    paid = paid.withColumn("_stretch", F.floor(F.unix_seconds(F.col("moment").cast("timestamp")) / stretch))
    earlier = paid.withColumn("_stretch", F.explode(F.array("_stretch", F.col("_stretch") + 1))).alias("a")
    later = paid.alias("b")
    in_order = F.struct("a.moment", "a.store_code") < F.struct("b.moment", "b.store_code")
    gap, distance = seconds_between(F.col("a.moment"), F.col("b.moment")), distance_km("a", "b")
    same = (F.col("a.card_number") == F.col("b.card_number")) & (F.col("a._stretch") == F.col("b._stretch"))
    return earlier.join(later, same & in_order & (distance > gap * speed / 3600)).select(
        "a.card_number", F.col("a.moment").alias("first_moment"), F.col("a.store_code").alias("first_store_code"),
        F.col("b.moment").alias("second_moment"), F.col("b.store_code").alias("second_store_code"),
        distance.alias("distance_km"), gap.alias("gap_seconds"))
