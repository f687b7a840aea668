"""People registered under several user keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.linkage import Evidence, link_records


def _tidy(column: str) -> Column:
    """Text without case and outer white space; null if nothing is left."""
    return F.nullif(F.trim(F.lower(column)), F.lit(""))


def link_same_people(users: DataFrame) -> DataFrame:
    """Every ``user_uuid`` with ``person_id``, the smallest key of the same person.

    ``users`` has one row per key, with the columns of the users dimension. People are told by
    their names, in either order, date of birth, contact details and employer. Slips of one letter
    and of one day aren't held against anyone, nor are missing details; a new address, phone
    number, e-mail address or employer hardly is. Another name tells relatives in one home apart.
    """
    names = F.array_sort(F.array(_tidy("first_name"), _tidy("last_name")))
    one_letter = lambda a, b: F.levenshtein(a, b, 1) >= 0
    one_day = lambda a, b: F.abs(F.datediff(a.cast("date"), b.cast("date"))) <= 1
    linked = link_records(users, "user_uuid", [
        Evidence(names[0], 25, one_letter), Evidence(names[1], 25, one_letter), Evidence(F.col("date_of_birth"), 5, one_day),
        Evidence(_tidy("address")), Evidence(_tidy("phone_number")), Evidence(_tidy("email_address")), Evidence(_tidy("company"))])
    return linked.withColumnRenamed("component", "person_id")
