"""Record linkage: against comparing all pairs, and with one person registered very often."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators import linkage
from salesmart.operators.linkage import MARGIN, Evidence, link_records
from salesmart.plans.people import link_same_people

USER = "user_uuid string, first_name string, last_name string, date_of_birth string, address string, phone_number string, email_address string, company string"


def by_comparing_all(rows, against):
    """Components of all pairs whose shared values are rare enough, worked out pair by pair."""
    n = len({values for _, values in rows})
    common = [Counter(column) for column in zip(*{values for _, values in rows})]
    bits = lambda i, value: math.log2(n / common[i][value])
    first = {key: key for key, _ in rows}

    def root(key):
        while first[key] != key:
            key = first[key]
        return key

    for (a, one), (b, other) in itertools.combinations(rows, 2):
        both = [(i, x, y) for i, (x, y) in enumerate(zip(one, other)) if x is not None and y is not None]
        score = sum(bits(i, x) if x == y else -against[i] for i, x, y in both)
        alike = one == other and sum(bits(i, x) for i, x in enumerate(one) if x is not None) >= math.log2(n)
        if alike or (one != other and score >= math.log2(n) + MARGIN):
            high, low = sorted((root(a), root(b)), reverse=True)
            first[high] = low
    return {key: root(key) for key in first}


def test_links_equal_those_of_comparing_all_pairs(spark):
    r = random.Random(6)
    people = [tuple(f"{c}{r.randrange(size)}" for c, size in (("n", 12), ("d", 300), ("a", 400), ("p", 200))) for _ in range(300)]
    rows = []
    for person in people + r.choices(people, k=80):
        values = [v if r.random() > 0.08 else r.choice([None, v + "x"]) for v in person]
        rows.append((f"k{len(rows):04d}", tuple(values)))
    df = spark.createDataFrame([(k, *v) for k, v in rows], "key string, n string, d string, a string, p string")
    found = link_records(df, "key", [Evidence(F.col("n"), 4), Evidence(F.col("d"), 3), Evidence(F.col("a")), Evidence(F.col("p"))])
    expected = by_comparing_all(rows, [4, 3, 1, 1])
    assert dict(map(tuple, found.collect())) == expected
    assert len(set(expected.values())) < 340


def test_one_person_with_very_many_keys_and_people_who_share_a_home(spark):
    """Names, homes and addresses are made up for this test."""
    ann = ("Ann", "Lee", "1970-01-01", "1 High Road", None, None, "Firm")
    others = [(f"First{i}", f"Last{i % 40}", f"19{i % 60 + 40}-0{i % 9 + 1}-11", f"{i} Low Road", f"0{i:09d}", f"{i}@post.example", None)
              for i in range(400)]
    twins = [("Tom", "Hale", "1990-05-05", "7 Mill Lane", "0777", None, None), ("Zoe", "Hale", "1990-05-05", "7 Mill Lane", "0777", None, None)]
    rows = [*[ann] * 200, *others, *twins, (" LEE", "ann", "1970-01-02", "1 High Road", None, None, None), (None,) * 7, (None,) * 7]
    df = spark.createDataFrame([(f"k{i:03d}", *r) for i, r in enumerate(rows)], USER).withColumn(
        "date_of_birth", F.col("date_of_birth").cast("date"))
    found = dict(map(tuple, link_same_people(df).collect()))
    assert len(found) == len(rows)
    assert {found[f"k{i:03d}"] for i in [*range(200), 602]} == {"k000"}
    alone = [f"k{i:03d}" for i in [*range(200, 602), 603, 604]]
    assert [found[k] for k in alone] == alone
    assert link_same_people(df.limit(0)).count() == 0


def test_rows_are_compared_under_short_numbers(spark, monkeypatch):
    types, save = {}, linkage._saved

    def saved(df, purpose):
        types[purpose] = dict(df.dtypes).get("id")
        return save(df, purpose)

    monkeypatch.setattr(linkage, "_saved", saved)
    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y")], "key string, v string")
    assert dict(map(tuple, link_records(df, "key", [Evidence(F.col("v"))]).collect())) == {"a": "a", "b": "a", "c": "c"}
    assert types["linkage-blocks"] == types["linkage-profiles"] == "bigint"
