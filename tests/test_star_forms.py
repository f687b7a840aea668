"""Other published forms of the star: versions of users, pseudonyms, repaired keys, canonical UUIDs; and value ranks."""

from __future__ import annotations

import hashlib
import hmac
import itertools
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import canonical_uuid
from salesmart.operators.ordered import rows_below
from salesmart.plans import jobs, wide
from salesmart.plans.history import load_user_history
from salesmart.plans.pseudonyms import pseudonymised_star
from salesmart.plans.publish import star_checks
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.plans.star import RawTables, Star
from salesmart.sources.warehouse import Warehouse
from tests.conftest import data_dir

# A user made up for these tests.
USER = "12345678-1234-1234-1234-123456789abc"


def legacy_row(index, address, user=USER):
    return (index, "Ann", "Lee", "1970-01-01", "Firm", None, address, "Germany", "DE", None, "2001-02-03", user)


def batch(spark, *rows):
    return spark.createDataFrame([legacy_row(*r) for r in rows], RAW_SCHEMAS["legacy_users"])


def test_user_versions_do_not_depend_on_batches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "history"))
    first = batch(spark, (1, "A"), (3, "A"), (3, "A"), (7, "C", None))
    load_user_history(warehouse, first)
    load_user_history(warehouse, batch(spark, (5, "B"), (6, "B", USER.upper())))
    found = load_user_history(warehouse, first)
    columns = ["version", "from_index", "to_index", "address"]
    assert sorted(map(tuple, found.select(*columns).collect())) == [(1, 1, 5, "A"), (2, 5, None, "B")]
    # A late row splits a version that looked unbroken.
    found = load_user_history(warehouse, batch(spark, (2, "B")))
    assert sorted(map(tuple, found.select(*columns).collect())) == [
        (1, 1, 2, "A"), (2, 2, 3, "B"), (3, 3, 5, "A"), (4, 5, None, "B")]


def test_pseudonyms_are_keyed_hashes_and_plans_hide_the_secret(spark):
    secret = "made up for this test"
    star = Star.from_raw(RawTables.read(spark, data_dir("odd")))
    tables = pseudonymised_star(spark, star, secret)

    def keyed(value):
        return value and hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()

    for table, original, column, key in (("dim_users", star.users, "user_uuid", "user_key"),
                                         ("dim_card_details", star.cards, "card_number", "card_key"),
                                         ("orders_table", star.orders, "user_uuid", "user_key"),
                                         ("orders_table", star.orders, "card_number", "card_key")):
        expected = sorted(str(keyed(r[0])) for r in original.select(column).collect())
        assert sorted(str(r[0]) for r in tables[table].select(key).collect()) == expected
    plan = tables["orders_table"]._jdf.queryExecution().toString()
    pad = bytes(b ^ 0x36 for b in secret.encode())
    assert secret not in plan and pad.hex().upper() not in plan.upper()
    assert tables["dim_users"].columns == ["user_key", "country_code", "join_date"]


def test_repaired_star_has_no_violations_and_keeps_the_newest_row(spark, tmp_path):
    folder = data_dir("odd")
    warehouse = Warehouse(spark, str(tmp_path / "repaired"))
    jobs.publish_repaired_star(spark, folder, warehouse)
    checks = star_checks(Star.published(warehouse)).where("table_name <> 'orders_table' OR key_violations > 0").collect()
    assert len(checks) == 5 and not any(r.key_violations for r in checks)
    newest = (RawTables.read(spark, folder).store_details.where("lat IS NULL").groupBy("store_code")
              .agg(F.max_by("locality", "index").alias("locality")).where("store_code IS NOT NULL"))
    kept = warehouse.table("dim_store_details").select("store_code", "locality")
    assert sorted(map(str, newest.collect())) == sorted(map(str, kept.collect()))


def test_canonical_uuid_takes_hyphens_only_between_groups_of_four(spark):
    digits = USER.replace("-", "")
    good = [USER.upper(), digits, "{" + USER + "}", "-".join(digits[i:i + 4] for i in range(0, 32, 4))]
    bad = ["{" + USER, USER + "}", " " + USER, USER + "\n", USER + "-", USER.replace("-", "--", 1), digits[:3] + "-" + digits[3:]]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(canonical_uuid(F.col("v"), "null")).collect()]
    assert got == [USER] * len(good) + [None] * len(bad)


def test_rows_below_counts_smaller_values_of_the_group(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, 1, 1, 1, 2, 5, 8, 9])) for _ in range(300)]
    got = rows_below(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", ranges=5).collect()
    assert {(r.g, r.v): (r["rows"], r.below) for r in got} == {
        (g, v): (rows.count((g, v)), sum(1 for h, w in rows if h == g and w is not None and w < v))
        for g, v in set(rows) if v is not None}


def test_flat_table_joins_the_longest_details_last(spark):
    df = wide.sales_wide_table(Star.from_raw(RawTables(**{n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()})))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert re.findall(r"Join LeftOuter, \((\w+)#", plan) == ["product_code", "store_code", "user_uuid", "date_uuid", "card_number"]


def test_cube_counts_each_buyer_once_per_group_over_many_tasks(spark, monkeypatch):
    """Sales are made up for this test; some have no buyer."""
    monkeypatch.setattr(wide, "TASK_ROWS", 3)
    r = random.Random(4)
    rows = [(r.choice([None, 2001, 2002]), r.choice([None, "DE", "GB"]), r.choice(["Local", "Web Portal"]), r.choice(["diy", "pets"]),
             r.choice([None, "a", "b", "c", "d"]), r.choice([None, 1, 2])) for _ in range(60)]
    sales = spark.createDataFrame(rows, "y int, store_country string, store_type string, category string, user_uuid string, product_quantity short")
    found = wide.sales_cube(sales.selectExpr("*", "make_timestamp_ntz(y, 5, 1, 0, 0, 0) as sale_time",
                                             "cast(product_quantity * 1.5 as decimal(18,2)) as sales"))
    expected = {}
    for choice in itertools.product([False, True], repeat=4):
        name = ",".join(itertools.compress(wide.ATTRIBUTES, choice))
        for *values, user, quantity in rows:
            group = expected.setdefault((name, *[v if c else None for v, c in zip(values, choice)]), [0, 0, set()])
            group[0] += 1
            group[1] += quantity or 0
            group[2] |= {user} - {None}
    assert {tuple(f)[:5]: tuple(f)[5:] for f in found.collect()} == {
        k: (n, units, Decimal(units) * 3 / 2, len(users)) for k, (n, units, users) in expected.items()}
    assert found.count() == len(expected)
