"""Column functions on small hand-made values, including the awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.functions import (
    canonical_uuid,
    clean_phone,
    flatten_address,
    luhn_valid,
    parse_decimal_strict,
    parse_integer_strict,
    parse_mixed_dates,
    parse_number_lenient,
    recode,
    sale_moment,
    strip_characters,
    text_to_bool,
    uuid_form,
    weight_class,
    weight_to_kg,
)
from salesmart.plans import rules


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, values, fn, type_name="string"):
    return [r[0] for r in one_column(spark, values, type_name).select(fn(F.col("v"))).collect()]


def test_luhn(spark):
    values = ["4111111111111111", "79927398710", "5105105105105100", "12a4", "", None, "0"]
    assert apply(spark, values, luhn_valid) == [True, False, True, False, False, None, True]
    legacy = apply(spark, values, lambda c: luhn_valid(c, reject_zero_check_digit=True))
    assert legacy == [True, False, False, False, False, None, False]


def brute_luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d = d * 2 - 9 if d >= 5 else d * 2
        total += d
    return total % 10 == 0


def test_luhn_rejects_every_single_digit_change(spark):
    base = "4111111111111111"
    changed = {base[:i] + str((int(base[i]) + k) % 10) + base[i + 1:] for i in range(len(base)) for k in range(1, 10)}
    got = apply(spark, sorted(changed), luhn_valid)
    assert not any(got)
    assert all(brute_luhn(v) is False for v in changed)


def test_weights(spark):
    values = ["1.6kg", "590g", "400ml", "16oz", "5", "12 x 100g", "77g .", "100 g", None]
    got = apply(spark, values, lambda c: weight_to_kg(c, rules.WEIGHT_UNIT_FACTORS))
    expected = ["1.6", "0.59", "0.4", "0.4528", "5", "1.2", "0.077", "0.1", None]
    assert got == [None if e is None else Decimal(e).quantize(Decimal("0.000001")) for e in expected]


def test_weight_with_unknown_unit_fails_or_nulls(spark):
    for text in ("3lb", "12x100g", " 5kg", "5\tkg", "5kg\n", "x 5kg"):
        df = one_column(spark, [text])
        with pytest.raises(PySparkException):
            df.select(weight_to_kg(F.col("v"), rules.WEIGHT_UNIT_FACTORS)).collect()
        assert df.select(weight_to_kg(F.col("v"), rules.WEIGHT_UNIT_FACTORS, errors="null")).first()[0] is None


def test_weight_classes(spark):
    values = [Decimal("1.99"), Decimal("2"), Decimal("40"), Decimal("140"), None]
    got = apply(spark, values, lambda c: weight_class(c, rules.WEIGHT_CLASSES), "decimal(18,6)")
    assert got == ["Light", "Mid_Sized", "Heavy", "Truck_Required", None]


def test_phone_numbers(spark):
    # Made-up numbers in reserved drama ranges.
    values = ["+44(0)20 7946 0000", "(020) 7946 0000", "020 7946 0000 x123", "+49 30 1234567", "555-0100", None]
    got = apply(spark, values, lambda c: clean_phone(c, rules.UK_PHONE_PATTERN, rules.PHONE_REWRITES))
    assert got == ["02079460000", "02079460000", "02079460000x123", None, None, None]


def test_mixed_dates(spark):
    values = ["1968-10-16", "1968/10/16", "1968 October 16", "October 1968 16", "16 October 1968", "1968-1-6", None]
    got = apply(spark, values, lambda c: parse_mixed_dates(c, rules.DATE_FORMATS))
    assert [str(v) if v else None for v in got] == ["1968-10-16"] * 5 + ["1968-01-06", None]


def test_impossible_date_fails_or_nulls(spark):
    df = one_column(spark, ["2001-02-30"])
    with pytest.raises(PySparkException):
        df.select(parse_mixed_dates(F.col("v"), rules.DATE_FORMATS)).collect()
    assert df.select(parse_mixed_dates(F.col("v"), rules.DATE_FORMATS, errors="null")).first()[0] is None


def test_strip_and_parse(spark):
    assert apply(spark, ["J78", "3n9"], lambda c: parse_integer_strict(strip_characters(c, "[A-Za-z]"), "smallint")) \
        == [78, 39]
    assert apply(spark, ["£9.99"], lambda c: parse_decimal_strict(strip_characters(c, "£"), "decimal(12,2)")) \
        == [Decimal("9.99")]
    with pytest.raises(PySparkException):
        one_column(spark, ["40000"]).select(parse_integer_strict(F.col("v"), "smallint")).collect()


def test_lenient_numbers(spark):
    assert apply(spark, ["N/A", "-0.1276", "1d", "NaN", "12.5x", None], parse_number_lenient) == \
        [None, -0.1276, None, None, None, None]


def test_text_helpers(spark):
    assert apply(spark, ["Still_avaliable", "Still_available", None], lambda c: text_to_bool(c, "Still_avaliable")) \
        == [True, False, None]
    assert apply(spark, ["a\nb\nc"], flatten_address) == ["a, b, c"]
    assert apply(spark, ["GGB", "GB", None], lambda c: recode(c, {"GGB": "GB"})) == ["GB", "GB", None]


def test_uuids(spark):
    values = ["12345678-1234-1234-1234-123456789abc", "{12345678-1234-1234-1234-123456789ABC}",
              "123456781234123412341234567890ab", "not-a-uuid", None]
    assert apply(spark, values, uuid_form) == ["canonical", "fixable", "invalid", "invalid", None]
    canon = apply(spark, values[:3], canonical_uuid)
    assert canon[0] == canon[1] == "12345678-1234-1234-1234-123456789abc"
    assert canon[2] == "12345678-1234-1234-1234-1234567890ab"


def test_sale_moment(spark):
    df = spark.createDataFrame([(2001, 2, 28, "23:59:59"), (2001, 2, 30, "12:00:00"), (2001, 1, 1, None)],
                               "y int, m int, d int, t string")
    got = [r[0] for r in df.select(sale_moment(F.col("y"), F.col("m"), F.col("d"), F.col("t"))).collect()]
    assert str(got[0]) == "2001-02-28 23:59:59" and got[1] is None and got[2] is None


def test_luhn_agrees_with_the_textbook_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet="0123456789", min_size=1, max_size=19))
    def collect(digits):
        samples.append(digits)

    collect()
    got = apply(spark, samples, luhn_valid)
    assert got == [brute_luhn(d) for d in samples]


def test_phone_rule_covers_every_prefix_and_digit_group(spark):
    """Invented numbers."""
    from salesmart.functions.phone import clean_phone

    groups = ["12345 6789", "12345-67890", "123467890", "1234 567 890", "123 456 789", "123-456-7890", "12 3456 7890"]
    good = {f"{prefix}{g}": "0" + g.replace(" ", "").replace("-", "") for g in groups for prefix in ("0", "+44", "+44 ", "+44(0)", "+44 (0) ")}
    good |= {"0044 123 456 7890": "00441234567890", "01144(0)1234567890": "011441234567890", "(0123) 456 7890": "01234567890",
             "0(123)4567890": "01234567890", "+44(123) 456-7890": "01234567890", "0123 456 7890 ext.123": "01234567890ext.123",
             "0123 456 7890x1234": "01234567890x1234", "0123 456 7890#123": "01234567890#123"}
    bad = ["0123 456 7890\n", "0123\t456 7890", "0123  456 7890", "(0123 456 7890", "0123) 456 7890", "+49 123 456 7890", "0123 456 78901",
           "0123 456 7890 x12", "123 456 7890", "x 0123 456 7890", ""]
    rows = spark.createDataFrame([(n,) for n in [*good, *bad]], "n string").select(
        "n", clean_phone(F.col("n"), rules.UK_PHONE_PATTERN, rules.PHONE_REWRITES).alias("clean")).collect()
    assert {r["n"]: r["clean"] for r in rows} == good | dict.fromkeys(bad)


def test_patterns_match_whole_values(spark):
    from salesmart.functions.parsing import parse_mixed_dates, parse_number_lenient
    from salesmart.functions.uuids import uuid_form

    key = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    row = spark.createDataFrame([("51.5\n", "ABCDE12345\n", key + "\n")], "n string, junk string, id string").select(
        parse_number_lenient(F.col("n")).alias("n"), F.col("junk").rlike(rules.JUNK_TOKEN_PATTERN).alias("junk"), uuid_form(F.col("id")).alias("id")).first()
    assert tuple(row) == (None, False, "invalid")
    dates = ["1968-010-16", "1968-10-016", "1968/1/6", "October 1968 6", "06 October 1968", "1968-10-16\n", "68-10-16"]
    got = spark.createDataFrame([(d,) for d in dates], "d string").select(parse_mixed_dates(F.col("d"), rules.DATE_FORMATS, "null").alias("d"))
    assert [str(r["d"]) for r in got.collect()] == ["None", "None", "1968-01-06", "1968-10-06", "1968-10-06", "None", "None"]
