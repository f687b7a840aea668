"""Data-quality checks and audits of the raw sources and the published star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    canonical_uuid,
    parse_decimal_strict,
    parse_integer_strict,
    parse_mixed_dates,
    recode,
    seconds_between,
    strip_characters,
    uuid_form,
    weight_to_kg,
)
from salesmart.operators.checks import (
    dimension_key_sets,
    key_values,
    primary_key_violations as column_primary_key_violations,
    text_width_profile,
)
from salesmart.operators.ordered import with_next_row, with_prior_max
from salesmart.operators.rows import union_by_name
from salesmart.plans import cleaning, rules
from salesmart.plans.measures import date_parts
from salesmart.plans.schemas import DIMENSION_KEYS
from salesmart.plans.star import RawTables, Star


def primary_key_violations(star: Star) -> DataFrame:
    """Every dimension key value held by two or more rows, and each table's null keys."""
    tables = star.as_published()
    parts = [column_primary_key_violations(tables[name], key).select(F.lit(name).alias("table_name"), "*")
             for name, key in DIMENSION_KEYS.items()]
    return union_by_name(parts)


FACT_KEY_ORDER = [("dim_date_times", "date_uuid"), ("dim_users", "user_uuid"),
                  ("dim_card_details", "card_number"), ("dim_store_details", "store_code"),
                  ("dim_products", "product_code")]


def _fact_keys(star: Star) -> tuple[DataFrame, DataFrame]:
    """Fact rows per (foreign key column, value), and the dimension keys, each from one pass."""
    tables = star.as_published()
    values = key_values(star.orders, [key for _name, key in FACT_KEY_ORDER])
    keys = dimension_key_sets({key: tables[name] for name, key in FACT_KEY_ORDER})
    return values, keys


def foreign_key_violations(star: Star) -> DataFrame:
    """Fact key values that no dimension row holds, with the fact rows affected.

    The fact is read once for all five keys: unpivoted, counted per value, then
    anti-joined to the dimension keys.
    """
    values, keys = _fact_keys(star)
    orphans = values.where(F.col("key_value").isNotNull()).join(keys, ["column_name", "key_value"], "left_anti")
    return orphans.select("column_name", "key_value", F.col("rows").alias("fact_rows"))


def dimension_coverage(star: Star) -> DataFrame:
    """Per foreign key of the fact: null, matched and unmatched rows, and the matched share."""
    values, keys = _fact_keys(star)
    joined = values.join(keys.withColumn("_hit", F.lit(True)), ["column_name", "key_value"], "left")
    counts = joined.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("rows"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("key_value").isNotNull() & F.col("_hit").isNull(), F.col("rows"))),
                   F.lit(0)).cast("long").alias("unmatched_rows"))
    total = F.col("null_rows") + F.col("matched_rows") + F.col("unmatched_rows")
    return counts.select("column_name", "null_rows", "matched_rows", "unmatched_rows",
                         F.when(total > 0, F.col("matched_rows") / total).alias("matched_share"))


def varchar_width_profile(star: Star) -> DataFrame:
    """Longest value of every text column of the published tables, against declared widths."""
    parts = [text_width_profile(df, rules.DECLARED_WIDTHS).select(F.lit(name).alias("table_name"), "*")
             for name, df in star.as_published().items()]
    return union_by_name(parts)


def exact_duplicate_rows(raw: RawTables) -> DataFrame:
    """Per raw table: distinct rows occurring more than once, and the extra copies."""
    parts = []
    for name, df in raw.as_dict().items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(counts.agg(
            F.count(F.lit(1)).alias("repeated_rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_copies"),
        ).select(F.lit(name).alias("table_name"), "repeated_rows", "extra_copies"))
    return union_by_name(parts)


def number_of_stores(raw: RawTables) -> DataFrame:
    """How many store records the store service holds, junk included."""
    return raw.store_details.agg(F.count(F.lit(1)).alias("number_stores"))


def unparsed_values(raw: RawTables) -> DataFrame:
    """Raw values that no accepted form parses, after each load's junk rows are dropped.

    An empty result means every load can parse its input.
    """
    users = cleaning.user_rows_kept(raw.legacy_users)
    cards = cleaning.card_rows_kept(raw.card_details)
    stores = cleaning.store_rows_kept(raw.store_details)
    products = cleaning.product_rows_kept(raw.product_details)
    dates = cleaning.date_rows_kept(raw.date_details)

    def date_rule(c):
        return parse_mixed_dates(F.col(c), rules.DATE_FORMATS, "null")

    checks = {
        "legacy_users": (users, {"date_of_birth": date_rule("date_of_birth"), "join_date": date_rule("join_date")}),
        "card_details": (cards, {"date_payment_confirmed": date_rule("date_payment_confirmed")}),
        "store_details": (stores, {
            "opening_date": date_rule("opening_date"),
            "staff_numbers": parse_integer_strict(strip_characters(F.col("staff_numbers"), "[A-Za-z]"), "smallint",
                                                  "null")}),
        "product_details": (products, {
            "date_added": date_rule("date_added"),
            "product_price": parse_decimal_strict(strip_characters(F.col("product_price"), "£"), rules.PRICE_TYPE,
                                                  "null"),
            "weight": weight_to_kg(F.col("weight"), rules.WEIGHT_UNIT_FACTORS, rules.WEIGHT_TYPE, "null")}),
        "date_details": (dates, {c: parse_integer_strict(F.col(c), "int", "null") for c in ("day", "month", "year")}),
    }
    parts = []
    for table, (df, rules_by_column) in checks.items():
        # One pass per table: every checked column's failure, if any, as a (column, raw value) pair.
        failures = F.array(*[
            F.when(F.col(c).isNotNull() & parsed.isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, parsed in rules_by_column.items()])
        bad = df.select(F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("_f")).select("_f.*")
        parts.append(bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows"))
    return union_by_name(parts)


def uuid_format_audit(raw: RawTables) -> DataFrame:
    """Canonical, fixable, invalid and null UUID values in the key columns the loads keep."""
    # Copies are told by their cleaned values, as in the load.
    dates = cleaning.date_rows_kept(_row_ids(raw.date_details))
    kept_dates = dates.join(_survivor_ids(cleaning.date_values(dates, "null", carry=("_file", "_pos"))), ["_file", "_pos"], "left_semi")
    sources = {
        "legacy_users": (cleaning.user_rows_kept(raw.legacy_users), ["user_uuid"]),
        "orders_table": (raw.orders_table, ["user_uuid", "date_uuid"]),
        "date_details": (kept_dates, ["date_uuid"]),
        "product_details": (cleaning.product_rows_kept(raw.product_details), ["uuid"]),
    }
    parts = []
    for table, (df, columns) in sources.items():
        aggs = []
        for column in columns:
            form = uuid_form(F.col(column))
            aggs += [F.count(F.when(form == "canonical", 1)).alias(f"{column}__canonical"),
                     F.count(F.when(form == "fixable", 1)).alias(f"{column}__fixable"),
                     F.count(F.when(form == "invalid", 1)).alias(f"{column}__invalid"),
                     F.count(F.when(F.col(column).isNull(), 1)).alias(f"{column}__nulls")]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         *[F.col(f"{c}__{k}").alias(k) for k in ("canonical", "fixable", "invalid", "nulls")])
                for c in columns]
        parts.append(wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*"))
    return union_by_name(parts)


def uuid_corrections(raw: RawTables) -> DataFrame:
    """UUID values of the rows the loads keep that aren't in canonical form, with that form (null if there is none)."""
    sources = {
        "legacy_users": (cleaning.user_rows_kept(raw.legacy_users), ["user_uuid"]),
        "orders_table": (raw.orders_table, ["user_uuid", "date_uuid"]),
        "date_details": (cleaning.date_rows_kept(raw.date_details), ["date_uuid"]),
        "product_details": (cleaning.product_rows_kept(raw.product_details), ["uuid"]),
    }
    parts = []
    for table, (df, columns) in sources.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        # Nearly all values are canonical, so those go before anything is shuffled.
        found = df.select(F.explode(values).alias("_v")).select("_v.*").withColumn(
            "canonical_value", canonical_uuid(F.col("raw_value"), "null"))
        changed = found.where(F.col("raw_value").isNotNull()
                              & ~F.col("raw_value").eqNullSafe(F.col("canonical_value")))
        parts.append(changed.groupBy("column_name", "raw_value", "canonical_value")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "canonical_value", "rows"))
    return union_by_name(parts)


def sale_gaps(star: Star) -> DataFrame:
    """Every sale moment with the next moment of the whole business and the gap in seconds."""
    moments = date_parts(star.dates).where(F.col("moment").isNotNull()).select("date_uuid", "moment")
    ordered = with_next_row(moments, ["moment", "date_uuid"], ["moment"])
    return ordered.select("date_uuid", "moment", "next_moment",
                          seconds_between(F.col("moment"), F.col("next_moment")).alias("gap_seconds"))


def late_order_audit(raw: RawTables, star: Star, tolerance_seconds: int = 86400) -> DataFrame:
    """Orders loaded after orders whose sale moment is more than a day newer."""
    orders = cleaning.clean_orders(raw.orders_table, keep_index=True).select("index", "date_uuid") \
        .dropDuplicates(["index"])
    moments = date_parts(star.dates).where(F.col("moment").isNotNull()).select("date_uuid", "moment")
    timed = orders.join(moments, "date_uuid")
    ordered = with_prior_max(timed, "index", "moment", "_newest_before")
    lateness = seconds_between(F.col("moment"), F.col("_newest_before"))
    return ordered.where(lateness > F.lit(tolerance_seconds)).select(
        "index", "date_uuid", "moment", lateness.cast("long").alias("lateness_seconds"))


def _row_ids(df: DataFrame) -> DataFrame:
    """Each raw row's file and position: a stable id, even across recomputation."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))


def _survivor_ids(cleaned: DataFrame) -> DataFrame:
    """The id of one raw row per distinct cleaned row: the copy a deduplication keeps."""
    values = [c for c in cleaned.columns if c not in ("_file", "_pos")]
    return cleaned.groupBy(*values).agg(F.min(F.struct("_file", "_pos")).alias("_k")).select("_k._file", "_k._pos")


def dropped_rows(raw: RawTables) -> DataFrame:
    """Every raw row a load drops, unchanged (as JSON text), with its table and the first rule that drops it.

    Copies are told apart by each raw row's file and position, so the kept copy is chosen
    by an aggregation (combined per task, safe for very large groups of copies) and the
    dropped copies are found by an anti join on a unique id.
    """

    def tagged(df: DataFrame, table: str, reason: str, columns: list[str]) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                         F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}).alias("raw_row"))

    def outside(column: str, values) -> F.Column:
        return ~F.coalesce(F.col(column).isin(list(values)), F.lit(False))

    parts = []
    users = raw.legacy_users
    recoded = recode(F.col("country_code"), rules.COUNTRY_CODE_FIXES)
    junk_country = F.coalesce(recoded.rlike(rules.JUNK_TOKEN_PATTERN), F.lit(False))
    parts.append(tagged(users.where(junk_country), "legacy_users", "junk_country_code", users.columns))

    cards = _row_ids(raw.card_details)
    card_cols = raw.card_details.columns
    known = cleaning.card_rows_kept(cards)
    parts.append(tagged(cards.where(outside("card_provider", rules.CARD_PROVIDERS)), "card_details",
                        "unknown_provider", card_cols))
    survivors = _survivor_ids(cleaning.card_values(known, "null", carry=("_file", "_pos")))
    parts.append(tagged(known.join(survivors, ["_file", "_pos"], "left_anti"), "card_details", "duplicate",
                        card_cols))

    stores = raw.store_details
    junk_lat = F.coalesce(F.col("lat").rlike(rules.JUNK_TOKEN_PATTERN), F.lit(False))
    parts.append(tagged(stores.where(junk_lat), "store_details", "junk_lat", stores.columns))

    products = raw.product_details
    all_null = F.lit(True)
    for c in cleaning.PRODUCT_VALUE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    # One pass: each dropped product row with the first rule that drops it.
    product_reason = F.when(all_null, F.lit("empty_row")).when(outside("category", rules.PRODUCT_CATEGORIES),
                                                                 F.lit("unknown_category"))
    parts.append(products.where(product_reason.isNotNull()).select(
        F.lit("product_details").alias("table_name"), product_reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in products.columns]), {"ignoreNullFields": "false"}).alias("raw_row")))

    dates = _row_ids(raw.date_details)
    date_cols = raw.date_details.columns
    known_dates = cleaning.date_rows_kept(dates)
    parts.append(tagged(dates.where(outside("time_period", rules.TIME_PERIODS)), "date_details",
                        "unknown_time_period", date_cols))
    date_survivors = _survivor_ids(cleaning.date_values(known_dates, "null", carry=("_file", "_pos")))
    parts.append(tagged(known_dates.join(date_survivors, ["_file", "_pos"], "left_anti"), "date_details",
                        "duplicate", date_cols))
    return union_by_name(parts)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Dropped rows per table and reason."""
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("dropped_rows"))


def late_orders_by_store(raw: RawTables, star: Star) -> DataFrame:
    """Late-arriving orders per store code, with their mean and largest lateness in seconds."""
    late = late_order_audit(raw, star).select("index", "lateness_seconds")
    stores = raw.orders_table.select("index", "store_code").dropDuplicates(["index"])
    return late.join(stores, "index").groupBy("store_code").agg(
        F.count(F.lit(1)).alias("late_orders"),
        (F.sum("lateness_seconds").cast("double") / F.count(F.lit(1)).cast("double")).alias("mean_lateness_seconds"),
        F.max("lateness_seconds").alias("max_lateness_seconds"))
