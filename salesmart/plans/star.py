"""The raw source tables and the star schema built from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import cleaning
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.sources.tables import read_parquet_table


class _Lazy:
    """Tables built on first use: a report touching two tables does not plan the other four."""

    _names: tuple[str, ...] = ()

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        missing = set(self._names) - set(builders)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]


def _table(name: str) -> property:
    return property(lambda self: self._get(name), doc=f"The {name} table.")


class RawTables(_Lazy):
    """The six raw sources as landed, before any cleaning."""

    _names = tuple(RAW_SCHEMAS)
    legacy_users = _table("legacy_users")
    card_details = _table("card_details")
    store_details = _table("store_details")
    product_details = _table("product_details")
    orders_table = _table("orders_table")
    date_details = _table("date_details")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        super().__init__({name: (t if callable(t) else (lambda t=t: t)) for name, t in tables.items()})

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read ``<folder>/<name>.parquet`` for each source with its declared schema."""
        folder = folder.rstrip("/")
        return cls(**{name: (lambda name=name, schema=schema:
                             read_parquet_table(spark, f"{folder}/{name}.parquet", schema))
                      for name, schema in RAW_SCHEMAS.items()})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in RAW_SCHEMAS}


class Star(_Lazy):
    """The published star: one fact and five dimensions."""

    _names = ("users", "cards", "stores", "products", "orders", "dates")
    users = _table("users")
    cards = _table("cards")
    stores = _table("stores")
    products = _table("products")
    orders = _table("orders")
    dates = _table("dates")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        super().__init__({name: (t if callable(t) else (lambda t=t: t)) for name, t in tables.items()})

    @classmethod
    def from_raw(cls, raw: RawTables, errors: str = "raise") -> Star:
        """Clean the raw tables (each on first use); nothing runs until a result is asked for."""
        return cls(
            users=lambda: cleaning.clean_users(raw.legacy_users, errors),
            cards=lambda: cleaning.clean_cards(raw.card_details, errors),
            stores=lambda: cleaning.clean_stores(raw.store_details, errors),
            products=lambda: cleaning.clean_products(raw.product_details, errors),
            orders=lambda: cleaning.clean_orders(raw.orders_table),
            dates=lambda: cleaning.clean_date_times(raw.date_details, errors),
        )

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Star:
        """A star from published tables keyed by their published names."""
        return cls(users=tables["dim_users"], cards=tables["dim_card_details"],
                   stores=tables["dim_store_details"], products=tables["dim_products"],
                   orders=tables["orders_table"], dates=tables["dim_date_times"])

    @classmethod
    def published(cls, warehouse) -> Star:
        """The star as last published to a ``Warehouse``: reports then skip the cleaning work."""
        paths = warehouse.current_paths()
        spark = warehouse.spark
        names = {"users": "dim_users", "cards": "dim_card_details", "stores": "dim_store_details",
                 "products": "dim_products", "orders": "orders_table", "dates": "dim_date_times"}
        missing = [n for n in names.values() if n not in paths]
        if missing:
            raise KeyError(f"not published under {warehouse.root}: {missing}")
        return cls(**{field: (lambda name=name: spark.read.parquet(paths[name])) for field, name in names.items()})

    def as_published(self) -> dict[str, DataFrame]:
        """Tables keyed by their published names."""
        return {
            "dim_users": self.users,
            "dim_card_details": self.cards,
            "dim_store_details": self.stores,
            "dim_products": self.products,
            "orders_table": self.orders,
            "dim_date_times": self.dates,
        }


def star_from_folder(spark: SparkSession, folder: str) -> Star:
    """The star cleaned lazily from the raw sources stored in a folder."""
    return Star.from_raw(RawTables.read(spark, folder))


#: Standard SQL: double quotes hold names, and a backslash in text is just that.
STANDARD_SQL = {"spark.sql.ansi.enabled": "true", "spark.sql.ansi.doubleQuotedIdentifiers": "true",
                "spark.sql.parser.escapedStringLiterals": "true"}


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run standard SQL text over tables under their names.

    The session's settings and its own views of the same names are as before afterwards.
    """
    settings = {key: spark.conf.get(key, None) for key in STANDARD_SQL}
    own = {name: spark.table(name) for name in tables
           if any(t.isTemporary and t.name.lower() == name.lower() for t in spark.catalog.listTables(pattern=name))}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        for key, value in STANDARD_SQL.items():
            spark.conf.set(key, value)
        return spark.sql(query)
    finally:
        for key, value in settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)
