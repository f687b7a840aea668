"""A star stored by join key: orders and dates lie in matching buckets, so dated reports join them without a shuffle."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from salesmart.plans.star import Star
from salesmart.sources.warehouse import Warehouse

#: Choose as many buckets as give each about 250 MB of orders.
BUCKETS = 64
KEY = "date_uuid"
#: Published names of the stored tables.
ORDERS, DATES = "orders_by_date", "dates_by_date"


def _catalog_name(path: str) -> str:
    """What the session's catalog calls the stored table at a path; only tables of the catalog have buckets."""
    return re.sub(r"\W", "_", "_".join(path.split("/")[-2:]))


def store_star_by_date(star: Star, warehouse: Warehouse, buckets: int = BUCKETS) -> None:
    """Publish the star's orders and dates in buckets of ``date_uuid``, sorted by it, both at once."""
    version, paths = warehouse.new_version(), {}
    for name, table in ((ORDERS, star.orders), (DATES, star.dates)):
        paths[name] = f"{warehouse.root}/{name}/v={version}-in-{buckets}"
        # Dealt as the buckets are, so that each is written as one file.
        table.repartition(buckets, KEY).write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).option(
            "path", paths[name]).saveAsTable(_catalog_name(paths[name]))
    warehouse.commit(paths, version)


def _stored(warehouse: Warehouse, name: str) -> DataFrame:
    spark, path = warehouse.spark, warehouse.current_paths().get(name)
    if path is None:
        raise KeyError(f"table {name!r} has not been published under {warehouse.root}")
    buckets = re.search(r"-in-(\d+)$", path)[1]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({columns}) USING parquet "
              f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    # Sending all dates to every task would be a shuffle too.
    return spark.table(_catalog_name(path)).hint("merge")


def stored_star(warehouse: Warehouse, star: Star) -> Star:
    """``star`` with its orders and dates read from the stored ones, in this or any later session."""
    return Star(users=lambda: star.users, cards=lambda: star.cards, stores=lambda: star.stores, products=lambda: star.products,
                orders=lambda: _stored(warehouse, ORDERS), dates=lambda: _stored(warehouse, DATES))
