"""Land the records of a source that only grows, each once, however often the job stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.warehouse import Warehouse


def land_new_records(warehouse: Warehouse, name: str, fetch: Callable[[int], DataFrame], id_column: str = "index") -> DataFrame:
    """Fetch what a source has added since the last run, and return all landed records.

    ``fetch(first)`` gives the source's records with ids from ``first`` on; ids start at 0 and
    new records get higher ones. Each run's records become a part of the table, seen by
    readers once it is whole. What is landed is read off the table itself, so a stopped run
    leaves nothing to repair: the next one asks for the records after the last landed id.
    """
    landed = warehouse.table(name).agg(F.max(id_column)).first()[0] if warehouse.part_paths(name) else None
    first = 0 if landed is None else landed + 1
    part, version = f"{name}/{first:020d}", warehouse.new_version()
    path = warehouse.write_version(part, fetch(first), version)
    # The first run commits even an empty part, so that the table exists.
    if landed is None or not warehouse.spark.read.parquet(path).isEmpty():
        warehouse.commit({part: path}, version)
    return warehouse.table(name)
